"""Jobs over the topic records: landing tables, frame checks and quality reports.

Each job takes a session and the folder holding the ``topic_messages`` and
``schema_registry`` tables and returns a DataFrame.  Reports that quarantine
records also write them below the shared checkpoint folder and return what
was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import landing as L
from marquee.operators.lateness import late_events
from marquee.session import use_utc
from marquee.sources.registry import load_subjects
from marquee.sources.sinks import write_quarantine
from marquee.sources.tables import schema_registry, topic_messages


def _inputs(spark: SparkSession, root: str, topics: list[str]):
    use_utc(spark)
    messages = topic_messages(spark, root)
    subjects = load_subjects(schema_registry(spark, root), topics)
    return messages, subjects


def land(spark: SparkSession, root: str, topic: str, extra: tuple = (), dedupe: bool = True,
         only: list[str] | None = None) -> DataFrame:
    """Decoded rows of one topic (see ``marquee.operators.landing.land_topic``)."""
    messages, subjects = _inputs(spark, root, [topic])
    return L.land_topic(messages, subjects, topic, extra=extra, dedupe=dedupe, only=only)


def land_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Registration topic as flat rows with a parsed event time; unreadable records as null rows."""
    return land(spark, root, L.REGISTRATION_TOPIC)


def land_sign_ins(spark: SparkSession, root: str) -> DataFrame:
    """Sign-in topic as flat rows with a parsed event time."""
    return land(spark, root, L.SIGN_IN_TOPIC)


def land_sign_outs(spark: SparkSession, root: str) -> DataFrame:
    """Sign-out topic as flat rows with a parsed event time."""
    return land(spark, root, L.SIGN_OUT_TOPIC)


def land_item_views(spark: SparkSession, root: str) -> DataFrame:
    """Item-view topic, both schema versions, as flat rows (referrer null for version 1)."""
    return land(spark, root, L.ITEM_VIEW_TOPIC)


def land_cart_adds(spark: SparkSession, root: str) -> DataFrame:
    """Add-to-cart topic as flat rows with a parsed event time."""
    return land(spark, root, L.CART_TOPIC)


def land_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """Checkout topic as flat rows with a parsed event time."""
    return land(spark, root, L.CHECKOUT_TOPIC)


def land_catalog_events(spark: SparkSession, root: str) -> DataFrame:
    """Catalog topic as flat rows with a parsed publish time."""
    return land(spark, root, L.CATALOG_TOPIC)


def split_frames(spark: SparkSession, root: str) -> DataFrame:
    """Magic byte, schema id and body of every record, unvalidated."""
    use_utc(spark)
    records = L.distinct_records(topic_messages(spark, root), None, ["value"])
    return L.frame_columns(records).select("topic", "partition", "offset", "magic", "schema_id", "body")


def schema_usage(spark: SparkSession, root: str) -> DataFrame:
    """Records per topic and header schema id, flagging unregistered ids."""
    messages, subjects = _inputs(spark, root, L.ALL_TOPICS)
    return L.schema_usage(messages, subjects)


def dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct payload per topic, with its first position and copy count."""
    use_utc(spark)
    return L.dedupe_messages(topic_messages(spark, root))


def bad_frame_report(spark: SparkSession, root: str) -> DataFrame:
    """Bad records with the first reason, written to a quarantine table."""
    messages, subjects = _inputs(spark, root, L.ALL_TOPICS)
    return write_quarantine(spark, L.bad_frames(messages, subjects), "bad_frames")


def topic_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: records, null, short and undecodable values, decoded rows, distinct payloads."""
    messages, subjects = _inputs(spark, root, L.ALL_TOPICS)
    return L.topic_reconciliation(messages, subjects)


def conform_user_events(spark: SparkSession, root: str) -> DataFrame:
    """The six user event kinds in one table with every contract field."""
    messages, subjects = _inputs(spark, root, L.USER_TOPICS)
    return L.conform_user_events(messages, subjects)


def event_contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """Decoded user events breaking their contract, written to a quarantine table."""
    messages, subjects = _inputs(spark, root, L.USER_TOPICS)
    rows = L.event_contract_violations(L.conform_user_events(messages, subjects, with_decoded=True))
    return write_quarantine(spark, rows, "event_contract_violations")


def decode_strict(spark: SparkSession, root: str) -> DataFrame:
    """Catalog topic decoded with its schema; any unreadable message fails the job."""
    messages, subjects = _inputs(spark, root, [L.CATALOG_TOPIC])
    return L.decode_strict(messages, subjects[L.CATALOG_TOPIC])


def decode_with_latest_schema(spark: SparkSession, root: str) -> DataFrame:
    """Item views decoded with only the latest schema, showing rows lost to schema evolution."""
    messages, subjects = _inputs(spark, root, [L.ITEM_VIEW_TOPIC])
    return L.decode_with_latest_schema(messages, subjects[L.ITEM_VIEW_TOPIC])


def decoded_all_topics(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the seven topics with broker time and parsed event time."""
    messages, subjects = _inputs(spark, root, L.ALL_TOPICS)
    records = L.distinct_records(messages, L.ALL_TOPICS, ["value", "timestamp"]) \
        .withColumnRenamed("timestamp", "broker_timestamp")
    decoded = L.decode_records(records, subjects, ["topic", "partition", "offset", "broker_timestamp"],
                               only=["timestamp", "event_time"])
    event_ts = F.when(F.col("topic") == L.CATALOG_TOPIC, L.event_time(L.CATALOG_TOPIC)) \
        .otherwise(L.event_time(L.SIGN_IN_TOPIC))
    return decoded.withColumn("event_ts", event_ts)


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Records behind a 10-minute watermark of earlier arrivals, per topic, and by how much."""
    return late_events(decoded_all_topics(spark, root))


# Reference SQL (DuckDB) over the same tables, for the jobs that need no body decoding.
_DISTINCT_RECORDS = 'SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages'

FRAME_PARTS_SQL = f"""
SELECT topic, "partition", "offset",
       CASE WHEN octet_length(value) >= 1 THEN ('0x' || substr(hex(value), 1, 2))::INTEGER END AS magic,
       CASE WHEN octet_length(value) >= 5 THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS schema_id,
       CASE WHEN value IS NOT NULL THEN unhex(substr(hex(value), 11)) END AS body
FROM ({_DISTINCT_RECORDS})
"""

SCHEMA_USAGE_SQL = f"""
WITH r AS (
    SELECT topic,
           CASE WHEN octet_length(value) >= 5 THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS schema_id
    FROM ({_DISTINCT_RECORDS}))
SELECT topic, schema_id, count(*) AS records,
       EXISTS (SELECT 1 FROM schema_registry s
               WHERE s.subject = r.topic || '-value' AND s.schema_id = r.schema_id) AS registered
FROM r GROUP BY topic, schema_id
"""

DISTINCT_PAYLOADS_SQL = f"""
SELECT topic, key, value, first_partition, first_offset, copies FROM (
    SELECT topic, key, value, "partition" AS first_partition, "offset" AS first_offset,
           count(*) OVER (PARTITION BY topic, key, value) AS copies,
           row_number() OVER (PARTITION BY topic, key, value
                              ORDER BY timestamp, "partition", "offset") AS rn
    FROM ({_DISTINCT_RECORDS}) WHERE value IS NOT NULL)
WHERE rn = 1
"""
