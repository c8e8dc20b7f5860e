"""Landing topic records: de-duplication, frame checks, decoding and quality reports.

A topic record is identified by (topic, partition, offset); a consumer that
re-reads a partition can deliver the same record twice, so every job first
keeps one copy per identity.  Producer retries are different records (new
offsets) and are kept unless a job collapses payloads on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.avro import SubjectSchemas, decode_frames
from marquee.functions.frames import body, is_short, magic_byte, schema_id
from marquee.functions.text import CATALOG_EVENT_TIME, ISO_EVENT_TIME, parse_utc_time

RECORD_ID = ["topic", "partition", "offset"]

# Topic routes: topic, the event_name its events carry, and the warehouse table
# each topic is appended to.
TOPIC_ROUTES = [
    ("user_registration_topic", "consumer_registration", "user_events.user_registration"),
    ("sign_in_topic", "sign_in", "user_events.sign_in_events"),
    ("sign_out_topic", "sign_out", "user_events.sign_out_events"),
    ("item_view_topic", "item_view", "item_events.item_view_events"),
    ("add_to_cart_topic", "add_to_cart", "cart_events.added_to_cart_events"),
    ("checkout_to_cart_topic", "checkout_to_cart", "cart_events.checkout_events"),
    ("movies_catalog_enriched", "movies_catalog_enriched", "CATALOG.movies_catalog_enriched"),
]
ROUTE_TABLES = {topic: table for topic, _, table in TOPIC_ROUTES}
EVENT_NAMES = {topic: name for topic, name, _ in TOPIC_ROUTES}
ALL_TOPICS = [t for t, _, _ in TOPIC_ROUTES]
USER_TOPICS = ALL_TOPICS[:6]
CATALOG_TOPIC = "movies_catalog_enriched"
REGISTRATION_TOPIC, SIGN_IN_TOPIC, SIGN_OUT_TOPIC = USER_TOPICS[:3]
ITEM_VIEW_TOPIC, CART_TOPIC, CHECKOUT_TOPIC = USER_TOPICS[3:]

# Accepted payment methods of checkout events, exactly as sent.
PAYMENT_METHODS = ["Cash", "Card"]


def distinct_records(messages: DataFrame, topics: list[str] | None = None,
                     columns: list[str] | None = None) -> DataFrame:
    """One row per record identity, optionally for some topics and columns only.

    Records sharing (topic, partition, offset) are whole copies, so a plain
    ``distinct`` over the kept columns removes them: a hash aggregation with a
    map-side pass, where ``dropDuplicates`` on the identity alone would carry
    the binary value through a sort-based aggregate.  The topic filter and the
    projection run before the shuffle, so only the needed columns of the
    needed topics move.
    """
    if topics is not None:
        messages = messages.where(F.col("topic").isin(topics))
    if columns is not None:
        keep = list(dict.fromkeys(RECORD_ID + columns))
        messages = messages.select(*keep)
    return messages.distinct()


def event_time(topic: str):
    """Parsed event time of a decoded row of ``topic``."""
    if topic == CATALOG_TOPIC:
        return parse_utc_time(F.col("event_time"), CATALOG_EVENT_TIME)
    return parse_utc_time(F.col("timestamp"), ISO_EVENT_TIME)


def decode_records(records: DataFrame, subjects: dict[str, SubjectSchemas],
                   keep: list[str], use_header: bool = True, only: list[str] | None = None) -> DataFrame:
    """Decode the ``value`` of each record into flat columns after ``keep``.

    Adds the fields of the subjects' latest schemas (all, or those in
    ``only``) and ``decoded``.
    """
    topic = F.col("topic") if len(subjects) > 1 else None
    rec = decode_frames(F.col("value"), subjects, topic=topic, use_header=use_header, only=only)
    return records.select(*keep, rec.alias("_rec")).select(*keep, "_rec.*")


def land_topic(messages: DataFrame, subjects: dict[str, SubjectSchemas], topic: str,
               keep: tuple = ("partition", "offset"), extra: tuple = (),
               dedupe: bool = True, only: list[str] | None = None) -> DataFrame:
    """Decoded rows of one topic with a parsed ``event_ts``.

    One row per record; unreadable records keep their identity with all
    decoded columns null.  ``extra`` names record columns (such as the broker
    ``timestamp``) to carry along, renamed with a ``broker_`` prefix.  A job
    whose result cannot change when a record appears twice (distinct counts,
    latest-row picks, session pairing) passes ``dedupe=False`` and saves the
    shuffle that removes copies.  ``only`` limits the decoded fields (the
    event time's source field is always kept).
    """
    subject = {topic: subjects[topic]}
    if only is not None:
        only = list(dict.fromkeys([*only, "event_time" if topic == CATALOG_TOPIC else "timestamp"]))
    cols = ["value", *keep, *extra]
    if dedupe:
        records = distinct_records(messages, [topic], cols)
    else:
        records = messages.where(F.col("topic") == topic).select(*dict.fromkeys(RECORD_ID + cols))
    for c in extra:
        records = records.withColumnRenamed(c, f"broker_{c}")
    carry = [*keep, *(f"broker_{c}" for c in extra)]
    decoded = decode_records(records, subject, carry, only=only)
    fields = [c for c in decoded.columns if c not in carry and c != "decoded"]
    return decoded.select(*keep, *fields, event_time(topic).alias("event_ts"),
                          *(f"broker_{c}" for c in extra))


CONFORMED_FIELDS = ["user_id", "event_name", "timestamp", "age", "masked_email", "preferred_language",
                    "item_id", "cart_id", "payment_method"]


def conform_user_events(messages: DataFrame, subjects: dict[str, SubjectSchemas],
                        with_decoded: bool = False, fields: list[str] | None = None,
                        extra: tuple = (), dedupe: bool = True) -> DataFrame:
    """The six user event kinds in one table with every contract field.

    Decodes all six topics in one pass (one decoder call per Arrow batch);
    fields a kind lacks are null and ``referrer`` is dropped.  ``fields``
    narrows the decoded fields for jobs that need only some of them; ``extra``
    and ``dedupe`` are those of ``land_topic``.
    """
    present = {t: subjects[t] for t in USER_TOPICS if t in subjects}
    if dedupe:
        records = distinct_records(messages, USER_TOPICS, ["value", *extra])
    else:
        records = messages.where(F.col("topic").isin(USER_TOPICS)).select(*RECORD_ID, "value", *extra)
    records = records.withColumnsRenamed({c: f"broker_{c}" for c in extra})
    broker = [f"broker_{c}" for c in extra]
    wanted = CONFORMED_FIELDS if fields is None else [f for f in CONFORMED_FIELDS if f in fields or f == "timestamp"]
    decoded = decode_records(records, present, [*RECORD_ID, *broker], only=wanted)
    event_ts = parse_utc_time(F.col("timestamp"), ISO_EVENT_TIME).alias("event_ts")
    out = ["topic", "partition", "offset", *wanted[:3], event_ts, *wanted[3:]] if fields is None else \
        ["topic", "partition", "offset", *wanted, event_ts]
    if with_decoded:
        out.append("decoded")
    return decoded.select(*out, *broker)


# Fields of each user event kind, in contract order.
USER_EVENT_FIELDS = {
    REGISTRATION_TOPIC: ["user_id", "event_name", "timestamp", "age", "masked_email", "preferred_language"],
    SIGN_IN_TOPIC: ["user_id", "event_name", "timestamp"],
    SIGN_OUT_TOPIC: ["user_id", "event_name", "timestamp"],
    ITEM_VIEW_TOPIC: ["user_id", "event_name", "timestamp", "item_id"],
    CART_TOPIC: ["user_id", "event_name", "timestamp", "item_id", "cart_id"],
    CHECKOUT_TOPIC: ["user_id", "event_name", "timestamp", "cart_id", "payment_method"],
}


def event_contract_violations(conformed: DataFrame) -> DataFrame:
    """Decoded user events that break their topic's contract, with the first broken rule.

    Rules in order: null_field, wrong_event_name, bad_timestamp, bad_payment.
    Expects ``conform_user_events(..., with_decoded=True)``.
    """
    topic = F.col("topic")
    null_field = F.lit(False)
    wrong_name = F.lit(False)
    for t, fields in USER_EVENT_FIELDS.items():
        any_null = F.lit(False)
        for f in fields:
            any_null = any_null | F.col(f).isNull()
        null_field = null_field | ((topic == t) & any_null)
        wrong_name = wrong_name | ((topic == t) & (F.col("event_name") != EVENT_NAMES[t]))
    bad_payment = (topic == CHECKOUT_TOPIC) & ~F.col("payment_method").isin(PAYMENT_METHODS)
    rule = (F.when(null_field, "null_field")
            .when(wrong_name, "wrong_event_name")
            .when(F.col("event_ts").isNull(), "bad_timestamp")
            .when(bad_payment, "bad_payment"))
    return (conformed.where(F.col("decoded"))
            .select("topic", "partition", "offset", rule.alias("rule"))
            .where(F.col("rule").isNotNull()))


def frame_columns(records: DataFrame) -> DataFrame:
    """Add magic, schema_id and body columns, split from ``value`` without checks."""
    v = F.col("value")
    return records.withColumns({"magic": magic_byte(v), "schema_id": schema_id(v), "body": body(v)})


def _registered(subjects: dict[str, SubjectSchemas]):
    cond = F.lit(False)
    for t, s in subjects.items():
        cond = cond | ((F.col("topic") == t) & F.col("schema_id").isin(sorted(s.schemas)))
    return F.coalesce(cond, F.lit(False))


def bad_frames(messages: DataFrame, subjects: dict[str, SubjectSchemas]) -> DataFrame:
    """Every record whose frame or body is bad, with the first reason that applies.

    Reasons in order: null_value, short_value, bad_magic, unknown_schema
    (the header's id is not a version of the topic's subject), undecodable.
    """
    records = frame_columns(distinct_records(messages, None, ["value"]))
    decoded = decode_records(records.select(*RECORD_ID, "value", "magic", "schema_id"),
                             {t: s for t, s in subjects.items()},
                             [*RECORD_ID, "value", "magic", "schema_id"])
    v = F.col("value")
    reason = (F.when(v.isNull(), "null_value")
              .when(is_short(v), "short_value")
              .when(F.col("magic") != 0, "bad_magic")
              .when(~_registered(subjects), "unknown_schema")
              .when(~F.col("decoded"), "undecodable"))
    return (decoded.select(*RECORD_ID, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def schema_usage(messages: DataFrame, subjects: dict[str, SubjectSchemas]) -> DataFrame:
    """Records per topic and header schema id, flagging ids not registered for the topic."""
    records = distinct_records(messages, None, ["value"]) \
        .select("topic", schema_id(F.col("value")).alias("schema_id"))
    counts = records.groupBy("topic", "schema_id").agg(F.count(F.lit(1)).alias("records"))
    return counts.select("topic", "schema_id", "records", _registered(subjects).alias("registered"))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct payload (topic, key, value) with its first position and copies.

    The first copy is the earliest by broker time, then partition, then
    offset.  ``min_by`` over a struct aggregates partially on the map side, so
    a payload repeated many times never gathers its copies in one task.
    """
    records = distinct_records(messages, None, ["key", "value", "timestamp"]) \
        .where(F.col("value").isNotNull())
    first = F.min_by(F.struct("partition", "offset"), F.struct("timestamp", "partition", "offset"))
    return (records.groupBy("topic", "key", "value")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select("topic", "key", "value", F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset"), "copies"))


def topic_reconciliation(messages: DataFrame, subjects: dict[str, SubjectSchemas]) -> DataFrame:
    """Per topic: records, null, short and undecodable values, decoded rows and distinct payloads."""
    records = distinct_records(messages, None, ["key", "value"])
    decoded = decode_records(records, subjects, ["topic", "key", "value"])
    v = F.col("value")
    stats = decoded.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(v.isNull(), 1)).alias("null_values"),
        F.count(F.when(is_short(v), 1)).alias("short_values"),
        F.count(F.when(v.isNotNull() & ~is_short(v) & ~F.coalesce(F.col("decoded"), F.lit(False)), 1))
        .alias("undecodable"),
    )
    payloads = (records.where(v.isNotNull()).select("topic", "key", "value").distinct()
                .groupBy("topic").agg(F.count(F.lit(1)).alias("distinct_payloads")))
    return (stats.join(payloads, "topic", "left")
            .select("topic", "records", "null_values", "short_values", "undecodable",
                    (F.col("records") - F.col("null_values") - F.col("short_values")
                     - F.col("undecodable")).alias("decoded"),
                    F.coalesce(F.col("distinct_payloads"), F.lit(0)).cast("bigint").alias("distinct_payloads")))


def decode_strict(messages: DataFrame, subject: SubjectSchemas, topic: str = CATALOG_TOPIC,
                  schema_id_: int | None = None) -> DataFrame:
    """Decode a topic's bodies with one schema, failing the job on any unreadable message.

    The header is ignored.  A null value gives a row of nulls; a non-null
    value of 5 bytes or fewer, or a body that cannot be read, raises when the
    job runs.
    """
    sid = subject.latest_id if schema_id_ is None else schema_id_
    only = SubjectSchemas({sid: subject.schemas[sid]}, sid)
    records = distinct_records(messages, [topic], ["value"])
    decoded = decode_records(records, {topic: only}, ["partition", "offset", "value"], use_header=False)
    bad = F.col("value").isNotNull() & ~F.coalesce(F.col("decoded"), F.lit(False))
    check = F.when(bad, F.raise_error(F.concat(
        F.lit(f"unreadable message in {topic} at partition "), F.col("partition").cast("string"),
        F.lit(" offset "), F.col("offset").cast("string")))).otherwise(F.lit(True))
    fields = [c for c in decoded.columns if c not in ("partition", "offset", "value", "decoded")]
    return decoded.where(check).select("partition", "offset", *fields)


def decode_with_latest_schema(messages: DataFrame, subject: SubjectSchemas,
                              topic: str = ITEM_VIEW_TOPIC) -> DataFrame:
    """Decode a topic with only its subject's latest schema, ignoring the header id.

    Bodies written with an older version that the latest cannot read come out
    as all-null rows, which shows the records such a consumer loses.
    """
    records = distinct_records(messages, [topic], ["value"])
    decoded = decode_records(records, {topic: subject}, ["partition", "offset"], use_header=False)
    return decoded.drop("decoded")
