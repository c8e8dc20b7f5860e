"""Jobs over the delivered catalog files (one row per line in ``catalog_lines``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.avro import encode_frames
from marquee.operators import catalog as C
from marquee.operators.landing import CATALOG_TOPIC
from marquee.session import new_run_dir, use_utc
from marquee.sources.registry import load_subjects
from marquee.sources.sinks import overwrite_parquet, write_quarantine, write_topic
from marquee.sources.tables import read_table, schema_registry


def _lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "catalog_lines")


def list_item_ids(spark: SparkSession, root: str) -> DataFrame:
    """Item id token of every ITEM line of every catalog file, unchecked, repeats kept."""
    return C.list_item_ids(_lines(spark, root))


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed movie rows of every delivered file, not yet written."""
    return C.staged_catalog(_lines(spark, root))


def catalog_to_staging(spark: SparkSession, root: str, staging: str | None = None) -> DataFrame:
    """Parse every catalog file and replace the staged catalog folder with the rows."""
    target = staging or new_run_dir(spark, "staging/catalog")
    overwrite_parquet(staged_rows(spark, root), target)
    return spark.read.parquet(target)


def latest_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One current row per movie from the latest file listing it."""
    return C.latest_catalog(_lines(spark, root))


def catalog_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Catalog records parsing drops, with the first missing field, written to quarantine."""
    return write_quarantine(spark, C.catalog_rejects(_lines(spark, root)), "catalog_rejects")


def _publish_time(publish_time: dt.datetime | None) -> dt.datetime:
    t = publish_time or dt.datetime.now(dt.timezone.utc)
    return t.replace(microsecond=0)


def catalog_events(spark: SparkSession, root: str, publish_time: dt.datetime | None = None) -> DataFrame:
    """Catalog event rows for the staged rows, stamped with one publish time."""
    t = _publish_time(publish_time)
    return C.catalog_events(staged_rows(spark, root), F.lit(t).cast("timestamp"))


def catalog_messages(events: DataFrame, schema_json: str, schema_id: int) -> DataFrame:
    """Keyed, framed catalog messages: key is the movie id text, value header + Avro body."""
    record = F.struct("event_name", "movie_id", "title", "parsed_price", "event_time")
    return events.select(F.col("movie_id").cast("string").cast("binary").alias("key"),
                         encode_frames(record, schema_json, schema_id).alias("value"))


def catalog_publish(spark: SparkSession, root: str, publish_time: dt.datetime | None = None,
                    topic_path: str | None = None, fmt: str = "parquet",
                    options: dict | None = None) -> DataFrame:
    """Stage the catalog, then publish every staged row to the catalog topic.

    Returns the messages as written (topic, key, value).
    """
    use_utc(spark)
    staged = catalog_to_staging(spark, root)
    subject = load_subjects(schema_registry(spark, root), [CATALOG_TOPIC])[CATALOG_TOPIC]
    sid = subject.latest_id
    events = C.catalog_events(staged, F.lit(_publish_time(publish_time)).cast("timestamp"))
    messages = catalog_messages(events, subject.schemas[sid], sid)
    target = topic_path or new_run_dir(spark, f"topics/{CATALOG_TOPIC}")
    write_topic(messages, CATALOG_TOPIC, target, fmt, options)
    if fmt != "parquet":
        return messages.withColumn("topic", F.lit(CATALOG_TOPIC)).select("topic", "key", "value")
    return spark.read.parquet(target).select("topic", "key", "value")


# Reference SQL (DuckDB) over the same tables.  It follows the text rules
# directly: join each file's lines with "\n", split the text on "\n\n", drop an
# empty final piece, and read the fields from each piece's lines.
_CATALOG_RECORDS_CTE = r"""
WITH files AS (
    SELECT file_name, max(file_time) AS file_time,
           string_agg(line, chr(10) ORDER BY line_no) AS txt
    FROM catalog_lines GROUP BY file_name),
pieces AS (
    SELECT file_name, file_time, string_split(txt, chr(10) || chr(10)) AS parts FROM files),
records AS (
    SELECT file_name, file_time, unnest(parts) AS rec,
           generate_subscripts(parts, 1) AS record_no, len(parts) AS n
    FROM pieces),
typed AS (
    SELECT file_name, file_time, record_no, ls[1] AS first_line,
           TRY_CAST(nullif(regexp_extract(ls[1], 'ITEM (\d+)', 1), '') AS INTEGER) AS movie_id,
           substr(list_filter(ls, lambda l: starts_with(l, 'Title='))[1], 7) AS title,
           substr(list_filter(ls, lambda l: starts_with(l, 'ListPrice='))[1], 11) AS price_text
    FROM (SELECT *, string_split(rec, chr(10)) AS ls FROM records
          WHERE NOT (record_no = n AND rec = ''))),
parsed AS (
    SELECT *, TRY_CAST(nullif(regexp_extract(price_text, '\$(\d+\.\d+)', 1), '') AS FLOAT) AS parsed_price
    FROM typed)
"""

STAGED_CATALOG_SQL = _CATALOG_RECORDS_CTE + """
SELECT movie_id, title AS "Title", parsed_price FROM parsed
WHERE movie_id IS NOT NULL AND title IS NOT NULL AND parsed_price IS NOT NULL
"""

LATEST_CATALOG_SQL = _CATALOG_RECORDS_CTE + """
SELECT movie_id, title, parsed_price, file_name FROM parsed
WHERE movie_id IS NOT NULL AND title IS NOT NULL AND parsed_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id
                           ORDER BY file_time DESC, file_name DESC, record_no) = 1
"""

CATALOG_REJECTS_SQL = _CATALOG_RECORDS_CTE + """
SELECT file_name, record_no::INTEGER AS record_no, first_line,
       CASE WHEN movie_id IS NULL THEN 'no_id'
            WHEN title IS NULL THEN 'no_title'
            WHEN price_text IS NULL THEN 'no_price'
            ELSE 'bad_price' END AS reason
FROM parsed
WHERE movie_id IS NULL OR title IS NULL OR parsed_price IS NULL
"""

ITEM_IDS_SQL = r"""
SELECT toks[2] AS item_id
FROM (SELECT regexp_split_to_array(trim(line, ' ' || chr(9) || chr(13)), '[ \t\r]+') AS toks
      FROM catalog_lines WHERE starts_with(line, 'ITEM'))
WHERE len(toks) >= 2
"""


def catalog_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that change a movie's list price, with the previous price."""
    return C.price_changes(_lines(spark, root))

PRICE_CHANGES_SQL = _CATALOG_RECORDS_CTE + """
SELECT movie_id, file_name, file_time, previous_price, parsed_price,
       parsed_price::DOUBLE - previous_price::DOUBLE AS change
FROM (
    SELECT movie_id, file_name, file_time, parsed_price,
           lag(parsed_price) OVER (PARTITION BY movie_id ORDER BY file_time, file_name) AS previous_price
    FROM (SELECT * FROM parsed
          WHERE movie_id IS NOT NULL AND title IS NOT NULL AND parsed_price IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY movie_id, file_name ORDER BY record_no) = 1))
WHERE previous_price IS NOT NULL AND previous_price <> parsed_price
"""
