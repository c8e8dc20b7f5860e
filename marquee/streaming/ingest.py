"""Seven-topic ingest: decode each topic and append it to its warehouse table.

One streaming query per route, each with its own checkpoint, reads its topic
from the earliest offset, decodes permissively (unreadable records become
all-null rows) and appends every non-empty micro-batch to the route's table
through an idempotent per-batch write.  A restart resumes from the checkpoint;
a batch that was being written when the job stopped is written again over its
own partition, so every record is loaded exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.avro import SubjectSchemas
from marquee.operators import landing as L
from marquee.session import stream_settings
from marquee.streaming.erasure import without_erased
from marquee.streaming.sinks import batch_partition, idempotent_writer, read_batches


def land_stream(stream: DataFrame, subjects: dict[str, SubjectSchemas], topic: str,
                extra: tuple = (), event_watermark: str | None = None) -> DataFrame:
    """Streaming form of ``land_topic``: decoded rows of one topic with ``event_ts``.

    Copies of a record are left to the sink, which knows what is loaded (see
    ``start_routes``).  A job that aggregates by event time passes
    ``event_watermark``: rows without an event time are skipped, the watermark
    is event time with that delay, and the job removes copies per window (see
    ``marquee.streaming.metrics``).  ``extra`` carries record columns, renamed
    with a ``broker_`` prefix.
    """
    records = stream.where(F.col("topic") == topic)
    records = records.select("partition", "offset", "value",
                             *(F.col(c).alias(f"broker_{c}") for c in extra))
    carry = ["partition", "offset", *(f"broker_{c}" for c in extra)]
    decoded = L.decode_records(records, {topic: subjects[topic]}, carry)
    fields = [c for c in decoded.columns if c not in carry and c != "decoded"]
    rows = decoded.select("partition", "offset", *fields,
                          L.event_time(topic).alias("event_ts"), *carry[2:])
    if event_watermark is not None:
        rows = rows.where(F.col("event_ts").isNotNull()).withWatermark("event_ts", event_watermark)
    return rows


@dataclass(frozen=True)
class Route:
    topic: str
    table_name: str


ROUTES = [Route(t, L.ROUTE_TABLES[t]) for t in L.ALL_TOPICS]


def route_paths(run_dir: str, route: Route) -> tuple[str, str]:
    """(table folder, checkpoint folder) of a route below ``run_dir``."""
    return (f"{run_dir}/tables/{route.table_name}", f"{run_dir}/checkpoints/{route.topic}")


def record_writer(table_path: str):
    """The route sink: one partition per batch, records that are loaded already left out."""
    return idempotent_writer(table_path, dedupe_keys=["partition", "offset"])


def start_routes(spark: SparkSession, source, subjects: dict[str, SubjectSchemas], run_dir: str,
                 trigger: dict | None = None, routes: list[Route] | None = None,
                 batch_writer=record_writer, extra: tuple = ()) -> list:
    """Start one ingest query per route; ``source(topics)`` returns a topic stream.

    ``batch_writer(table_path)`` makes each route's ``foreachBatch`` function.
    The queries keep no state: a replayed batch is rewritten over its own
    partition, and the writer leaves out records that an earlier batch loaded.
    ``extra`` record columns are loaded as well (see ``land_stream``).  Rows of
    erased users stay out (see ``marquee.streaming.erasure``).
    """
    def without_erased_users(write):
        return lambda batch, batch_id: write(without_erased(batch, run_dir), batch_id)
    queries = []
    for route in routes or ROUTES:
        if route.topic not in subjects:
            continue
        table, checkpoint = route_paths(run_dir, route)
        rows = land_stream(source([route.topic]), subjects, route.topic, extra)
        writer = (rows.writeStream.foreachBatch(without_erased_users(batch_writer(table)))
                  .option("checkpointLocation", checkpoint)
                  .queryName(f"ingest_{route.topic}"))
        writer = writer.trigger(**(trigger or {"processingTime": "1 second"}))
        with stream_settings(spark):
            queries.append(writer.start())
    return queries


def _no_field(table: DataFrame) -> Column:
    """Whether a loaded row is an unreadable record, with all its decoded columns null."""
    fields = [c for c in table.columns if c not in ("partition", "offset", "event_ts", "batch_id", "broker_timestamp")]
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in fields], F.lit(True))


def logged_writer(table_path: str):
    """The route sink with a log of what each batch brought in, per hour of broker time, in ``<table>_log``.

    The log is counted from the rows just written, so copies and records that
    an earlier batch loaded are not in it, and a batch that runs again replaces
    its entries.  The rows need broker_timestamp.
    """
    load = record_writer(table_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        load(batch, batch_id)
        rows = read_batches(batch.sparkSession, batch_partition(table_path, batch_id))
        if rows is not None:
            (rows.groupBy(F.date_trunc("hour", "broker_timestamp").alias("batch_start"))
             .agg(F.count(F.lit(1)).alias("rows_loaded"), F.count_if(_no_field(rows)).alias("null_records"),
                  F.max("event_ts").alias("newest_event_ts"))
             .write.mode("overwrite").parquet(batch_partition(f"{table_path}_log", batch_id)))
    return write


def load_log(spark: SparkSession, run_dir: str, routes: list[Route] | None = None) -> DataFrame:
    """topic, batch_start, rows_loaded, null_records and newest_event_ts of every hour with records."""
    parts = [spark.createDataFrame([], "topic string, batch_start timestamp, rows_loaded bigint, null_records bigint, "
                                       "newest_event_ts timestamp")]
    for route in routes or ROUTES:
        log = read_batches(spark, f"{route_paths(run_dir, route)[0]}_log")
        if log is not None:      # an hour may be spread over several micro-batches
            parts.append(log.groupBy(F.lit(route.topic).alias("topic"), "batch_start").agg(
                F.sum("rows_loaded").alias("rows_loaded"), F.sum("null_records").alias("null_records"),
                F.max("newest_event_ts").alias("newest_event_ts")))
    return reduce(DataFrame.unionByName, parts)


def await_all(queries: list) -> None:
    """Wait for every query; when one fails, the others are stopped and its failure is raised."""
    running = list(queries)
    while running:
        for query in list(running):
            try:
                if query.awaitTermination(1):
                    running.remove(query)
            except StreamingQueryException:
                for other in queries:
                    other.stop()
                raise


def route_report(spark: SparkSession, run_dir: str, routes: list[Route] | None = None) -> DataFrame:
    """Rows loaded and all-null records per route, read from the route tables."""
    parts = []
    for route in routes or ROUTES:
        table = read_batches(spark, route_paths(run_dir, route)[0])
        if table is None:
            counts = spark.range(1).select(F.lit(0).cast("bigint").alias("rows_loaded"),
                                           F.lit(0).cast("bigint").alias("null_records"))
        else:
            counts = table.agg(F.count(F.lit(1)).alias("rows_loaded"), F.count_if(_no_field(table)).alias("null_records"))
        parts.append(counts.select(F.lit(route.topic).alias("topic"),
                                   F.lit(route.table_name).alias("table_name"),
                                   "rows_loaded", "null_records"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loaded_records(spark: SparkSession, run_dir: str, routes: list[Route] | None = None) -> DataFrame:
    """How many table rows carry each record (topic, partition, offset) across the route tables."""
    parts = []
    for route in routes or ROUTES:
        table = read_batches(spark, route_paths(run_dir, route)[0])
        if table is not None:
            parts.append(table.select(F.lit(route.topic).alias("topic"), "partition", "offset"))
    if not parts:
        return spark.range(0).select(F.lit("").alias("topic"), F.lit(0).alias("partition"),
                                     F.lit(0).cast("bigint").alias("offset"),
                                     F.lit(0).cast("bigint").alias("times_loaded"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("times_loaded"))
