"""Minute-batch watermark rules applied by a stream with any trigger size.

A watermarked stream that receives one broker minute per micro-batch drops a
record from every window that had closed before its minute arrived (window
end at or before the largest earlier event time minus the delay).  These jobs
give exactly that result while the stream itself takes many minutes per
micro-batch: inside each micro-batch the rule is applied minute by minute (a
running maximum over the batch's minutes, seeded with the saved maximum), and
between micro-batches the open windows and the maximum event time are kept
in a state table written per batch id.  A minute may go on in the next
micro-batch: the state names the last minute and what was seen before it, and
a window that this minute can still change stays open and is written again.

Each ``foreachBatch`` call reads the state of the previous batch id and
overwrites the state and output partitions of its own batch id, so a batch
replayed after a stop (including one stopped in the middle of its write)
gives the same result, and a restart from the stream's checkpoint continues
from the last committed batch.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.lateness import WATERMARK_DELAY_SECONDS, minute_marks
from marquee.operators.windows import HOUR, QUARTER, SLIDING, TUMBLING
from marquee.session import stream_settings
from marquee.streaming.sinks import batch_partition, data_bytes, side_by_side, unseen_rows

OPEN_SCHEMA = T.StructType([
    T.StructField("window_type", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("value", T.DoubleType()), T.StructField("n", T.LongType())])
# A record with the watermark it met.
RECORD_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("event_ts", T.TimestampType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("watermark", T.TimestampType())])
# The largest event time so far, the last broker minute, and the largest event time before that minute.
MARK_SCHEMA = T.StructType([T.StructField(c, T.TimestampType()) for c in ("seen", "minute", "seen_before")])
NO_MARK = (None, None, None)
# A small batch is written by few tasks, as starting one takes longer than its rows.  The open
# windows that it carries on count as well, by the size of their files.
ROWS_PER_TASK = 50_000
STATE_BYTES_PER_TASK = 2_000_000


def _read_state(spark: SparkSession, state: str, batch_id: int, mark: tuple | None):
    """The open windows and the times that the batch before saved; ``mark`` has the times if they are still known."""
    if batch_id == 0:
        return spark.createDataFrame([], OPEN_SCHEMA), NO_MARK
    try:
        open_windows = spark.read.schema(OPEN_SCHEMA).parquet(batch_partition(f"{state}/open", batch_id - 1))
        if mark is None:
            mark = tuple(spark.read.schema(MARK_SCHEMA).parquet(batch_partition(f"{state}/mark", batch_id - 1)).first() or NO_MARK)
    except AnalysisException as exc:
        raise RuntimeError(f"no saved state for batch {batch_id - 1} in {state}") from exc
    return open_windows, mark


def _mark_row(spark: SparkSession, mark: tuple) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(*(F.lit(at).cast("timestamp").alias(name) for at, name in zip(mark, MARK_SCHEMA.names)))


def _next_mark(minutes: DataFrame, mark: tuple) -> tuple:
    """The saved times after a batch with these ``minute_marks``, and the batch's size, lowest and highest offset."""
    seen, minute, seen_before = mark
    last, newest, earlier, size, low, high = minutes.agg(
        F.max("batch"), F.max("newest"), F.max_by("seen", "batch"), F.sum("size"), F.min("low"), F.max("high")).first()
    if last is not None and (minute is None or last > minute):
        minute, seen_before = last, earlier
    return (max((t for t in (seen, newest) if t is not None), default=None), minute, seen_before), size or 0, (low, high)


def _watermarks(minutes: DataFrame, mark: tuple, delay_seconds: int) -> DataFrame:
    """The watermark that the records of each broker minute met."""
    _, minute, seen_before = mark
    seen = F.col("seen")
    if minute is not None:   # the rest of a minute meets the watermark that its start met
        seen = F.when(F.col("batch") == F.lit(minute), F.lit(seen_before).cast("timestamp")).otherwise(seen)
    return minutes.select("batch", (seen - F.expr(f"INTERVAL {delay_seconds} SECONDS")).alias("watermark"))


def _in_windows(records: DataFrame, windows: list[tuple]) -> DataFrame:
    """Every record in each of its windows, and whether the window had closed before the record came."""
    parts = []
    for window_type, size, slide in windows:
        win = F.window("event_ts", size, slide) if slide else F.window("event_ts", size)
        parts.append(records.withColumn("w", win).select(
            F.lit(window_type).alias("window_type"), "key", F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"), "partition", "offset", "event_ts", "watermark", "value"))
    refused = F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))
    return reduce(DataFrame.unionByName, parts).withColumn("refused", refused)


def minute_rule_writer(state: str, output: str, windows: list[tuple],
                       emit_closed_only: bool, key: str | None = None, value: str | None = None,
                       delay_seconds: int = WATERMARK_DELAY_SECONDS):
    """A ``foreachBatch`` function applying the minute rule and carrying open windows.

    With ``emit_closed_only`` (append mode) a window is written when the
    watermark has passed its end, and again while the minute that closed it goes
    on; the latest row counts.  Otherwise (update mode)
    every window a batch changed is written with the batch's new total.  Rows
    that came after a window of theirs had closed go to ``refused`` beside the
    state, one for each such window, with the watermark they met.
    """
    records, late = f"{state}/records", f"{state}/refused"
    keys = ["window_type", "key", "window_start", "window_end"]
    marks = {}      # of the latest batch, so that only the first one after a start has to read them

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession      # the stream's own session, with its number of partitions
        # A record delivered twice counts once, also when its copy comes in a later batch.
        arrived = batch.where(F.col("event_ts").isNotNull()).select(
            "partition", "offset", "event_ts", "broker_timestamp",
            (F.col(key).cast("string") if key else F.lit("")).alias("key"),
            (F.col(value).cast("double") if value else F.lit(0.0)).alias("value")).dropDuplicates(["partition", "offset"]).persist()
        previous, mark = _read_state(spark, state, batch_id, marks.get(batch_id - 1))
        # A copy of an earlier record changes no mark: its minute and its event time have been seen.
        minutes = minute_marks(arrived, mark[0], F.count("*").alias("size"), F.min("offset").alias("low"),
                               F.max("offset").alias("high")).persist()
        merged = None
        try:
            now, size, offsets = _next_mark(minutes, mark)
            tasks = math.ceil(size / ROWS_PER_TASK + sum(data_bytes(spark, previous).values()) / STATE_BYTES_PER_TASK) or 1

            def write(rows: DataFrame, table: str):
                return lambda: rows.coalesce(tasks).write.mode("overwrite").parquet(batch_partition(table, batch_id))

            write(unseen_rows(arrived, records, batch_id, ["partition", "offset"], offsets)
                  .withColumn("batch", F.date_trunc("minute", "broker_timestamp"))
                  .join(F.broadcast(_watermarks(minutes, mark, delay_seconds)), "batch", "left")
                  .select(*RECORD_SCHEMA.names), records)()
            placed = _in_windows(spark.read.schema(RECORD_SCHEMA).parquet(batch_partition(records, batch_id)), windows)
            refused = placed.where("refused").select("partition", "offset", "event_ts", "window_type", "window_start", "window_end", "watermark")
            new = placed.where("not refused").select(*keys, "value", F.lit(1).cast("bigint").alias("n"), F.lit(True).alias("_changed"))
            merged = (previous.select(*keys, "value", "n", F.lit(False).alias("_changed")).unionByName(new).groupBy(*keys)
                      .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"), F.sum("n").alias("n"), F.max("_changed").alias("_changed"))).persist()
            closed, settled = (
                F.lit(False) if seen is None else F.col("window_end") <= F.lit(seen - dt.timedelta(seconds=delay_seconds))
                for seen in (now[0], now[2]))
            emitted = merged.where(closed) if emit_closed_only else merged.where("_changed")
            side_by_side(spark, write(refused, late), write(emitted.drop("_changed"), output),
                         write(merged.where(~settled).select(*OPEN_SCHEMA.names), f"{state}/open"),
                         write(_mark_row(spark, now), f"{state}/mark"))
            marks.clear()
            marks[batch_id] = now
        finally:
            for kept in (merged, minutes, arrived):
                if kept is not None:
                    kept.unpersist()
    return step


REGISTRATION_WINDOWS = [(TUMBLING, HOUR, None), (SLIDING, HOUR, QUARTER)]
DAY_WINDOWS = [("day", "1 day", None)]


def refused_rows(spark: SparkSession, run_dir: str) -> DataFrame:
    """The rows that a minute-rule stream refused, once for every window that was closed when they came."""
    return spark.read.parquet(f"{run_dir}/state/refused").drop("batch_id")


def window_count_rows(output_table: DataFrame) -> DataFrame:
    """The registration metric rows of an append-mode minute-rule output table, the latest of each window."""
    latest = output_table.groupBy("window_start", "window_end", "window_type").agg(F.max_by("n", "batch_id").alias("n"))
    return latest.select("window_start", "window_end", "window_type", F.col("n").alias("registration_count"))


def daily_total_rows(output_table: DataFrame) -> DataFrame:
    """Latest written total per movie and day of an update-mode minute-rule output table."""
    latest = output_table.groupBy("key", "window_start").agg(
        F.max_by(F.struct("window_end", "value"), "batch_id").alias("_r"))
    return latest.select(F.col("key").alias("movie_id"), "window_start", "_r.window_end",
                         F.col("_r.value").alias("total_sales"))


def start_minute_rule_stream(spark: SparkSession, rows: DataFrame, run_dir: str, windows: list[tuple],
                             emit_closed_only: bool, key: str | None = None, value: str | None = None,
                             trigger: dict | None = None, writer=None):
    """Start a stream of landed rows (with ``broker_timestamp``) under the minute rule.

    Output goes to ``<run_dir>/output`` and state to ``<run_dir>/state``, both
    per batch id; ``writer`` can wrap the ``foreachBatch`` function.
    """
    step = minute_rule_writer(f"{run_dir}/state", f"{run_dir}/output", windows,
                              emit_closed_only, key, value)
    if writer is not None:
        step = writer(step)
    with stream_settings(spark):
        return (rows.writeStream.foreachBatch(step)
                .option("checkpointLocation", f"{run_dir}/checkpoint")
                .trigger(**(trigger or {"processingTime": "1 minute"})).start())
