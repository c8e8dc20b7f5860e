"""Watermarks over records in arrival order: late-record reports and minute-batch replays.

A stream's watermark is the largest event time seen so far minus a delay.
Which records are behind it depends on arrival order (broker time), so these
jobs compute a running maximum of event time in that order.  The running
maximum is bucketed by broker hour per topic (``marquee.operators.ordered``),
so even the busiest topic is scanned by many tasks.

The replay functions answer what a watermarked micro-batch stream emits when
records arrive one broker minute per batch, without running one Spark job per
minute: the watermark in force for a batch is a running maximum over a table
of one row per broker minute (bounded by the time span, not by the data), and
each record is then kept or dropped by a column comparison.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ordered import running_max
from marquee.session import materialize

WATERMARK_DELAY_SECONDS = 600
ARRIVAL_BUCKET_SECONDS = 3600


def _minus_delay(ts, seconds: int):
    return ts - F.expr(f"INTERVAL {seconds} SECONDS")


def late_events(rows: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                bucket_seconds: int = ARRIVAL_BUCKET_SECONDS) -> DataFrame:
    """Records whose event time is behind the watermark of the records before them.

    ``rows`` has topic, partition, offset, broker_timestamp and event_ts.
    Order is broker time, then partition, then offset, within a topic.
    """
    rows = materialize(rows.where(F.col("event_ts").isNotNull())
                       .select("topic", "partition", "offset", "broker_timestamp", "event_ts"))
    bucket = F.floor(F.unix_seconds("broker_timestamp") / bucket_seconds)
    scanned = running_max(rows, ["topic"], ["broker_timestamp", "partition", "offset"],
                          "event_ts", bucket, "_seen", inclusive=False)
    wm = _minus_delay(F.col("_seen"), delay_seconds)
    late = scanned.withColumn("watermark", wm).where(F.col("event_ts") < F.col("watermark"))
    lateness = (F.unix_micros("watermark") - F.unix_micros("event_ts")) / 1_000_000
    return late.select("topic", "partition", "offset", "event_ts", "watermark",
                       lateness.cast("double").alias("lateness_seconds"))


def minute_marks(rows: DataFrame, seen_before: dt.datetime | None = None, *more: Column) -> DataFrame:
    """Per broker minute (``batch``): its ``newest`` event time and the largest one of the minutes before (``seen``).

    ``seen_before`` is the largest event time of records that arrived before
    these rows (for a replay that continues from saved state); ``more`` are
    further aggregates of each minute.  The table has one row per broker minute
    holding records, so its running maximum is a small global window.
    """
    per_batch = rows.groupBy(F.date_trunc("minute", "broker_timestamp").alias("batch")).agg(F.max("event_ts").alias("newest"), *more)
    w = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.max("newest").over(w)
    return per_batch.withColumn("seen", seen if seen_before is None else F.greatest(seen, F.lit(seen_before)))


def minute_batch_watermarks(rows: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Add ``batch`` (broker minute) and ``wm_before`` (watermark in force for that batch)."""
    marks = minute_marks(rows).select("batch", _minus_delay(F.col("seen"), delay_seconds).alias("wm_before"))
    return rows.withColumn("batch", F.date_trunc("minute", "broker_timestamp")).join(marks, "batch", "left")


def final_watermark(rows: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS):
    """The watermark after all records (largest event time minus the delay), or None."""
    latest = rows.agg(F.max("event_ts")).collect()[0][0]
    return None if latest is None else latest - dt.timedelta(seconds=delay_seconds)


def replayed_window_counts(rows: DataFrame, size: str, slide: str | None, window_type: str,
                           delay_seconds: int = WATERMARK_DELAY_SECONDS,
                           count_distinct_users: bool = False) -> DataFrame:
    """Windows an append-mode stream writes when ``rows`` arrive in broker-minute batches.

    A record counts in a window unless the window had closed (end at or
    before the watermark in force for its batch); a window is written once
    the final watermark passes its end.
    """
    rows = rows.where(F.col("event_ts").isNotNull())
    marked = minute_batch_watermarks(rows, delay_seconds)
    win = F.window("event_ts", size, slide) if slide else F.window("event_ts", size)
    expanded = marked.select(win.alias("w"), "wm_before", "user_id")
    counted = expanded.where(F.col("wm_before").isNull() | (F.col("w.end") > F.col("wm_before")))
    agg = F.count_distinct("user_id") if count_distinct_users else F.count(F.lit(1))
    windows = counted.groupBy("w").agg(agg.alias("registration_count"))
    final = final_watermark(rows, delay_seconds)
    closed = F.lit(False) if final is None else F.col("w.end") <= F.lit(final)
    return windows.where(closed) \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                F.lit(window_type).alias("window_type"), "registration_count")


def replayed_daily_totals(rows: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Latest update-mode row per movie and UTC day when catalog records arrive in
    broker-minute batches; rows of closed days are dropped."""
    rows = rows.where(F.col("movie_id").isNotNull() & F.col("parsed_price").isNotNull()
                      & F.col("event_ts").isNotNull())
    marked = minute_batch_watermarks(rows, delay_seconds)
    expanded = marked.select(F.window("event_ts", "1 day").alias("w"), "wm_before", "movie_id",
                             "parsed_price")
    counted = expanded.where(F.col("wm_before").isNull() | (F.col("w.end") > F.col("wm_before")))
    return (counted.groupBy("w", "movie_id")
            .agg(F.sum(F.col("parsed_price").cast("double")).alias("total_sales"))
            .select(F.col("movie_id").cast("string").alias("movie_id"),
                    F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total_sales"))
