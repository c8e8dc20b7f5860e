"""Streaming window metrics and running totals.

* Registration windows (append mode): counts per one-hour tumbling window and
  per one-hour window sliding by 15 minutes, under a 10-minute event-time
  watermark; each window is written once, after the watermark passes its end.
  Copies of a record are removed per (window, record), and tumbling hours are
  the sliding windows that start on the hour, so one aggregation serves both.
* Distinct registering users (append mode): windows are assigned, (window,
  user) pairs de-duplicated with watermark-bounded state, then counted.
* Daily list-price totals (update mode): every micro-batch writes the totals
  it changed, with its batch id; the current total is the latest row per key.

All sinks are the idempotent per-batch writers of ``marquee.streaming.sinks``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.windows import DAY, HOUR, QUARTER, SLIDING, TUMBLING

WATERMARK = "10 minutes"


def _both_window_types(sliding: DataFrame, count_col: str = "registration_count") -> DataFrame:
    """Rows of one sliding aggregation as sliding windows, and again as tumbling windows.

    A one-hour tumbling window [h, h + 1 hour) is exactly the sliding window
    starting on the hour, with the same rows and the same closing time, so one
    stateful aggregation serves both window types.
    """
    on_the_hour = F.minute(F.col("w.start")) == 0
    types = F.when(on_the_hour, F.array(F.lit(TUMBLING), F.lit(SLIDING))).otherwise(F.array(F.lit(SLIDING)))
    return sliding.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          F.explode(types).alias("window_type"), count_col)


def _records_per_window(rows: DataFrame, window, *cols: str) -> DataFrame:
    """Rows with window ``w``, one per record and window.

    Copies of a record (same partition and offset) are removed per window;
    the de-duplication state is keyed by the window, so it is dropped when the
    window closes, and a late row is refused only when its window has closed,
    exactly as the window aggregation itself refuses it.
    """
    return (rows.select(window.alias("w"), "partition", "offset", *cols)
            .dropDuplicates(["w", "partition", "offset"]))


def registration_window_counts(registrations: DataFrame) -> DataFrame:
    """Tumbling and sliding registration counts of a watermarked registration stream."""
    records = _records_per_window(registrations, F.window("event_ts", HOUR, QUARTER))
    sliding = records.groupBy("w").agg(F.count(F.lit(1)).alias("registration_count"))
    return _both_window_types(sliding)


def distinct_registration_window_counts(registrations: DataFrame) -> DataFrame:
    """Distinct users per tumbling and sliding hour of a watermarked registration stream.

    Windows are assigned first, (window, user) pairs de-duplicated with
    watermark-bounded state, and the pairs counted per window.
    """
    users = registrations.where(F.col("user_id").isNotNull())
    pairs = (users.select(F.window("event_ts", HOUR, QUARTER).alias("w"), "user_id")
             .dropDuplicates(["w", "user_id"]))
    counted = pairs.groupBy("w").agg(F.count(F.lit(1)).alias("registration_count"))
    return _both_window_types(counted)


def daily_list_totals(catalog_events: DataFrame) -> DataFrame:
    """Running sum of list prices per movie and UTC day of a watermarked catalog stream."""
    rows = catalog_events.where(F.col("movie_id").isNotNull() & F.col("parsed_price").isNotNull())
    records = _records_per_window(rows, F.window("event_ts", DAY), "movie_id", "parsed_price")
    return (records.groupBy("w", "movie_id")
            .agg(F.sum(F.col("parsed_price").cast("double")).alias("total_sales"))
            .select(F.col("movie_id").cast("string").alias("movie_id"),
                    F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total_sales"))
