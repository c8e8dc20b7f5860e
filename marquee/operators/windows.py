"""Event-time window metrics: registration counts, distinct users and daily totals.

Windows are half-open, aligned to the Unix epoch in UTC, and only windows
holding rows appear; these are the rules of Spark's ``window`` function, which
these aggregations use directly.  These are the batch forms; exact distinct
counts cannot run as a streaming aggregation, so the streaming forms (which
de-duplicate per window first) live in ``marquee.streaming.metrics``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = "1 hour"
QUARTER = "15 minutes"
DAY = "1 day"
TUMBLING, SLIDING = "tumbling", "sliding"

# Sketch size for approximate distinct counts: theta sketches keep every hash
# up to this many distinct users, so small windows are exact, and larger ones
# have a relative standard error near 1/sqrt(4096) = 1.6%.
THETA_LG_NOMINAL_ENTRIES = 12


def _window(ts: str, size: str, slide: str | None):
    return F.window(ts, size, slide) if slide else F.window(ts, size)


def window_counts(rows: DataFrame, window_type: str, ts: str = "event_ts",
                  size: str = HOUR, slide: str | None = None) -> DataFrame:
    """Rows per window, labelled with ``window_type``."""
    return (rows.groupBy(_window(ts, size, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("registration_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.lit(window_type).alias("window_type"), "registration_count"))


def registrations_tumbling(registrations: DataFrame) -> DataFrame:
    """Registration records per one-hour tumbling window."""
    return window_counts(registrations.where(F.col("event_ts").isNotNull()), TUMBLING)


def _hours_of_pane(pane: str) -> Column:
    """The four sliding hours that a quarter-hour starting at ``pane`` belongs to, one row each."""
    starts = F.sequence(F.col(pane) - F.expr("INTERVAL 45 MINUTES"), F.col(pane), F.expr(f"INTERVAL {QUARTER}"))
    return F.explode(starts).alias("window_start")


def registrations_sliding(registrations: DataFrame) -> DataFrame:
    """Registration records per one-hour window starting every 15 minutes.

    Records are counted once per quarter-hour; only those counts are added up
    into the windows.
    """
    panes = (registrations.where(F.col("event_ts").isNotNull())
             .groupBy(F.window("event_ts", QUARTER)["start"].alias("pane")).agg(F.count(F.lit(1)).alias("n")))
    return (panes.select(_hours_of_pane("pane"), "n").groupBy("window_start")
            .agg(F.sum("n").alias("registration_count"))
            .select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {HOUR}")).alias("window_end"),
                    F.lit(SLIDING).alias("window_type"), "registration_count"))


def registration_metrics(registrations: DataFrame) -> DataFrame:
    """Tumbling and sliding counts in one metric table; a tumbling hour is the sliding one that starts on the hour."""
    sliding = registrations_sliding(registrations)
    types = F.when(F.minute("window_start") == 0, F.array(F.lit(TUMBLING), F.lit(SLIDING))).otherwise(F.array(F.lit(SLIDING)))
    return sliding.withColumn("window_type", F.explode(types))


def distinct_user_counts(rows: DataFrame, window_type: str, size: str = HOUR,
                         slide: str | None = None) -> DataFrame:
    """Distinct non-null user_id per window.

    Spark plans the distinct count as a partial aggregation on (window,
    user_id) before the shuffle, so a user with many rows in one window sends
    one row per task, not all of its rows.
    """
    rows = rows.where(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull())
    return (rows.groupBy(_window("event_ts", size, slide).alias("w"))
            .agg(F.count_distinct("user_id").alias("registration_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.lit(window_type).alias("window_type"), "registration_count"))


def distinct_users_tumbling(registrations: DataFrame) -> DataFrame:
    return distinct_user_counts(registrations, TUMBLING)


def distinct_users_sliding(registrations: DataFrame) -> DataFrame:
    """Distinct users per sliding hour.

    The users of each quarter-hour are the bits of bitmaps of 4 KB, one per
    range of 32,768 ids, and those of four quarter-hours are merged into an
    hour.  The count is exact, and no row per user and window is shuffled.
    """
    users = registrations.where(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull())
    panes = (users.groupBy(F.window("event_ts", QUARTER)["start"].alias("pane"), F.bitmap_bucket_number("user_id").alias("ids"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users")))
    hours = (panes.select(_hours_of_pane("pane"), "ids", "users").groupBy("window_start", "ids")
             .agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("n")))
    return (hours.groupBy("window_start").agg(F.sum("n").alias("registration_count"))
            .select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {HOUR}")).alias("window_end"),
                    F.lit(SLIDING).alias("window_type"), "registration_count"))


def approx_distinct_users_sliding(registrations: DataFrame,
                                  lg_nominal_entries: int = THETA_LG_NOMINAL_ENTRIES) -> DataFrame:
    """Estimated distinct users per sliding hour from a mergeable theta sketch.

    State per window is bounded by the sketch size however many users a
    window holds; windows with at most 2**lg_nominal_entries users are exact.
    """
    rows = registrations.where(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull())
    return (rows.groupBy(_window("event_ts", HOUR, QUARTER).alias("w"))
            .agg(F.theta_sketch_agg("user_id", lg_nominal_entries).alias("_sketch"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.theta_sketch_estimate("_sketch").cast("bigint").alias("approx_users")))


def daily_item_totals(catalog_events: DataFrame) -> DataFrame:
    """Sum of list prices per movie per UTC day, as DOUBLE; movie_id as decimal text."""
    rows = catalog_events.where(F.col("movie_id").isNotNull() & F.col("parsed_price").isNotNull()
                                & F.col("event_ts").isNotNull())
    return (rows.groupBy(F.window("event_ts", DAY).alias("w"), F.col("movie_id"))
            .agg(F.sum(F.col("parsed_price").cast("double")).alias("total_sales"))
            .select(F.col("movie_id").cast("string").alias("movie_id"),
                    F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total_sales"))
