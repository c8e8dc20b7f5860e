"""Jobs for window metrics over the registration and catalog topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import landing as L
from marquee.operators import lateness, windows
from marquee.plans.landing import land
from marquee.session import materialize


def _registrations(spark: SparkSession, root: str, broker_time: bool = False,
                   dedupe: bool = True) -> DataFrame:
    """Registration rows with the fields window metrics use (user and event time)."""
    extra = ("timestamp",) if broker_time else ()
    return land(spark, root, L.REGISTRATION_TOPIC, extra=extra, dedupe=dedupe, only=["user_id"])


def registrations_tumbling(spark: SparkSession, root: str) -> DataFrame:
    """Registration records per one-hour tumbling window over the whole topic."""
    return windows.registrations_tumbling(_registrations(spark, root))


def registrations_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Registration records per one-hour window starting every 15 minutes."""
    return windows.registrations_sliding(_registrations(spark, root))


def registration_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Tumbling and sliding registration counts stacked into one metric table."""
    return windows.registration_metrics(_registrations(spark, root))


def distinct_users_tumbling(spark: SparkSession, root: str) -> DataFrame:
    """Distinct registering users per one-hour tumbling window."""
    # A copy of a record adds no distinct user, so copies need no removal.
    return windows.distinct_users_tumbling(_registrations(spark, root, dedupe=False))


def distinct_users_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Distinct registering users per sliding one-hour window."""
    # A copy of a record adds no distinct user, so copies need no removal.
    return windows.distinct_users_sliding(_registrations(spark, root, dedupe=False))


def approx_distinct_users_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct registering users per sliding one-hour window."""
    # A copy of a record adds no distinct user, so copies need no removal.
    return windows.approx_distinct_users_sliding(_registrations(spark, root, dedupe=False))


def daily_item_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sum of catalog list prices per movie per UTC day over the catalog topic."""
    return windows.daily_item_totals(land(spark, root, L.CATALOG_TOPIC, only=["movie_id", "parsed_price"]))


def registration_windows_minute_batches(spark: SparkSession, root: str) -> DataFrame:
    """Window counts an append stream writes when registrations arrive one broker minute per batch."""
    # Both window types read the rows twice (records and per-minute maxima): decode once.
    rows = materialize(_registrations(spark, root, broker_time=True)
                       .select("user_id", "event_ts", "broker_timestamp"))
    tumbling = lateness.replayed_window_counts(rows, windows.HOUR, None, windows.TUMBLING)
    sliding = lateness.replayed_window_counts(rows, windows.HOUR, windows.QUARTER, windows.SLIDING)
    return tumbling.unionByName(sliding)


def movie_daily_totals_minute_batches(spark: SparkSession, root: str) -> DataFrame:
    """Latest update-mode daily totals when catalog events arrive one broker minute per batch."""
    rows = materialize(land(spark, root, L.CATALOG_TOPIC, extra=("timestamp",), only=["movie_id", "parsed_price"])
                       .select("movie_id", "parsed_price", "event_ts", "broker_timestamp"))
    return lateness.replayed_daily_totals(rows)
