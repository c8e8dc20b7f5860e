"""Streaming jobs on small staged batches: late data, update mode, restarts, sessions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from marquee.plans import streams
from marquee.sources.tables import schema_registry

DAY = dt.datetime(2024, 1, 1)
AVAILABLE_NOW = {"availableNow": True}


def at(h: int, m: int) -> dt.datetime:
    return DAY.replace(hour=h, minute=m)


# One file per micro-batch: (user, time) registrations, all on 2024-01-01.
LATE_DATA_BATCHES = [
    [(1, at(10, 5)), (2, at(10, 20)), (2, at(10, 50))],
    [(3, at(11, 0))],
    [(4, at(10, 40))],
    [(5, at(12, 30))],
    [(6, at(12, 31))],
    [(7, at(10, 10))],
]


def emitted(df) -> set:
    return {(r["window_type"], r["window_start"].strftime("%H:%M"), r["registration_count"])
            for r in df.collect()}


EXPECTED = {("tumbling", "10:00", 4), ("tumbling", "11:00", 1),
            ("sliding", "09:15", 1), ("sliding", "09:30", 2), ("sliding", "09:45", 3),
            ("sliding", "10:00", 4), ("sliding", "10:15", 4), ("sliding", "10:30", 3),
            ("sliding", "10:45", 2), ("sliding", "11:00", 1)}


def test_a_table_of_part_files_streams_like_one_file(spark, sf, scratch):
    """The same records as one file and as a folder of part files."""
    for name in ("topic_messages", "schema_registry"):
        spark.read.parquet(f"{sf}/{name}.parquet").repartition(4).write.parquet(f"{scratch}/{name}.parquet")
    for job in (streams.topics_to_tables, streams.live_session_metrics):
        rows = sorted(map(tuple, job(spark, scratch).collect()))
        assert rows == sorted(map(tuple, job(spark, sf).collect()))
        assert rows
