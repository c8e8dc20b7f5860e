"""Micro-batch sinks: a replayed batch id replaces its own output."""

from __future__ import annotations

import pytest
from marquee.streaming.sinks import idempotent_writer, latest_per_key, read_batches, side_by_side


def test_replayed_batch_is_written_once(spark, scratch):
    table = f"{scratch}/t"
    write = idempotent_writer(table, dedupe_keys=["partition", "offset"])
    batch0 = spark.createDataFrame([(0, 1, "a"), (0, 1, "a"), (0, 2, "b")], "partition int, offset long, v string")
    write(batch0, 0)
    write(batch0, 0)          # the same batch again, as after a failure before its commit
    write(spark.createDataFrame([(1, 1, "c")], "partition int, offset long, v string"), 1)
    write(spark.createDataFrame([], "partition int, offset long, v string"), 2)   # empty: skipped
    rows = sorted((r["partition"], r["offset"], r["v"], r["batch_id"]) for r in read_batches(spark, table).collect())
    assert rows == [(0, 1, "a", 0), (0, 2, "b", 0), (1, 1, "c", 1)]


def test_latest_row_per_key(spark, scratch):
    table = f"{scratch}/u"
    write = idempotent_writer(table)
    write(spark.createDataFrame([("m", 1.0), ("n", 2.0)], "k string, total double"), 0)
    write(spark.createDataFrame([("m", 3.0)], "k string, total double"), 1)
    latest = {r["k"]: r["total"] for r in latest_per_key(read_batches(spark, table), ["k"]).collect()}
    assert latest == {"m": 3.0, "n": 2.0}


def test_missing_table_reads_as_none(spark, scratch):
    assert read_batches(spark, f"{scratch}/never-written") is None


def test_a_failed_step_is_raised_after_the_others_ended(spark, scratch):
    def fail():
        raise OSError("no space")
    with pytest.raises(OSError, match="no space"):
        side_by_side(spark, fail, lambda: spark.range(5).write.parquet(f"{scratch}/rows"))
    assert spark.read.parquet(f"{scratch}/rows").count() == 5
