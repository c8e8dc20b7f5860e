"""Merged batches read like the batches they came from."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import assert_same_rows
from marquee.streaming.compaction import file_report, merge_batches
from marquee.streaming.sinks import idempotent_writer, read_batches


def test_merging_changes_no_row_and_loading_goes_on(spark, scratch):
    table, batches = f"{scratch}/table", [spark.range(n * 100, n * 100 + 120).withColumnRenamed("id", "offset") for n in range(6)]
    write = idempotent_writer(table, dedupe_keys=["offset"])
    for number in range(4):
        write(batches[number].repartition(3), number)
    before = read_batches(spark, table).collect()
    merge_batches(spark, table)
    assert_same_rows(read_batches(spark, table).select("offset", "batch_id").collect(), before)
    assert file_report(spark, read_batches(spark, table))[0] == 1
    write(batches[3], 3)                                   # the last batch again, as after a crash
    assert_same_rows(read_batches(spark, table).select("offset", "batch_id").collect(), before)
    for number in (4, 5):
        write(batches[number], number)
    assert sorted(r["offset"] for r in read_batches(spark, table).collect()) == list(range(620))
    merge_batches(spark, table, target_bytes=1000)
    files, size = file_report(spark, read_batches(spark, table))
    assert size / 2000 <= files <= 1 + 2 * size / 1000
    assert read_batches(spark, table).agg(F.count_distinct("offset")).first()[0] == 620


def test_a_merge_that_stopped_half_way_is_not_read(spark, scratch):
    table = f"{scratch}/table"
    assert read_batches(spark, table) is None
    merge_batches(spark, table)
    idempotent_writer(table)(spark.range(3), 0)
    os.makedirs(f"{table}_merged/000000000009-unfinished")
    assert read_batches(spark, table).count() == 3
