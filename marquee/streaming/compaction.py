"""Merging the small files that micro-batches leave in a table.

One-second triggers write 86,400 batch folders a day.  ``merge_batches`` copies
all of them into a few large files in a folder of their own beside the table
and deletes nothing.  ``read_batches`` reads the newest complete copy and the
batches that came after it.  Rows keep their batch_id, so readers, later
batches and a batch that runs again see the same table as before.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.streaming.sinks import data_bytes, newest_copy, read_batches

TARGET_BYTES = 128 * 1024 * 1024


def merge_batches(spark: SparkSession, table_path: str, target_bytes: int = TARGET_BYTES,
                  leave_out: DataFrame | None = None) -> None:
    """Copy all batches of a table into files of about ``target_bytes``, without the rows matching ``leave_out``.

    A copy counts once it is complete, so a job that stops half-way changes
    nothing.  Run it between micro-batches.
    """
    table = read_batches(spark, table_path)
    last = table and table.agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    upto, number = map(int, (newest_copy(spark, table_path) or "0-0").split("-")[:2])
    last, number = max(last, upto), number + 1        # so that the new copy's name sorts last
    files = max(1, math.ceil(sum(data_bytes(spark, table).values()) / target_bytes))
    if leave_out is not None:
        table = table.join(leave_out, leave_out.columns, "left_anti").select(*table.columns)
    # Rows are dealt evenly, and each file keeps those of a batch together so that readers can skip.
    (table.repartition(files).sortWithinPartitions("batch_id")
     .write.parquet(f"{table_path.rstrip('/')}_merged/{last:012d}-{number:06d}-{uuid.uuid4().hex}"))


def file_report(spark: SparkSession, table: DataFrame | None) -> tuple[int, int]:
    """The number of data files that a reader of ``table`` opens, and their bytes."""
    sizes = data_bytes(spark, table) if table is not None else {}
    return len(sizes), sum(sizes.values())
