"""Erasing users from the tables that hold personal data.

Tables are written anew without the users' rows; nothing is deleted, and
readers find the new copy.  The erased users are listed beside the loaded
tables first, so that the topic load leaves out what it still finds of them
(a batch that runs again, a copy of a record, a late record).  Whoever
registers again afterwards is loaded like anyone else.  The superseded files
still hold the rows until the storage's retention rules remove them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.streaming.compaction import merge_batches
from marquee.streaming.sinks import read_folder

ERASED = "erased_users"


def list_erased(users: DataFrame, run_dir: str, erased_at: dt.datetime | None = None) -> None:
    """Add ``users`` (user_id) to the list that the load of ``run_dir`` heeds; ``erased_at`` is now by default."""
    at = F.current_timestamp() if erased_at is None else F.lit(erased_at).cast("timestamp")
    users.select("user_id", at.alias("erased_at")).write.mode("append").parquet(f"{run_dir}/{ERASED}")


def without_erased(rows: DataFrame, run_dir: str) -> DataFrame:
    """``rows`` without those of users erased after them; a row without event time counts as earlier."""
    if "user_id" not in rows.columns:
        return rows
    erased = read_folder(rows.sparkSession, f"{run_dir}/{ERASED}")
    if erased is None:
        return rows
    last = erased.groupBy(F.col("user_id").alias("erased_user")).agg(F.max("erased_at").alias("erased_at"))
    before = F.coalesce(F.col("event_ts") <= F.col("erased_at"), F.lit(True))
    return rows.join(last, (F.col("user_id") == F.col("erased_user")) & before, "left_anti")


def erase_from_batches(spark: SparkSession, table_path: str, users: DataFrame) -> None:
    """Write a loaded table anew without ``users``; run it between micro-batches."""
    merge_batches(spark, table_path, leave_out=users.select("user_id"))


def erase_from_table(table: DataFrame, users: DataFrame, target: str) -> DataFrame:
    """Write ``table`` to the new folder ``target`` without ``users``, and return it as written."""
    table.join(users.select("user_id"), "user_id", "left_anti").select(*table.columns).write.parquet(target)
    return table.sparkSession.read.schema(table.schema).parquet(target)


def erasure_report(name: str, before: DataFrame | None, after: DataFrame | None, users: DataFrame) -> DataFrame:
    """table_name, the rows of ``users`` that the table had, and the rows that it has now."""
    spark = users.sparkSession
    removed = before.join(users, "user_id", "left_semi") if before is not None else spark.range(0)
    kept = after if after is not None else spark.range(0)
    return (removed.agg(F.count(F.lit(1)).alias("rows_removed")).join(kept.agg(F.count(F.lit(1)).alias("rows_kept")))
            .select(F.lit(name).alias("table_name"), "rows_removed", "rows_kept"))
