"""Micro-batch sinks that stay exactly-once across restarts.

``foreachBatch`` is at-least-once: after a failure Spark re-runs the last
uncommitted batch with the same batch id.  Each batch is therefore written to
its own ``batch_id=<n>`` partition with overwrite, so a re-run replaces what a
failed attempt may have left and a table never holds a batch twice.  Reading
the table root sees the batch partitions as one table with a ``batch_id``
column.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

#: No folder, or one whose first batch was stopped before it wrote a file.
NO_TABLE_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def batch_partition(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/batch_id={batch_id}"


def idempotent_writer(table_path: str, skip_empty: bool = True,
                      with_processing_time: bool = False,
                      dedupe_keys: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own partition of ``table_path``.

    ``dedupe_keys`` removes rows that the batch repeats or an earlier batch has
    already, such as a topic record delivered twice, however far apart.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = (batch.dropDuplicates(dedupe_keys) if dedupe_keys else batch).persist()
        try:
            if skip_empty and arrived.isEmpty():
                return
            rows = unseen_rows(arrived, table_path, batch_id, dedupe_keys) if dedupe_keys else arrived
            if with_processing_time:
                rows = rows.withColumn("processing_time", F.current_timestamp())
            rows.write.mode("overwrite").parquet(batch_partition(table_path, batch_id))
        finally:
            arrived.unpersist()
    return write


def side_by_side(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run steps that don't need each other, such as the writes of a small batch, at the same time.

    Each alone would leave most of the cluster idle.  Returns when all have
    ended, and raises the failure of the first that failed.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        for running in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]:
            running.result()


def unseen_rows(batch: DataFrame, table_path: str, batch_id: int, keys: list[str],
                positions: tuple | None = None) -> DataFrame:
    """Rows of ``batch`` whose ``keys`` no earlier batch of the table holds.

    ``batch`` has each of its keys once and is read twice, so it should be
    persisted.  The last key is a position that grows with time, like an
    offset: only the files that hold positions of this batch are read.  A
    caller that knows the lowest and highest of these ``positions`` passes them.
    """
    if batch_id == 0:
        return batch
    earlier = read_batches(batch.sparkSession, table_path, batch.select(*keys).schema)
    if earlier is None:
        return batch
    low, high = positions or batch.agg(F.min(keys[-1]), F.max(keys[-1])).first()
    known = earlier.where((F.col("batch_id") < batch_id) & F.col(keys[-1]).between(low, high))
    return batch.join(known.select(*keys), keys, "left_anti")


def read_batches(spark: SparkSession, table_path: str, columns: StructType | None = None) -> DataFrame | None:
    """The table written by ``idempotent_writer``, or None when no batch was written.

    Where ``marquee.streaming.compaction`` has merged batches, these are read
    from the merged files.  A reader that knows the ``columns`` it needs, as
    each micro-batch does, gets them and batch_id without a look into the files first.
    """
    table_path = table_path.rstrip("/")
    if columns is not None:
        columns = StructType([*columns, StructField("batch_id", IntegerType())])
    merged = newest_copy(spark, table_path)
    if merged is None:
        return _read(spark, table_path, [table_path], columns)
    upto = int(merged.split("-")[0])
    copy = _read(spark, f"{table_path}_merged/{merged}", [f"{table_path}_merged/{merged}"], columns)
    later = [f"{table_path}/{f}" for f in _folders(spark, table_path)
             if f.startswith("batch_id=") and int(f.removeprefix("batch_id=")) > upto]
    rest = _read(spark, table_path, later, columns) if later else None
    return copy if rest is None else copy.unionByName(rest, allowMissingColumns=True)


def newest_copy(spark: SparkSession, table_path: str) -> str | None:
    """Name of the newest complete merged copy of a table: its last batch, the copy's number and a unique part."""
    copies = f"{table_path.rstrip('/')}_merged"
    return max((f for f in _folders(spark, copies) if _complete(spark, f"{copies}/{f}")), default=None)


def read_folder(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet rows of a folder, or None when nothing was written there."""
    return _read(spark, path, [path])


def _read(spark: SparkSession, base: str, paths: list[str], columns: StructType | None = None) -> DataFrame | None:
    reader = spark.read.option("basePath", base)
    try:
        return (reader if columns is None else reader.schema(columns)).parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() in NO_TABLE_YET:
            return None
        raise


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; a missing one is empty."""
    fs, folder = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []


def _complete(spark: SparkSession, path: str) -> bool:
    fs, mark = _file_system(spark, f"{path}/_SUCCESS")
    return fs.exists(mark)


def data_bytes(spark: SparkSession, table: DataFrame) -> dict[str, int]:
    """The size of every data file that ``table`` reads."""
    found = {}
    for file in table.inputFiles():
        fs, path = _file_system(spark, file)
        found[file] = fs.getFileStatus(path).getLen()
    return found


def latest_per_key(table: DataFrame, keys: list[str]) -> DataFrame:
    """Latest written row per key of an update-mode table (greatest batch_id)."""
    cols = [c for c in table.columns if c not in keys and c != "batch_id"]
    pick = F.max_by(F.struct(*cols), F.col("batch_id"))
    return table.groupBy(*keys).agg(pick.alias("_r")).select(*keys, "_r.*")
