"""Table sinks: quarantine tables, staged folders, warehouse appends and topic writes.

Sinks write Parquet below the shared checkpoint folder unless given a format
and options (for example ``jdbc`` for a warehouse or ``kafka`` for a topic,
when those connectors are on the classpath).  Writes go through Spark's
commit protocol, so a failed task or job leaves no partial output behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import new_run_dir


def write_quarantine(spark: SparkSession, rows: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write rejected rows to a quarantine table and return the table as written."""
    target = path or new_run_dir(spark, f"quarantine/{name}")
    rows.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def overwrite_parquet(rows: DataFrame, path: str) -> None:
    """Replace the Parquet folder at ``path`` with ``rows``."""
    rows.write.mode("overwrite").parquet(path)


def append_table(rows: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append rows to a warehouse table: a Parquet folder, or any format with options."""
    writer = rows.write.mode("append")
    if fmt == "parquet":
        writer.parquet(target)
    else:
        writer.format(fmt).options(**(options or {})).option("dbtable", target).save()


def write_topic(messages: DataFrame, topic: str, target: str | None = None,
                fmt: str = "parquet", options: dict | None = None,
                batch_id: int | None = None) -> None:
    """Send keyed messages (key, value and optional headers) to a topic.

    With ``fmt="kafka"`` this is Spark's Kafka sink, which fails the job when
    a message is not acknowledged (delivery is at-least-once).  With Parquet
    the topic is a folder of records appended atomically per job; given a
    ``batch_id`` the batch goes to its own partition with overwrite, so a
    re-run of a micro-batch does not publish twice.
    """
    cols = [c for c in ("key", "value", "headers") if c in messages.columns]
    out = messages.selectExpr(*cols, f"'{topic}' AS topic")
    if fmt == "kafka":
        out.write.format("kafka").options(**(options or {})).save()
    else:
        if target is None:
            raise ValueError("a Parquet topic needs a target folder")
        if batch_id is None:
            out.write.mode("append").parquet(target)
        else:
            out.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any storage that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (such as a staging area).

    Goes through the Hadoop file system of the path, so it works for any
    storage Spark writes to.  Never pass a path that came from outside the
    job.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
