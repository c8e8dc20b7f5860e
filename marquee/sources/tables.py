"""Named Parquet tables in one folder.

A table folder holds one Parquet dataset per table (``<name>.parquet``).  Readers
return lazy DataFrames, so the filters and projections a job applies later are
pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the table folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic records as a Kafka consumer returns them (key, value, topic, partition,
    offset, timestamp, timestampType)."""
    return read_table(spark, root, "topic_messages")


def schema_registry(spark: SparkSession, root: str) -> DataFrame:
    """Registered Avro schemas: schema_id, subject, version, schema."""
    return read_table(spark, root, "schema_registry")
