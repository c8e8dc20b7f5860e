"""Topic record streams.

A topic stream has Spark's Kafka source columns (key, value, topic,
partition, offset, timestamp, timestampType).  ``topic_stream`` reads Kafka
when given bootstrap options, or a folder of Parquet files holding such
records (a topic archive, or records staged for a backfill), which is also how
the jobs are tested without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def topic_stream(spark: SparkSession, topics: list[str], path: str | None = None,
                 glob: str | None = None, kafka_options: dict | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the records of ``topics`` from their earliest offset.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and any security
    settings) this is Spark's Kafka source; otherwise ``path`` is a folder of
    Parquet record files, optionally narrowed by the file-name ``glob``.
    """
    if kafka_options is not None:
        reader = (spark.readStream.format("kafka").options(**kafka_options)
                  .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest"))
        return reader.load()
    if path is None:
        raise ValueError("a topic stream needs Kafka options or a Parquet folder")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).where(F.col("topic").isin(topics))
