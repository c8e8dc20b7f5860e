"""The log of the topic load against the records themselves, over several batches and a repeated run."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same_rows
from marquee.operators import landing as L
from marquee.plans import streams
from marquee.sources.tables import topic_messages
from marquee.sources.topics import topic_stream


def test_the_log_names_every_hour_once(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    (topic_messages(spark, root).repartition(3, F.pmod(F.xxhash64("topic", "partition", "offset", F.rand(1)), F.lit(3)))
     .write.parquet(f"{scratch}/topic"))                     # hours and copies are spread over the batches
    source = lambda topics: topic_stream(spark, topics, path=f"{scratch}/topic", max_files_per_trigger=1)
    for _ in range(2):                                       # the second run finds nothing new
        log = streams.ingest_batch_log(spark, root, source, f"{scratch}/run")
    records = topic_messages(spark, root).where(F.col("topic").isin(L.ALL_TOPICS)).select("topic", "partition", "offset", "timestamp").distinct()
    expected = records.groupBy("topic", F.date_trunc("hour", "timestamp").alias("batch_start")).count()
    assert_same_rows(log.select("topic", "batch_start", "rows_loaded").collect(), expected.collect())
    totals = log.groupBy("topic").agg(F.sum("rows_loaded"), F.sum("null_records"))
    loaded = streams.topics_to_tables(spark, root).where("rows_loaded > 0").select("topic", "rows_loaded", "null_records")
    assert_same_rows(totals.collect(), loaded.collect())
    assert log.where("newest_event_ts is not null").count() > 0
