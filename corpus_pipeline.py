"""From raw documents to a training mix, in five stages.

Toxic documents go, near-duplicates are reduced to one, repeated passages and
benchmark items are taken out, and the sources are mixed to their weights.
Every stage reads what the one before it wrote, so a failed run loses one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import contamination, mixing, queries, repeats, simhash, toxicity
from marquee.llm.texts import broadcast_if_small, unused_name
from marquee.session import materialize, new_run_dir
from marquee.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less the rows whose doc_id is in ``ids``; rows without an id stay."""
    return docs.join(broadcast_if_small(materialize(ids.select("doc_id").distinct())), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    score = unused_name(docs, "score")
    scored = toxicity.score_toxicity(docs, labels, carried=tuple(c for c in docs.columns if c != "doc_id"),
                                     score_col=score)
    return scored.where(F.col(score) < queries.TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; rows without an id stay.

    A document is known by its id and text, so one that was delivered several
    times stays once, and so does one delivered with small changes.
    """
    key = unused_name(docs, "document")
    keyed = docs.withColumn(key, F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text"))))
    groups = simhash.near_duplicates(keyed, key, shingle_words=3, distance=3)
    found = materialize(groups.where(F.col(key).isNotNull()).groupBy(key, "component_id").agg(F.count("*").alias("n"))
                        .where((F.col("n") > 1) | (F.col(key) != F.col("component_id"))))
    kept = keyed.join(broadcast_if_small(found.select(key)), key, "left_anti")
    repeated = found.where(F.col(key) == F.col("component_id")).select(key)
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(broadcast_if_small(repeated), key, "left_semi").dropDuplicates([key]))
    return kept.select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those left without a word go.

    A text in which nothing repeats stays as it is.
    """
    own = {c: unused_name(docs, f"given_{c}") for c in docs.columns if c.lower() in ("n_words", "n_removed", "kept_text")}
    cut = repeats.remove_repeats(docs.withColumnsRenamed(own)).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    changed = F.col("n_removed") > 0
    return cut.withColumns({
        "text": F.when(changed, F.col("kept_text")).otherwise(F.col("text")),
        "n_chars": F.when(changed, F.length("kept_text").cast("long")).otherwise(F.col("n_chars")),
    }).select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _without(docs, contamination.contained_items(docs, read_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix; ``copies`` says how many times each is taken."""
    return mixing.mix_sources(docs, queries.ranked_weights(docs)).where("copies > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_items", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is a Parquet table in the checkpoint folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
