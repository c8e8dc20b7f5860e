"""The corpus operators applied to a folder of tables.

Each job reads whole tables of ``folder`` and returns one row per document,
page or finding, with the production settings of its operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm import byte_repeats, contamination, language, mixing, page_text, quality, repeats, simhash, token_counts, toxicity, versions
from marquee.llm.neighbours import with_next
from marquee.sources.tables import read_table


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: the checksum of its id falls in one of ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


TOXIC_FROM = 0.3


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its chance of being toxic, learnt from three quarters of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), _held_out(4, 2)
    labels = (read_table(spark, folder, "labels").where(~held_out)
              .select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score_toxicity(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


GOOD_FROM = 0.5


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its chance of being good text, learnt from two thirds of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), _held_out(3, 1)
    labels = (read_table(spark, folder, "labels").where(~held_out)
              .select("doc_id", F.col("quality").alias("label")))
    return quality.score_quality(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def ranked_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, 5, ... for the sources in code point order, a null source last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1   # one row per source
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, (5.0, 2.0, 1.0))), (place % 3 + 1).cast("int")).alias("weight"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target size and the words that the mix takes from it."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix_sources(docs, ranked_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its predicted language, learnt from three quarters of the named ones."""
    docs, held_out = read_table(spark, folder, "documents"), _held_out(4, 2)
    labels = docs.where(~held_out & F.col("lang").isNotNull()).select("doc_id", F.col("lang").alias("label"))
    return language.identify_languages(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every (document, benchmark item) pair in which the document contains the item."""
    return contamination.contained_items(read_table(spark, folder, "documents"),
                                         read_table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words, those removed as repeats and a digest of the text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its bytes, those removed because they occur elsewhere too, and a digest of the rest."""
    return byte_repeats.remove_byte_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, how near it is to an edited version and to the next document.

    The edited version has the last quarter of the text replaced by as many
    characters from the start of the next document.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = (with_next(docs, "doc_id", "text", "next_text").withColumn("n_chars", F.length("text").cast("long"))
            .withColumn("replaced", F.floor(F.col("n_chars") / 4).cast("int"))
            .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - F.col("replaced")),
                                           F.substring("next_text", F.lit(1), F.col("replaced"))))
            .withColumn("edited_sha256", F.sha2("edited", 256)))
    return versions.compare_versions(
        rows, "doc_id", {"text": "fingerprint", "edited": "edited_fingerprint", "next_text": None},
        {"near_edited": ("text", "edited"), "near_next": ("text", "next_text")}, ("n_chars", "edited_sha256"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's main text, without what surrounds the article."""
    found = page_text.extract_main_text(read_table(spark, folder, "pages"), carried=("url",))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every document with its characters and tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), ("text",))
