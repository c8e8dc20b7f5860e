"""Benchmark items inside documents, by size-partitioned MinHash containment search.

An item is contained in a document when the document holds at least
``threshold`` of the item's word shingles.  The other way round the document
says nothing: it may be a thousand times longer.  So items are partitioned by
size, and each partition has a signature length of its own: the smallest
hashes of an item, one more than a contained item may miss.  A document that
holds the item then holds one hash of its signature at least, which makes the
search exact, and the found pairs are verified by counting shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import broadcast_if_small
from marquee.session import materialize

WORD = r"[\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits; a null text has none."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _each_shingle(size: int, make) -> Column:
    """Distinct ``make(start)`` over every run of ``size`` in the column ``words``; shorter texts are one run."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    return F.when(F.size("words") > 0, F.array_distinct(F.transform(starts, make)))


def _hashes(size: int) -> Column:
    return _each_shingle(size, lambda i: F.xxhash64(*[F.get("words", i + j) for j in range(size)]))


def _texts(size: int) -> Column:
    return _each_shingle(size, lambda i: F.array_join(F.slice("words", i + 1, size), " "))


def signatures(items: DataFrame, size: int, threshold: float) -> DataFrame:
    """(item_id, hash): the smallest shingle hashes of each item, as many as its size partition needs.

    A partition holds the items of 2^k to 2^(k+1) - 1 shingles.  At ``threshold``
    its largest item may miss a share of them, and one more is kept.
    """
    hashed = items.select("item_id", F.array_sort(_hashes(size)).alias("hashes")).where("hashes is not null")
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.size("hashes"))) + 1) - 1
    length = (F.floor(largest * (1 - threshold) + 1e-9) + 1).cast("int")
    return hashed.select("item_id", F.explode(F.slice("hashes", F.lit(1), length)).alias("hash"))


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text",
                    shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """(id_col, item_id, containment) for every item that a document contains.

    Containment is the share of the item's distinct shingles found in the
    document, ``threshold`` at least.  Case and punctuation don't count.  An
    item with fewer words than a shingle is found only in documents of the
    same words; an item or document without words is never reported, and
    repeated rows are reported once.
    """
    items = materialize(items.select(F.col(item_id_col).alias("item_id"), _words(F.col(item_text_col)).alias("words")))
    worded = docs.select(F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words"))
    found = (worded.select("id", F.explode(_hashes(shingle_words)).alias("hash"))
             .join(broadcast_if_small(materialize(signatures(items, shingle_words, threshold))), "hash")
             .select("id", "item_id").distinct())
    candidates = materialize(found)

    item_texts = materialize(items.select("item_id", _texts(shingle_words).alias("shingles"))
                             .select("item_id", F.size("shingles").alias("n_shingles"),
                                     F.explode("shingles").alias("shingle")).distinct())
    held = (worded.join(broadcast_if_small(materialize(candidates.select("id").distinct())), "id", "left_semi")
            .select("id", F.explode(_texts(shingle_words)).alias("shingle"))
            .join(broadcast_if_small(item_texts), "shingle")
            .groupBy("id", "item_id", "n_shingles").agg(F.count_distinct("shingle").alias("shared")))
    return (held.join(candidates, ["id", "item_id"])
            .withColumn("containment", F.col("shared") / F.col("n_shingles"))
            .where(F.col("containment") >= threshold)
            .select(F.col("id").alias(id_col), "item_id", "containment"))
