"""Near-duplicate documents by SimHash, with pigeonring filtering of candidates.

Two 64-bit fingerprints that differ in at most ``d`` bits are cut into ``d + 1``
segments on a ring.  The pigeonring principle says that some segment starts a
chain in which every prefix of ``l`` segments holds at most ``l * d / (d + 1)``
of the differences: the first segment is equal, the second has one difference
at most, and so on.  Candidates are therefore found by equality on a first
segment and three quarters of the second, pruned along their chain, and only
the rest meets the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.texts import map_texts
from marquee.session import materialize

BITS = 64
SECOND_SEGMENT_PARTS = 4   # one differing bit leaves at least three of four parts equal
BLOCK = 2048               # fingerprints of one candidate group that are compared in one place
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: a bit is set when over half of its shingle hashes have it.

    Words are runs without ASCII white space, A-Z in lower case; a text with
    fewer words than a shingle is one shingle, and no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[at:at + SHINGLES_AT_ONCE]
        votes += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id_col, fingerprint) for every row; a null text counts as empty."""
    return map_texts(docs, id_col, text_col, lambda texts: [
        np.array([text_fingerprint(text, shingle_words) for text in texts], np.int64)], "fingerprint long")


def ring_segments(distance: int) -> list[int]:
    """Bit masks of the ``distance + 1`` segments, as unsigned integers."""
    cuts = [round(i * BITS / (distance + 1)) for i in range(distance + 2)]
    return [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]


def chain_budgets(distance: int, start: int) -> list[tuple[int, int]]:
    """(mask of the first l segments from ``start`` on, most differences there), l = 1, 2, ..."""
    segments = ring_segments(distance)
    budgets, mask = [], 0
    for length in range(1, len(segments) + 1):
        mask |= segments[(start + length - 1) % len(segments)]
        budgets.append((mask, length * distance // len(segments)))
    return budgets


def probe_masks(distance: int) -> list[tuple[int, int]]:
    """(chain start, mask of the bits that must be equal): one mask is equal for any linked pair."""
    segments = ring_segments(distance)
    probes = []
    for start, first in enumerate(segments):
        second = segments[(start + 1) % len(segments)]
        low, width = (second & -second).bit_length() - 1, second.bit_count()
        cuts = [low + round(i * width / SECOND_SEGMENT_PARTS) for i in range(SECOND_SEGMENT_PARTS + 1)]
        probes += [(start, first | second & ~((1 << high) - (1 << at)))
                   for at, high in zip(cuts, cuts[1:]) if high > at]
    return probes


def group_links(members: np.ndarray, budgets: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links that connect whatever is linked within ``members``: a spanning forest, never all pairs."""
    links, rest = [], np.unique(members)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            this = reached.pop()
            near = np.arange(len(rest))
            for mask, most in budgets:   # the last mask has all bits: the full Hamming check
                near = near[np.bitwise_count((rest[near] ^ this) & np.uint64(mask)) <= most]
            links += [(this, other) for other in rest[near]]
            reached += list(rest[near])
            rest = np.delete(rest, near)
    return links


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within ``distance`` bits.

    ``prints`` has one column of distinct long values.  A candidate group
    beyond ``BLOCK`` members is dealt out in blocks, and every two blocks meet
    in a task of their own.
    """
    if distance < 1:
        return prints.select(F.col(prints.columns[0]).alias("a"), F.col(prints.columns[0]).alias("b")).limit(0)
    signed = lambda bits: int(np.uint64(bits).astype(np.int64))
    value = F.col(prints.columns[0])
    probes = probe_masks(distance)
    keyed = prints.select(value.alias("print"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("probe"), value.bitwiseAND(F.lit(signed(mask))).alias("bits"))
        for i, (_, mask) in enumerate(probes)])).alias("key")).select("print", "key.probe", "key.bits")
    crowded = keyed.groupBy("probe", "bits").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    groups = (keyed.join(crowded, ["probe", "bits"]).withColumn("blocks", blocks).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .groupBy("probe", "bits", F.least("own", "other"), F.greatest("own", "other"))
              .agg(F.collect_list("print").alias("members")).select("probe", "members"))
    budgets = [chain_budgets(distance, start) for start, _ in probes]

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for probe, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                links += group_links(members.values.to_numpy().view(np.uint64), budgets[probe])
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return groups.mapInArrow(link_batches, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest id that links lead to.  Copies
    share one fingerprint, so a group of copies counts once in the search
    however large it is.  A null or blank text has fingerprint 0 and is linked
    like any other.  Rows with equal ids keep a row each; other columns of
    ``docs`` are ignored.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    first = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    groups = connected_components(fingerprint_links(first.select("fingerprint"), distance))
    rooted = (first.join(groups, first["fingerprint"] == groups["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(known, "fingerprint").select(id_col, "fingerprint", "component_id")
