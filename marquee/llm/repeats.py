"""Passages that an earlier text has already, found by their windows of words.

Every window of ``WINDOW`` words holds an anchor: the ten-word sequence with
the smallest hash in it.  Equal windows hold equal anchors, so a passage can
repeat only where documents share an anchor.  Only windows with a shared anchor
are grouped by their hash, which tells those known from an earlier text;
together they are the maximal repeats over the length limit.  No two texts are
compared, so a passage in many texts costs a row for each and not for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import map_lists, unused_name
from marquee.llm.word_hashes import sequence_hashes, word_hashes

WINDOW = 20
ANCHOR = 10
SLICE_BITS = 13          # the map of shared anchors has 2^13 slices of 2^15 bits: 32 MB at any data size
ROWS_AT_ONCE = 500


def anchor_places(sequences: np.ndarray, window: int) -> np.ndarray:
    """For each window of words, the place of its anchor among ``sequences``."""
    reach = window - ANCHOR + 1
    if len(sequences) < reach:
        return np.zeros(0, np.int64)
    near = np.lib.stride_tricks.sliding_window_view(sequences, reach)
    return near.argmin(axis=1) + np.arange(len(near))


def text_anchors(text: bytes | None, window: int) -> np.ndarray:
    """The distinct anchors of a text."""
    sequences = sequence_hashes(word_hashes((text or b"").split()), ANCHOR)
    return np.unique(sequences[np.unique(anchor_places(sequences, window))])


class SharedAnchors:
    """A bit for each value of 28 bits of an anchor's hash, set if several documents hold such an anchor.

    The map has one size whatever the data.  Where it fills up, more windows
    are compared than need be, and the result stays the same.
    """

    def __init__(self, anchors: DataFrame) -> None:
        rows = (anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
                .groupBy(F.shiftrightunsigned("anchor", 64 - SLICE_BITS).alias("slice"))
                .agg(F.bitmap_construct_agg(F.col("anchor").bitwiseAND((1 << 15) - 1)).alias("bits"))).collect()
        slices = np.zeros((1 << SLICE_BITS, 1 << 12), np.uint8)
        for row in rows:
            slices[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
        self.bits = anchors.sparkSession.sparkContext.broadcast(slices)

    def holds(self, anchors: np.ndarray) -> np.ndarray:
        place = anchors & np.uint64((1 << 15) - 1)
        byte = self.bits.value[anchors >> np.uint64(64 - SLICE_BITS), place >> np.uint64(3)]
        return (byte >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def shared_windows(text: bytes | None, window: int, shared: SharedAnchors) -> tuple[np.ndarray, np.ndarray]:
    """(hash, start) of the distinct windows of a text whose anchor other documents hold too."""
    hashes = word_hashes((text or b"").split())
    sequences = sequence_hashes(hashes, ANCHOR)
    places = anchor_places(sequences, window)
    if not len(places):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts = np.flatnonzero(shared.holds(sequences[places]))
    found, first = np.unique(sequence_hashes(hashes, window)[starts], return_index=True)
    return found, starts[first]


def covered_words(words: list[bytes], window: int, known: np.ndarray) -> np.ndarray:
    """Which words lie in a window that starts in ``known`` or is the repeat of an earlier one of this text."""
    windows = sequence_hashes(word_hashes(words), window)
    again = np.ones(len(windows), bool)
    again[np.unique(windows, return_index=True)[1]] = False
    again[known] = True
    steps = np.zeros(len(words) + 1, np.int64)
    steps[:len(windows)] += again
    steps[window:window + len(windows)] -= again
    return np.cumsum(steps[:-1]) > 0


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with n_words, n_removed and kept_text, the words that repeat no earlier passage.

    A word goes if it lies in ``window`` consecutive words that also start
    earlier: in a document with a smaller id, or further ahead in its own.
    Words are runs without ASCII white space, compared as they are; kept_text
    joins those left with one space.  A null text has no words and an empty
    kept_text.  Rows with equal ids are no repeats of each other, and a row
    without an id repeats only itself.  Columns of ``docs`` named like a new
    one are replaced.
    """
    if window < 2 * ANCHOR:
        raise ValueError(f"a window of {window} words is too short for anchors of {ANCHOR}")
    anchors = map_lists(docs, id_col, text_col, lambda text: [text_anchors(text, window)], "anchor long")
    shared = SharedAnchors(anchors)
    windows = map_lists(docs.where(F.col(id_col).isNotNull()), id_col, text_col,
                        lambda text: shared_windows(text, window, shared), "hash long, start int")
    first = (windows.groupBy("hash").agg(F.min(id_col).alias("first_id"), F.max(id_col).alias("last_id"))
             .where("first_id < last_id").select("hash", "first_id"))
    repeated = (windows.join(first, "hash").where(F.col(id_col) > F.col("first_id"))
                .groupBy(id_col).agg(F.collect_set("start").alias("starts")))

    new = {"n_words": "long", "n_removed": "long", "kept_text": "string"}
    rows = docs.drop(*new)
    owner, starts_col = unused_name(rows, "owner"), unused_name(rows, "starts")
    rows = rows.join(repeated.toDF(owner, starts_col), F.col(id_col) == F.col(owner), "left").drop(owner)
    place = rows.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch, results = whole.slice(at, ROWS_AT_ONCE), []
                for text, starts in zip(batch.column(place).cast(pa.binary()), batch.column(batch.num_columns - 1)):
                    words = (text.as_py() or b"").split()
                    known = starts.values.to_numpy() if starts.is_valid else np.zeros(0, np.int64)
                    gone = covered_words(words, window, known)
                    kept = [word for word, out in zip(words, gone.tolist()) if not out] if gone.any() else words
                    results.append((len(words), len(words) - len(kept), b" ".join(kept)))
                counts, removed, texts = zip(*results)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(texts, pa.binary()).cast(pa.string())], names=[*batch.schema.names[:-1], *new])

    schema = rows.drop(starts_col).schema
    for name, kind in new.items():
        schema = schema.add(name, kind)
    return rows.mapInArrow(keep, schema)
