"""Byte strings that occur more than once in a corpus, found in the order of suffixes.

Only suffixes that begin alike can be neighbours in that order, so it is built
in separate buckets.  The bucket of a 200-byte string is its anchor: the 64
bytes in it with the smallest hash, wherever they stand.  Consecutive strings
of a text with one anchor are a passage, one row.  A passage whose anchor
occurs nowhere else repeats nothing, and equal passages repeat wholly.  The
others are read from their texts and sorted by the difference-cover algorithm,
neighbours are compared byte by byte, and what is left names the strings that
occur once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from marquee.llm.suffix_order import repeated_windows
from marquee.llm.word_hashes import BYTE_VALUES, span_hashes
from marquee.session import materialize

WINDOW = 200
ANCHOR = 64
BYTES_AT_ONCE = 1 << 18
SORTED_AT_ONCE = 1 << 19
BUCKET_PASSAGES = 4096        # passages of one anchor that a task sorts; beyond that strings are compared by digest
POSITION_BITS = np.uint64(24)


def _pieces(texts: list[bytes | None]) -> Iterator[list[tuple[int, int, bytes]]]:
    """(text number, start, bytes) in small groups; long texts are cut so that each window is in one piece."""
    group, size = [], 0
    for number, text in enumerate(texts):
        for start in range(0, max(0, len(text or b"") - WINDOW + 1), BYTES_AT_ONCE):
            piece = text[start:start + BYTES_AT_ONCE + WINDOW - 1]
            if size + len(piece) > 2 * BYTES_AT_ONCE:
                yield group
                group, size = [], 0
            group.append((number, start, piece))
            size += len(piece)
    if group:
        yield group


def anchors(grams: np.ndarray) -> np.ndarray:
    """For every window the place of its smallest gram, the first one if several are equal."""
    reach = WINDOW - ANCHOR + 1
    blocks = -(-len(grams) // reach)
    keys = np.full(blocks * reach, np.iinfo(np.uint64).max)
    keys[:len(grams)] = (grams >> POSITION_BITS << POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    keys = keys.reshape(blocks, reach)
    onwards = np.minimum.accumulate(keys, axis=1).ravel()
    to_end = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(grams) - reach + 1
    smallest = np.minimum(to_end[:windows], onwards[reach - 1:reach - 1 + windows])
    return (smallest & np.uint64((1 << 24) - 1)).astype(np.int64)


def passages(pieces: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    """(text number, start, windows, anchor hash, hash of all bytes) of every passage."""
    sizes = np.array([len(piece) for _, _, piece in pieces])
    ends = np.cumsum(sizes)
    values = BYTE_VALUES[np.frombuffer(b"".join(piece for _, _, piece in pieces), np.uint8)]
    places = np.arange(len(values) - ANCHOR + 1)
    grams = span_hashes(values, places, places + ANCHOR)
    whole = np.ones(len(values), bool)                  # windows that end in the piece they start in
    for end in ends:
        whole[max(0, end - WINDOW + 1):end] = False
    starts = np.flatnonzero(whole)
    anchor = anchors(grams)[starts]
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    count = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    piece = np.searchsorted(ends, begin, side="right")
    numbers, offsets = np.array([[number, start] for number, start, _ in pieces]).T
    return (numbers[piece], begin - (ends - sizes)[piece] + offsets[piece], count, grams[anchor[first]],
            span_hashes(values, begin, begin + count + WINDOW - 1))


def _find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in _pieces([text.as_py() for text in batch.column("utf8")]):
            number, start, count, anchor, content = passages(group)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(number)), pa.array(start), pa.array(count),
                 pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                names=["doc", "start", "count", "anchor", "content"])


def _read_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the passages listed beside each text."""
    for batch in batches:
        for i in range(batch.num_rows):
            text, wanted = batch.column("utf8")[i].as_py(), batch.column("wanted")[i].as_py()
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("doc")[i].as_py()] * len(wanted), pa.int64()),
                 *(pa.array([w[c] for w in wanted], pa.int64()) for c in ("start", "anchor", "copies")),
                 pa.array([text[w["start"]:w["start"] + w["count"] + WINDOW - 1] for w in wanted], pa.binary())],
                names=["doc", "start", "anchor", "copies", "bytes"])


def _sort_bucket(rows: list[tuple]) -> pa.RecordBatch:
    """(doc, start, count) of the windows that occur once among passages (doc, start, copies, bytes)."""
    docs, begins, copies, parts = zip(*rows)
    sizes = np.array([len(part) for part in parts])
    counts, offsets = sizes - WINDOW + 1, np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(rows)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    once = ~repeated_windows(np.frombuffer(b"".join(parts), np.uint8), offsets[owner] + within, WINDOW)
    once &= np.array(copies)[owner] == 1
    together = once[1:] & once[:-1] & (owner[1:] == owner[:-1])
    run = np.flatnonzero(once & ~np.concatenate([[False], together]))
    stop = np.flatnonzero(once & ~np.concatenate([together, [False]]))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array(docs)[owner[run]]), pa.array(np.array(begins)[owner[run]] + within[run]), pa.array(stop - run + 1)],
        names=["doc", "start", "count"])


def _sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole buckets, which come one after another, are sorted some at a time."""
    rows, size, last = [], 0, None
    for batch in batches:
        for anchor, *row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc", "start", "copies", "bytes"))):
            if anchor != last and size > SORTED_AT_ONCE:
                yield _sort_bucket(rows)
                rows, size = [], 0
            rows.append(row)
            size, last = size + len(row[-1]), anchor
    if rows:
        yield _sort_bucket(rows)


def _digest_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, start, copies, data in zip(*(batch.column(c).to_pylist() for c in ("doc", "start", "copies", "bytes"))):
            values = np.frombuffer(data, np.uint8)
            at = np.arange(len(values) - WINDOW + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), doc)), pa.array(start + at), pa.array(np.full(len(at), copies)),
                 *(pa.array(span_hashes(table[values], at, at + WINDOW).view(np.int64)) for table in (BYTE_VALUES, BYTE_VALUES[::-1]))],
                names=["doc", "start", "copies", "a", "b"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes of the windows listed beside them; runs marked ``once`` are taken off the list."""
    for batch in batches:
        results = []
        for text, runs in zip(batch.column("utf8"), batch.column("runs")):
            data = np.frombuffer(text.as_py() or b"", np.uint8)
            steps, gone = np.zeros(len(data) + 1, np.int32), np.zeros(len(data), bool)
            if runs.is_valid:
                start, count, once = (runs.values.field(c).to_numpy(zero_copy_only=False) for c in ("start", "count", "once"))
                np.add.at(steps, start, np.where(once, -1, 1))
                np.add.at(steps, start + count, np.where(once, 1, -1))
                repeated = np.cumsum(steps[:-1]) > 0
                before = np.concatenate([np.zeros(WINDOW, np.int64), np.cumsum(repeated)])
                gone = before[WINDOW:] > before[:-WINDOW]
            spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
            results.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        columns = [pa.array(c, kind) for c, kind in zip(zip(*results), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                         names=[batch.schema.names[0], "n_bytes", "n_removed", "n_spans", "kept"])


def remove_byte_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_bytes, n_removed, n_spans, kept): every text without its repeated bytes.

    A byte goes if it lies in 200 consecutive bytes of its text that also start
    anywhere else, in this or another text, overlapping or not; all occurrences
    go, the first one too.  ``kept`` is what stays, as bytes: a cut may fall
    inside a character.  ``n_spans`` counts the unbroken runs removed.

    A null text is empty.  A row delivered twice repeats itself.  Null ids are
    kept and other columns left out.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"),
                        F.col(text_col).cast("binary").alias("utf8"))
    found = texts.select("doc", "utf8").mapInArrow(_find_passages, "doc long, start long, count long, anchor long, content long")
    shared = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    candidates = materialize(found.join(shared, "anchor"))

    distinct = materialize(candidates.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "start", "count")).alias("one")))
    buckets = distinct.groupBy("anchor").agg(F.count("*").alias("passages"), F.min("copies").alias("fewest")).where(
        "passages > 1 and fewest = 1")
    unsure = distinct.join(buckets, "anchor").select("one.*", "anchor", "copies", "passages")

    def read(passages: DataFrame) -> DataFrame:
        wanted = passages.groupBy("doc").agg(F.collect_list(F.struct("start", "count", "anchor", "copies")).alias("wanted"))
        return texts.join(wanted, "doc").select("id", "doc", "utf8", "wanted").mapInArrow(
            _read_passages, "doc long, start long, anchor long, copies long, bytes binary")

    once = (read(unsure.where(F.col("passages") <= BUCKET_PASSAGES)).repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_sort_buckets, "doc long, start long, count long"))
    crowded = unsure.where(F.col("passages") > BUCKET_PASSAGES)
    if not crowded.isEmpty():
        windows = read(crowded).mapInArrow(_digest_windows, "doc long, start long, copies long, a long, b long")
        once = once.unionByName(
            windows.groupBy("a", "b").agg(F.count("*").alias("n"), *(F.min(c).alias(c) for c in ("doc", "start", "copies")))
            .where("n = 1 and copies = 1").select("doc", "start", F.lit(1).cast("long").alias("count")))
    repeated = candidates.select("doc", "start", "count", F.lit(False).alias("once")).unionByName(
        once.withColumn("once", F.lit(True)))
    runs = repeated.groupBy("doc").agg(F.collect_list(F.struct("start", "count", "once")).alias("runs"))
    return texts.join(runs, "doc", "left").select("id", "doc", "utf8", "runs").mapInArrow(_remove, StructType([
        StructField(id_col, docs.schema[id_col].dataType), *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
        StructField("kept", BinaryType())]))
