"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of passages.

A text is a set of passages, and its sketch adds every passage digest to
three cells.  Subtracting the sketches of two versions leaves the digests in
which they differ.  A cell with one digest left gives it away; taking it out
of its other cells frees more (peeling).  If that gets stuck, both versions
are sketched again with four times the cells.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.word_hashes import BASE, BYTE_VALUES, span_hashes

PASSAGE_WORDS = 8        # a paragraph is cut into passages of so many words, counted from its start
CELLS = 15               # of a stored fingerprint
TABLES = 3               # a digest has one cell in each third of a sketch
GROWTH = 4
TEXTS_AT_ONCE = 250


def passage_digests(text: bytes | None) -> np.ndarray:
    """A digest of each passage of a text; repeated passages are told apart by their number."""
    units = np.frombuffer(text or b"", np.uint8)
    if not len(units):
        return np.zeros(0, np.uint64)
    gaps = np.flatnonzero((units == 32) | (units == 10))
    breaks = units[gaps] == 10
    place = np.arange(len(gaps))
    line_start = np.maximum.accumulate(np.where(breaks, place + 1, 0))
    in_line = place - np.concatenate([[0], line_start[:-1]]) if len(gaps) else place
    ends = gaps[breaks | (in_line % PASSAGE_WORDS == PASSAGE_WORDS - 1)] + 1
    ends = np.append(ends, len(units)) if not len(ends) or ends[-1] < len(units) else ends
    starts = np.concatenate([[0], ends[:-1]])
    digests = np.sort(span_hashes(BYTE_VALUES[units], starts, ends) + (ends - starts).astype(np.uint64))
    place = np.arange(len(digests))
    first = np.maximum.accumulate(np.where(np.append(True, digests[1:] != digests[:-1]), place, 0))
    return digests + (place - first).astype(np.uint64) * np.uint64(BASE)


def _mix(digests: np.ndarray, salt: int) -> np.ndarray:
    mixed = (digests ^ np.uint64(salt * BASE % (1 << 64))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(16)


def _cells(digests: np.ndarray, rows: np.ndarray, cells: int) -> list[np.ndarray]:
    third = cells // TABLES
    return [rows * cells + j * third + (_mix(digests, cells + j + 1) % np.uint64(third)).astype(np.int64)
            for j in range(TABLES)]


def sketch(digests: np.ndarray, rows: np.ndarray, n_rows: int, cells: int) -> np.ndarray:
    """(count, digest sum, check sum) of every cell of every row, modulo 2^64."""
    table = np.zeros((3, n_rows * cells), np.uint64)
    for at in _cells(digests, rows, cells):
        for field, values in zip(table, (np.uint64(1), digests, _mix(digests, 0))):
            np.add.at(field, at, values)
    return table


def peel(table: np.ndarray, n_rows: int, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(digests, rows, signs, solved) of a difference of sketches; solved tells which rows came out whole."""
    found: list[tuple] = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    touched = np.arange(n_rows * cells)
    while len(touched):
        count, total, check = table[:, touched]
        sign = np.where(count == 1, 1, np.where(count == np.uint64((1 << 64) - 1), -1, 0))
        digest = np.where(sign < 0, np.uint64(0) - total, total)
        alone = (sign != 0) & (np.where(sign < 0, np.uint64(0) - check, check) == _mix(digest, 0))
        digest, sign, rows = digest[alone], sign[alone], touched[alone] // cells
        order = np.lexsort((digest, rows))   # a digest may be alone in several cells
        digest, sign, rows = digest[order], sign[order], rows[order]
        once = np.append(True, (digest[1:] != digest[:-1]) | (rows[1:] != rows[:-1]))[:len(rows)]
        digest, sign, rows = digest[once], sign[once], rows[once]
        found.append((digest, rows, sign))
        change = sign.astype(np.uint64)
        places = _cells(digest, rows, cells)
        for at in places:
            for field, values in zip(table, (change, digest * change, _mix(digest, 0) * change)):
                np.subtract.at(field, at, values)
        touched = np.unique(np.concatenate(places))
    solved = ~table.any(axis=0).reshape(n_rows, cells).any(axis=1)
    return (*(np.concatenate(x) for x in zip(*found)), solved)


def differing_digests(old: list[np.ndarray], new: list[np.ndarray]) -> list[np.ndarray]:
    """(digests, rows, signs) in which the pairs old[i], new[i] differ; sign 1: only in old, -1: only in new."""
    left, cells, found = np.arange(len(old)), CELLS, []
    while len(left):
        tables = []
        for side in (old, new):
            sizes = [len(side[i]) for i in left]
            digests = np.concatenate([side[i] for i in left])
            tables.append(sketch(digests, np.repeat(np.arange(len(left)), sizes), len(left), cells))
        digests, rows, signs, solved = peel(tables[0] - tables[1], len(left), cells)
        whole = solved[rows]
        found.append((digests[whole], left[rows[whole]], signs[whole]))
        left, cells = left[~solved], cells * GROWTH
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3


def likeness(old: list[np.ndarray], new: list[np.ndarray]) -> np.ndarray:
    """Share of the passages of both versions that are in both; 1 for two texts without passages."""
    total = np.array([len(a) + len(b) for a, b in zip(old, new)])
    differing = np.bincount(differing_digests(old, new)[1].astype(np.int64), minlength=len(total))
    return np.where(total > 0, 1 - differing / np.maximum(total, 1), 1.0)


def fingerprint_texts(digests: list[np.ndarray]) -> list[str]:
    """The stored sketch of each text, in base 64."""
    if not digests:
        return []
    rows = np.repeat(np.arange(len(digests)), [len(x) for x in digests])
    table = sketch(np.concatenate(digests), rows, len(digests), CELLS).reshape(3, len(digests), CELLS)
    count, total, check = table[0].astype("<u4"), table[1].astype("<u8"), table[2].astype("<u4")
    return [base64.b64encode(count[i].tobytes() + total[i].tobytes() + check[i].tobytes()).decode()
            for i in range(len(digests))]


def compare_versions(rows: DataFrame, id_col: str, texts: dict[str, str | None],
                     pairs: dict[str, tuple[str, str]], carried: tuple[str, ...] = ()) -> DataFrame:
    """(id_col, ``carried`` columns, fingerprints, likenesses) of every row.

    ``texts`` names the text columns, each with the column for its fingerprint
    or None; ``pairs`` names a likeness column for two text columns.  Equal
    texts have equal fingerprints and likeness 1; a null text counts as empty.
    """
    prints = {text: name for text, name in texts.items() if name}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                digests = {text: [passage_digests(x.as_py()) for x in batch.column(i + 1)]
                           for i, text in enumerate(texts)}
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *batch.columns[1 + len(texts):],
                     *(pa.array(fingerprint_texts(digests[text]), pa.string()) for text in prints),
                     *(pa.array(likeness(digests[a], digests[b])) for a, b in pairs.values())],
                    names=[id_col, *carried, *prints.values(), *pairs])

    taken = rows.select(id_col, *[F.col(text).cast("binary").alias(text) for text in texts], *carried)
    schema = taken.select(id_col, *carried).schema
    for name in (*prints.values(), *pairs):
        schema = schema.add(name, "double" if name in pairs else "string")
    return taken.mapInArrow(compare, schema)
