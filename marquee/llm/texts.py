"""Shared steps of the text operators: per-text functions on Arrow batches, labelled training samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000     # narrow rows; larger tables are joined by a shuffle
TEXTS_AT_ONCE = 500
ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}
TextFunction = Callable[[Iterator[bytes | None]], list]


def map_texts(docs: DataFrame, id_col: str, text_col: str, function: TextFunction, columns: str,
              carried: tuple[str, ...] = ()) -> DataFrame:
    """(id_col, *carried, *columns) for every row: ``function`` gets the UTF-8 texts of a batch, one
    after another, and returns an array for each of ``columns`` (a DDL list)."""
    names, kinds = zip(*(column.split() for column in columns.split(",")))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            results = function(text.as_py() for text in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:],
                                              *(pa.array(x, ARROW_TYPES[kind]) for x, kind in zip(results, kinds))],
                                             names=[id_col, *carried, *names])

    rows = docs.select(id_col, F.col(text_col).cast("binary").alias("utf8"), *carried)
    schema = docs.select(id_col, *carried).schema
    for column in columns.split(","):
        schema = schema.add(*column.split())
    return rows.mapInArrow(batches, schema)


def map_lists(docs: DataFrame, id_col: str, text_col: str, function: Callable[[bytes | None], tuple],
              columns: str) -> DataFrame:
    """(id_col, *columns), any number of rows for each text: ``function`` gets it as UTF-8
    bytes (a column of text arrays: as a list) and returns a number array for each column."""
    schema = [c.strip().split() for c in columns.split(",")]
    kinds = [{"long": np.int64, "int": np.int32}[kind] for _, kind in schema]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                lists = [function(text.as_py()) for text in part.column(1)]
                owners = np.repeat(np.arange(len(lists)), [len(x[0]) for x in lists])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owners))]
                    + [pa.array(np.concatenate(x).astype(kind)) for x, kind in zip(zip(*lists), kinds)],
                    names=[id_col, *(name for name, _ in schema)])

    kind = docs.schema[text_col].dataType.simpleString().replace("string", "binary")
    rows = docs.select(id_col, F.col(text_col).cast(kind).alias("text"))
    return rows.mapInArrow(batches, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, {columns}")


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, longest: int,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[list[bytes], list]:
    """Texts and labels of about ``per_class`` rows of each class, for training on the driver.

    ``labels`` has the columns ``id_col`` and ``label``; rows without a label,
    without a text or with more than ``longest`` characters are not drawn, so
    the sample holds at most about ``per_class`` * ``longest`` characters a
    class.  The draw goes by a hash of the id and is the same in every run.
    """
    labels = labels.where(F.col("label").isNotNull())
    counts = labels.groupBy("label").agg(F.count("*").alias("class_rows"))
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit("training sample")), F.lit(1 << 30)) / (1 << 30)
    drawn = (labels.join(counts, "label").where(place * F.col("class_rows") < per_class)
             .select(F.col(id_col).alias("sampled_id"), "label"))
    rows = (docs.join(F.broadcast(drawn), F.col(id_col) == F.col("sampled_id"))   # per_class rows a class
            .where(F.length(text_col) <= longest)
            .select("sampled_id", F.col(text_col).cast("binary").alias("text"), "label").collect())
    rows.sort(key=lambda r: (r["sampled_id"], r["text"]))
    return [bytes(r["text"]) for r in rows], [r["label"] for r in rows]


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for a broadcast if a count finds at most ``rows`` rows, else as it is."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``table`` is called so."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
