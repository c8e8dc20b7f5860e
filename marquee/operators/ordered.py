"""Ordered scans that stay parallel under a hot key.

Some rules look at rows in order within a key: the previous event of a user,
the running maximum event time of a topic, the last non-empty line of a file.
A window ``partitionBy(key).orderBy(...)`` would send all rows of a key to one
task, and one key (user 100, the item-view topic, a full catalog file) may hold
a large share of the data.  These helpers split every key into buckets of the
order (an hour of event time, a block of line numbers), scan inside each bucket
in parallel, and carry each bucket's summary forward through a small table of
one row per (key, bucket).  The per-bucket table is joined back on (key,
bucket), the partitioning the in-bucket window already has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"


def _with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn(_BUCKET, bucket)


def previous_value(df: DataFrame, keys: list[str], order: list[str], value: str,
                   bucket: Column, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the row just before each row within ``keys`` in ``order``.

    ``bucket`` must not decrease along ``order`` (for example, an hour of the
    ordering time).  Null for the first row of a key.
    """
    d = _with_bucket(df, bucket)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    d = d.withColumn("_prev_in", F.lag(F.struct(F.col(value).alias("v")), 1).over(w))
    order_key = F.struct(*order)
    last = (d.groupBy(*keys, _BUCKET)
            .agg(F.max_by(F.struct(F.col(value).alias("v")), order_key).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy(_BUCKET)
    carry = last.select(*keys, _BUCKET, F.lag("_last", 1).over(wb).alias("_carry"))
    d = d.join(carry, [*keys, _BUCKET], "left")
    return d.withColumn(out, F.coalesce(F.col("_prev_in"), F.col("_carry"))["v"]) \
        .drop("_prev_in", "_carry", _BUCKET)


def next_value(df: DataFrame, keys: list[str], order: list[str], value: str,
               bucket: Column, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the row just after each row within ``keys`` in ``order``."""
    d = _with_bucket(df, bucket)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    d = d.withColumn("_next_in", F.lead(F.struct(F.col(value).alias("v")), 1).over(w))
    order_key = F.struct(*order)
    first = (d.groupBy(*keys, _BUCKET)
             .agg(F.min_by(F.struct(F.col(value).alias("v")), order_key).alias("_first")))
    wb = Window.partitionBy(*keys).orderBy(_BUCKET)
    carry = first.select(*keys, _BUCKET, F.lead("_first", 1).over(wb).alias("_carry"))
    d = d.join(carry, [*keys, _BUCKET], "left")
    return d.withColumn(out, F.coalesce(F.col("_next_in"), F.col("_carry"))["v"]) \
        .drop("_next_in", "_carry", _BUCKET)


def position(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
             out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row within ``keys`` in ``order``."""
    d = _with_bucket(df, bucket)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    d = d.withColumn("_pos_in", F.row_number().over(w))
    sizes = d.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    wb = (Window.partitionBy(*keys).orderBy(_BUCKET)
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = sizes.select(*keys, _BUCKET, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_carry"))
    d = d.join(carry, [*keys, _BUCKET], "left")
    return d.withColumn(out, (F.col("_pos_in") + F.col("_carry")).cast("int")) \
        .drop("_pos_in", "_carry", _BUCKET)


def running_max(df: DataFrame, keys: list[str], order: list[str], value: str,
                bucket: Column, out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out``: the largest ``value`` over rows at or before (or strictly before) each row.

    One windowed pass per (key, bucket); the maxima of earlier buckets come
    from a per-bucket aggregate joined back on (key, bucket), which the
    windowed side is already partitioned by.
    """
    d = _with_bucket(df, bucket)
    last = Window.currentRow if inclusive else -1
    w = (Window.partitionBy(*keys, _BUCKET).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, last))
    per_bucket = d.groupBy(*keys, _BUCKET).agg(F.max(value).alias("_bmax"))
    wb = (Window.partitionBy(*keys).orderBy(_BUCKET)
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select(*keys, _BUCKET, F.max("_bmax").over(wb).alias("_carry"))
    d = d.join(carry, [*keys, _BUCKET], "left").withColumn("_max_in", F.max(value).over(w))
    return d.withColumn(out, F.greatest(F.col("_max_in"), F.col("_carry"))) \
        .drop("_max_in", "_carry", _BUCKET)
