"""The next row of a whole table, without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_PARTITION = 8


def _bucket(value: Column, bounds: list) -> Column:
    """Index of the last of the sorted ``bounds`` that is not above ``value``, found in two steps."""
    width = max(1, round(len(bounds) ** 0.5))
    groups = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    count = lambda edges: F.size(F.filter(edges, lambda edge: edge <= value))
    group = F.greatest(count(F.array(*[F.lit(g[0]) for g in groups])), F.lit(1))
    inner = F.element_at(F.array(*[F.array(*map(F.lit, g)) for g in groups]), group)
    return (group - 1) * width + F.greatest(count(inner), F.lit(1)) - 1


def with_next(rows: DataFrame, order_col: str, value_col: str, name: str) -> DataFrame:
    """``rows`` with ``value_col`` of the row next in ``order_col`` as ``name``; after the last comes the first.

    ``order_col`` is a number without repeats.  The table is cut at quantiles
    that are values of the column, so each part knows which row follows it.
    """
    spark = rows.sparkSession
    parts = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = rows.agg(F.percentile_approx(order_col, [i / parts for i in range(parts)], 20 * parts),
                         F.min(order_col)).first()
    bounds = sorted({*(quantiles[0] or []), quantiles[1]} - {None})
    if not bounds:
        return rows.withColumn(name, F.lit(None).cast(rows.schema[value_col].dataType))
    own = _bucket(F.col(order_col), bounds)
    follows = F.when(F.col(order_col).isin(bounds) if len(bounds) == 1 else F.col(order_col) == F.element_at(
        F.array(*map(F.lit, bounds)), (own + 1).cast("int")), F.pmod(own - 1, F.lit(len(bounds))))
    place = F.explode(F.filter(F.array(F.struct(own.alias("part"), F.lit(False).alias("copy")),
                                       F.struct(follows.alias("part"), F.lit(True).alias("copy"))),
                               lambda x: x["part"].isNotNull())).alias("place")
    order = Window.partitionBy("place.part").orderBy("place.copy", order_col)
    return (rows.select("*", place).withColumn(name, F.lead(value_col).over(order))
            .where(~F.col("place.copy")).drop("place"))
