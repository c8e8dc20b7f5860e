"""Places of rows in a global order, without sorting a whole group in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.texts import unused_name
from marquee.session import materialize

PART_BITS = 33     # monotonically_increasing_id counts the rows of a partition in its low 33 bits


def with_position(rows: DataFrame, group: str, order: list[str], name: str = "place",
                  size_name: str = "group_size") -> DataFrame:
    """``rows`` with the place of each in its group, from 0, and the number of rows of the group.

    Groups may be of any size and a null group counts as one.  Rows are dealt
    by range, counted per partition and group, and numbered from those counts.
    Rows equal in ``order`` are numbered in any order, the same one on every read.
    """
    slot, part, first = (unused_name(rows, n) for n in ("slot", "part", "first_slot"))
    dealt = materialize(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                        .withColumn(slot, F.monotonically_increasing_id()))
    dealt = dealt.withColumn(part, F.shiftright(slot, PART_BITS))
    of_group = Window.partitionBy("of_group")
    before = of_group.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (dealt.groupBy(F.col(group).alias("of_group"), F.col(part).alias("of_part"))
            .agg(F.min(slot).alias(first), F.count("*").alias("run"))        # at most a row per partition and group
            .withColumns({"ahead": F.coalesce(F.sum("run").over(before), F.lit(0)),
                          size_name: F.sum("run").over(of_group)}).drop("run"))
    same = reduce(lambda a, b: a & b, [F.col(part) == F.col("of_part"), F.col(group).eqNullSafe(F.col("of_group"))])
    return (dealt.join(runs, same).withColumn(name, F.col(slot) - F.col(first) + F.col("ahead"))
            .drop(slot, part, first, "of_group", "of_part", "ahead"))
