"""Connected components of a link table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize


def _attach_to_smallest(pairs: DataFrame) -> DataFrame:
    """Each (node, other) pair with ``smallest``, the least id among the node and its others."""
    least = (pairs.groupBy("node").agg(F.min("other").alias("least"))
             .select("node", F.least("node", "least").alias("smallest")))
    return pairs.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``; root is the smallest node it can reach.

    ``links`` has two columns of one orderable type.  Alternating star steps
    hang every node's neighbours on the smallest of them until nothing moves,
    which takes about log(n) passes even for long chains.  A well-linked node is no
    bottleneck: minima combine before the shuffle and the join may be split.
    Each pass is written to the checkpoint folder, so a lost executor costs
    one pass at most.  Links with a null end are ignored; an empty table gives
    an empty result.
    """
    a, b = links.columns
    stars = materialize(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                        .distinct())
    seen = None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        both = stars.union(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_attach_to_smallest(both).where(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct())
        smaller = _attach_to_smallest(larger)
        stars = materialize(
            smaller.select(F.col("other").alias("node"), F.col("smallest").alias("other"))
            .union(smaller.select("node", F.col("smallest").alias("other")))
            .where(F.col("node") != F.col("other")).distinct())
    roots = stars.select("other").distinct()
    return stars.select("node", F.col("other").alias("root")).union(
        roots.select(F.col("other").alias("node"), F.col("other").alias("root")))
