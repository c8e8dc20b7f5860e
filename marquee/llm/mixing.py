"""Mixing sources to target weights: capped water-filling, then seeded repetition of documents.

A mix is as large as its input.  Each source is meant to fill its share of the
weights but stops at ``max_epochs`` times its own size; what it can't fill
goes to the others by weight, until none is above its limit.  A target of 2.3
times a source's size takes every document twice and some once more.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.texts import broadcast_if_small
from marquee.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BITS = 16                # a source's documents are dealt into 2^16 slices by their place


def word_count(text: Column) -> Column:
    """Words of a text, as runs without ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``: size shares by weight, capped and refilled."""
    total, level = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0
    cap = F.col("source_size") * max_epochs
    while True:   # each pass caps at least one more source or is the last
        full = F.col("weight") * level >= cap
        taken, weight = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)),
                                    F.sum(F.when(~full, F.col("weight")).otherwise(0.0))).first()
        if not weight or (total - taken) / weight <= level:
            break
        level = (total - taken) / weight
    return sources.withColumn("target", F.least(cap, F.col("weight") * level).cast("double"))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source's plan; a null source is a source of its own."""
    plan = broadcast_if_small(plan.withColumnRenamed("source", "planned_source"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("planned_source"))).drop("planned_source")


def _place(id_col: str, seed: int) -> Column:
    """A document's place in its source's random order: a hash of its id, then the id."""
    return F.struct(F.xxhash64(F.col(id_col), F.lit(seed)).alias("hash"), F.col(id_col).alias("id"))


def plan_mix(sized: DataFrame, weights: DataFrame, max_epochs: float) -> DataFrame:
    """One row per source: source_size, target, whole repetitions, and who is repeated once more.

    ``sized`` has source, size and place.  Documents before ``cut`` in their
    source's order are taken once more; ``closer`` is one later document whose
    size best fills the words still missing then.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = materialize(_with_plan(totals, weights))
    plan = (water_fill(totals, max_epochs)
            .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                        .otherwise(0).cast("long"))
            .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    plan = materialize(plan.drop("weight"))
    part = F.shiftrightunsigned("place.hash", 64 - SLICE_BITS).alias("slice")
    slices = sized.groupBy("source", part).agg(F.sum("size").alias("slice_size"))
    up_to = Window.partitionBy("source").orderBy("slice")
    crossed = (_with_plan(slices.withColumn("reached", F.sum("slice_size").over(up_to)), plan.select("source", "rest"))
               .where((F.col("reached") > F.col("rest"))
                      & (F.col("reached") - F.col("slice_size") <= F.col("rest")))
               .select("source", F.col("slice").alias("cut_slice"), "rest",
                       (F.col("reached") - F.col("slice_size")).alias("before")))
    in_order = Window.partitionBy("source").orderBy(F.shiftrightunsigned("place.hash", 1), F.col("place.hash"), "place.id")
    at_cut = (_with_plan(sized, materialize(crossed)).where(part == F.col("cut_slice"))
              .withColumn("reached", F.col("before") + F.sum("size").over(in_order)))
    over = F.col("reached") > F.col("rest")
    cuts = materialize(at_cut.groupBy("source").agg(
        F.first("cut_slice").alias("cut_slice"), F.min(F.when(over, F.col("reached"))).alias("first_over"),
        F.min_by("place", F.when(over, F.col("reached"))).alias("cut"),
        (F.first("rest") - F.coalesce(F.max(F.when(~over, F.col("reached"))), F.first("before"))).alias("gap"))
        .drop("cut_slice", "first_over"))
    misfit = F.abs(F.col("size") - F.col("gap"))
    closers = (_with_plan(sized, cuts).where(~_before("place", "cut") & (misfit < F.col("gap")))
               .groupBy("source").agg(F.min(F.struct(misfit.alias("misfit"), "place")).alias("best"))
               .select("source", F.col("best.place").alias("closer")))
    cuts = cuts.select(F.col("source").alias("s"), "cut")
    closers = closers.select(F.col("source").alias("t"), "closer")
    return materialize(plan.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left")
                       .join(closers, F.col("source").eqNullSafe(F.col("t")), "left").drop("s", "t", "rest"))


def _before(place: str, other: str) -> Column:
    """Whether one place comes before another, hashes read as unsigned numbers."""
    order = lambda x: F.struct(F.shiftrightunsigned(f"{x}.hash", 1), F.col(f"{x}.hash"), F.col(f"{x}.id"))
    return order(place) < order(other)


def mix_sources(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", seed: int = 17) -> DataFrame:
    """Every row of ``docs`` with size, source_size, target and copies, the times the mix takes it.

    Size is the number of words.  ``weights`` (source, weight) must name every
    source, a null one included; a source that it doesn't name is left out.  The choice depends on ids and ``seed``
    only, so reruns agree.  A source without words has target 0 and no copies.
    Input columns stay, but for those named like a new one in any case.
    """
    added = ["size", "source_size", "target", "copies"]
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    rows = docs.select(row, F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                       _place(id_col, seed).alias("place"))
    plan = plan_mix(materialize(rows.select("source", "size", "place")), weights, max_epochs)
    again = F.coalesce(_before("place", "cut"), F.lit(False)) | F.coalesce(F.col("place") == F.col("closer"), F.lit(False))
    # A document without words costs nothing at any place, so the limit is kept for it here.
    copies = F.least(F.col("whole") + again.cast("long"), F.lit(math.ceil(max_epochs)).cast("long"))
    kept = [c for c in docs.columns if c.lower() not in added]
    return _with_plan(rows, plan).withColumn("copies", copies).select(*[F.col(f"row.`{c}`").alias(c) for c in kept], *added)
