"""The trie of conversations: which ones begin alike, how far, and what sharing their beginnings saves.

Conversations are cut into blocks of ``BLOCK_TURNS`` turns.  They are grouped
by the digests of their successive blocks first.  Only where several different
blocks follow the same beginning are their turns compared, to find the turn at
which they part.  A block that alone follows its beginning needs no comparison:
its turns are a chain.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize

BLOCK_TURNS = 4
IDS_PER_PIECE = 512


def _turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, a, b, chars): every turn with a 128-bit hash of its place, role and text."""
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = said.withColumn("place", F.row_number().over(order) - 1)
    half = lambda n: F.xxhash64(F.lit(n), "place", "role", "text")
    return placed.select("conv_id", "place", half(1).alias("a"), half(2).alias("b"), F.length("text").cast("long").alias("chars"))


def _steps(block: Column, a: Column, b: Column) -> Column:
    """For each turn of a block: its node (the hashes of all turns up to it combined), the node before it, depth and characters."""
    def up_to(count: Column, start: Column, half: str) -> Column:
        return F.aggregate(F.slice(block, F.lit(1), count), start, lambda all_, turn: all_.bitwiseXOR(turn[half]))

    return F.transform(block, lambda turn, i: F.struct(
        up_to(i + 1, a, "a").alias("a"), up_to(i + 1, b, "b").alias("b"),
        up_to(i, a, "a").alias("above_a"), up_to(i, b, "b").alias("above_b"),
        (turn["place"] + 1).cast("long").alias("depth"), turn["chars"].alias("chars")))


def _nodes(turns: DataFrame) -> DataFrame:
    """(a, b, above_a, above_b, depth, chars, conv_id, n_convs): every distinct beginning of at least one turn."""
    blocks = (turns.groupBy("conv_id", F.floor(F.col("place") / BLOCK_TURNS).alias("block"))
              .agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"),
                   F.array_sort(F.collect_list(F.struct("place", "a", "b", "chars"))).alias("turns")))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    start = {f"start_{x}": F.coalesce(F.bit_xor(x).over(earlier), F.lit(0).cast("long")) for x in "ab"}
    distinct = materialize(blocks.withColumns(start).groupBy("start_a", "start_b", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("turns").alias("turns")))

    own = F.struct("a", "b", "conv_id", "n_convs", "turns")
    followed = distinct.groupBy("start_a", "start_b").agg(F.count("*").alias("blocks"), F.first(own).alias("only"))
    alone = followed.where("blocks = 1").select("start_a", "start_b", "only.*")
    parting = distinct.join(alone.select("start_a", "start_b", "a", "b"), ["start_a", "start_b", "a", "b"], "left_anti")

    def stepwise(rows: DataFrame) -> DataFrame:
        return rows.select(F.explode(_steps(F.col("turns"), F.col("start_a"), F.col("start_b"))).alias("step"),
                           "conv_id", "n_convs").select("step.*", "conv_id", "n_convs")

    node = ["a", "b", "above_a", "above_b", "depth", "chars"]
    compared = stepwise(parting).groupBy(*node).agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return stepwise(alone).select(*compared.columns).unionByName(compared)


def _with_parents(nodes: DataFrame, first_id: int) -> DataFrame:
    """``nodes`` with parent_conv_id.

    The nodes with the same smallest member are one chain of the trie, so only
    the top of each chain has to look its parent up.
    """
    tops = nodes.groupBy("conv_id").agg(F.min_by(F.struct("depth", "above_a", "above_b"), "depth").alias("top")).select(
        F.col("conv_id").alias("chain"), "top.*")
    found = tops.where("depth > 1").join(
        nodes.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("parent")),
        ["above_a", "above_b"]).select("chain", "depth", "parent")
    under_root = tops.where("depth = 1").select("chain", "depth", F.lit(first_id).alias("parent"))
    links = found.unionByName(under_root).withColumnRenamed("depth", "top_depth")
    return (nodes.join(links, F.col("conv_id") == F.col("chain"), "left")
            .withColumn("parent_conv_id", F.when(F.col("depth") == F.col("top_depth"), F.col("parent"))
                        .when(F.col("depth") > 0, F.col("conv_id")))
            .drop("chain", "top_depth", "parent"))


def _with_subtrees(nodes: DataFrame, first_id: int) -> DataFrame:
    """``nodes`` with n_leaves and saved_tokens, summed over the subtree of each.

    Chains are summed up into those they hang from in steps of doubling
    length, then each chain is summed from its end upwards.
    """
    sums = lambda *by: [F.sum(c).alias(c) for c in by]
    values = ["n_leaves", "saved_tokens"]
    nodes = nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"),
                               "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")})
    hangs = F.when(F.col("parent_conv_id") != F.col("conv_id"), F.struct(F.col("parent_conv_id").alias("chain"),
                                                                         (F.col("depth") - 1).alias("depth")))
    chains = materialize(nodes.groupBy("conv_id").agg(F.max(hangs).alias("from"), *sums(*values)))
    totals = chains.withColumn("up", F.col("from.chain"))
    while not totals.where("up is not null").isEmpty():
        added = totals.where("up is not null").groupBy("up").agg(*sums(*values)).select(
            F.col("up").alias("conv_id"), *(F.col(v).alias(f"added_{v}") for v in values))
        further = (totals.where(F.col("up") != first_id).select("conv_id", "up")      # nothing is above the first chain
                   .join(totals.where("up is not null").select(F.col("conv_id").alias("up"), F.col("up").alias("next")), "up")
                   .select("conv_id", "next"))
        totals = materialize(
            totals.join(added, "conv_id", "left").join(further, "conv_id", "left").select(
                "conv_id", "from", F.col("next").alias("up"),
                *((F.col(v) + F.coalesce(f"added_{v}", F.lit(0))).alias(v) for v in values)))
    hanging = totals.where("from is not null").groupBy("from").agg(*sums(*values)).select(
        F.col("from.chain").alias("conv_id"), F.col("from.depth").alias("depth"), *(F.col(v).alias(f"added_{v}") for v in values))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    return nodes.join(hanging, ["conv_id", "depth"], "left").withColumns(
        {v: F.sum(F.col(v) + F.coalesce(f"added_{v}", F.lit(0))).over(upwards) for v in values}).drop(
        *(f"added_{v}" for v in values))


def _id_list_digests(ends: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): the digest of the ids of each node, ascending and joined by commas.

    Ids are dealt by range and joined in pieces; a digest reads the pieces of
    its node one after another, so a node may have any number of ids.
    """
    dealt = ends.repartitionByRange("conv_id").withColumn("part", F.spark_partition_id())
    lists = dealt.groupBy("a", "b", "part").agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    pieces = lists.select("a", "b", "part", "ids", F.explode(F.sequence(F.lit(1), F.size("ids"), F.lit(IDS_PER_PIECE))).alias("at"))
    pieces = pieces.select("a", "b", "part", "at", F.array_join(
        F.slice("ids", F.col("at"), IDS_PER_PIECE).cast("array<string>"), ",").alias("piece"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, piece in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "piece"))):
                if (a, b) == node:
                    state.update(b"," + piece.encode())
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), sha256(piece.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, state.hexdigest())])

    def _rows(found: list[tuple]) -> pa.RecordBatch:
        a, b, digest = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())],
                                          names=["a", "b", "ends_sha256"])

    return (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "part", "at").select("a", "b", "piece")
            .mapInArrow(digests, "a long, b long, ends_sha256 string"))


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node at depth d is a sequence of d turns that some conversation begins
    with; the root has none.  Conversations that begin with it are its members.

    conv_id: smallest member; with ``depth`` it names the node
    parent_conv_id: conv_id of the node one turn shorter (root: null)
    n_convs, n_children: members, and nodes one turn longer
    n_leaves: nodes without children in its subtree, itself included
    saved_tokens: over its subtree, the characters of each last turn times the members beyond the first
    ends_sha256: digest of the ids of the members that end here, ascending, joined by commas

    Turns ascend by ``turn``, null first; equal ones by role and text.  A null
    role or text is empty, and rows without conv_id are left out.
    ``conversations`` (conv_id) may name some without any turn; they are members
    of the root alone.  A repeated row is a turn of its own.  Other columns are
    ignored.  Without any conversation the result is empty.
    """
    hashed = materialize(_turns(turns))
    whole = hashed.groupBy("conv_id").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    if conversations is not None:
        empty = conversations.select("conv_id").where("conv_id is not null").distinct().join(whole, "conv_id", "left_anti")
        whole = whole.unionByName(empty.withColumns({"a": F.lit(0).cast("long"), "b": F.lit(0).cast("long")}))
    whole = materialize(whole)
    first_id = whole.agg(F.min("conv_id")).first()[0]
    zero = F.lit(0).cast("long")
    root = whole.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *(zero.alias(c) for c in ("a", "b", "above_a", "above_b", "depth", "chars")), "conv_id", "n_convs")
    nodes = _with_parents(materialize(_nodes(hashed).unionByName(root)), first_id)
    nodes = materialize(nodes.join(_id_list_digests(whole), ["a", "b"], "left"))
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"])
    return _with_subtrees(nodes, first_id).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))
