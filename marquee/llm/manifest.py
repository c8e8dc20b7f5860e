"""A Merkle manifest of a table: one digest for all rows, and a proof for each row.

Rows are the leaves of one hash tree per group, and the roots of the groups
are the leaves of a last tree.  Trees are built and read in superblocks of
``BLOCK`` consecutive nodes, each the work of one small task.  Going up, every
superblock becomes one node.  Going down, a superblock meets the few nodes
outside it that its proofs need, and one step hashes its inner nodes, joins
the proofs and folds each row back to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.positions import with_position
from marquee.session import materialize

FANOUT = 16
BLOCK_LEVELS = 2
BLOCK = FANOUT ** BLOCK_LEVELS

NODE = "tree long, place long, group_size long, digest string"
OUTER = "tree long, place long, before array<string>, after array<string>, digest string"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row as hex text; each value is its length in bytes, a colon and the value, or ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v))
                             for v in values]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(size: int) -> int:
    """How many levels of a tree with ``size`` nodes one superblock covers."""
    levels = 0
    while size > 1 and levels < BLOCK_LEVELS:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def _inner_nodes(digests: list[str], levels: int) -> list[list[str]]:
    """The nodes of a superblock level by level, its own rows first and its top last."""
    found = [digests]
    for _ in range(levels):
        below = found[-1]
        found.append([_hash("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return found


def _siblings(inner: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """What stands before and after a row's node in its run, for each level below the top."""
    before, after = [], []
    for nodes in inner[:-1]:
        run = place - place % FANOUT
        before.append("".join(nodes[run:place]))
        after.append("".join(nodes[place + 1:run + FANOUT]))
        place //= FANOUT
    return before, after


def _fold(digest: str, before: list[str], after: list[str]) -> str:
    for left, right in zip(before, after):
        digest = _hash(left + digest + right)
    return digest


def _superblock(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("tree", "block")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, then those left after each round of superblocks, until each tree has one."""
    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = int(rows["group_size"].iloc[0])
        digests = rows.sort_values("place")["digest"].tolist()
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "group_size": [-(-size // BLOCK)],
                             "digest": [_inner_nodes(digests, _levels(size))[-1][0]]})

    rounds, size = [nodes], nodes.agg(F.max("group_size")).first()[0] or 0
    while size > 1 or len(rounds) == 1:
        rounds.append(materialize(_superblock(rounds[-1].select("tree", "place", "group_size", "digest"))
                                  .applyInPandas(top, NODE)))
        size = -(-size // BLOCK)
    return rounds


def _prove(rows: pd.DataFrame, above: pd.DataFrame) -> tuple[pd.DataFrame, list, str]:
    """The rows of a superblock in order, the siblings of each up to the root, and the digest ``above`` carries."""
    rows, top = rows.sort_values("place"), above.iloc[0]
    inner = _inner_nodes(rows["digest"].tolist(), _levels(int(rows["group_size"].iloc[0])))
    paths = [_siblings(inner, place) for place in range(len(rows))]
    return rows, [([*b, *top["before"]], [*a, *top["after"]]) for b, a in paths], top["digest"]


def _descend(nodes: DataFrame, outer: DataFrame, own_digest: bool) -> DataFrame:
    """The proof of every node, with its own digest or the one its superblock's proof carries."""
    def extend(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, paths, digest = _prove(rows, above)
        return pd.DataFrame({"tree": rows["tree"].tolist(), "place": rows["place"].tolist(),
                             "before": [b for b, _ in paths], "after": [a for _, a in paths],
                             "digest": rows["digest"].tolist() if own_digest else digest})

    return materialize(_superblock(nodes).cogroup(outer.groupBy("tree", "place")).applyInPandas(extend, OUTER))


def _check_rows(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    rows, paths, subroot = _prove(rows, above)
    proofs = [_hash("".join(left + right for left, right in zip(*path))) for path in paths]
    return pd.DataFrame({"id": rows["id"].tolist(), "leaf": rows["digest"].tolist(), "subroot": subroot,
                         "proof_sha256": proofs,
                         "folded_root": [_fold(digest, *path) for digest, path in zip(rows["received"], paths)]})


def build_manifest(docs: DataFrame, leaf: Column, received: Column | None = None, id_col: str = "doc_id",
                   group_col: str = "source") -> DataFrame:
    """(id_col, leaf, subroot, root, proof_sha256, folded_root, verified) for every row of ``docs``.

    ``leaf`` is the digest of a row (see ``row_digest``), ``received`` that of
    the row as it arrived elsewhere; without it each row is checked as it is.
    Rows of a group ascend by ``id_col``.  While a tree has several nodes,
    every 16 consecutive ones become their digest, the last run even if it is
    one node; the roots of the groups (``subroot``) become ``root`` likewise.
    A proof is the other nodes of a row's runs, from its own level to the root;
    ``proof_sha256`` is their digest.  ``folded_root`` is the root that the
    received row and the proof give, and ``verified`` whether it is the true one.

    A null group comes first and so do null ids; rows with equal ids ascend by
    their digest.  Other columns are left out.  An empty table gives an empty
    result.
    """
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("rank"), F.col(group_col).alias("of"),
                       leaf.alias("digest"), (leaf if received is None else received).alias("received"))
    placed = with_position(materialize(rows), "of", ["rank", "digest", "received"])
    groups = materialize(with_position(placed.select("of").distinct().withColumn("all", F.lit(0)), "all", ["of"], "tree")
                         .select(F.col("of").alias("name"), "tree"))
    leaves = materialize(placed.join(groups, F.col("of").eqNullSafe(F.col("name"))).drop("rank", "of", "name"))

    trees = _climb(leaves)
    subroots = trees[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                F.lit(groups.count()).cast("long").alias("group_size"), "digest")
    last_tree = _climb(subroots)
    root = last_tree[-1].select("digest").first()

    no_siblings = F.array().cast("array<string>")
    outer = last_tree[-1].select("tree", "place", no_siblings.alias("before"), no_siblings.alias("after"), "digest")
    for nodes in reversed(last_tree[:-1]):
        outer = _descend(nodes, outer, own_digest=True)
    outer = outer.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after", "digest")
    for nodes in reversed(trees[1:-1]):
        outer = _descend(nodes, outer, own_digest=False)
    return (_superblock(leaves).cogroup(outer.groupBy("tree", "place"))
            .applyInPandas(_check_rows, "id string, leaf string, subroot string, proof_sha256 string, folded_root string")
            .select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "leaf", "subroot",
                    F.lit(root[0] if root else None).cast("string").alias("root"), "proof_sha256", "folded_root")
            .withColumn("verified", F.col("folded_root") == F.col("root")))
