"""Manifest, conversation trie and repeated bytes on small tables against plain statements of their rules."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import byte_repeats, manifest, prefix_trie
from marquee.llm.suffix_order import suffix_ranks


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


# Manifest -------------------------------------------------------------------

#: Made-up rows: a group beyond one superblock, a lone row, a null group, null values and ids, a repeated row.
ROWS = ([(i, "big", f"text {i}") for i in range(600)] + [(7, "one", "é")] + [(i, None, None) for i in range(20)]
        + [(None, "odd", "x"), (None, "odd", ""), (3, "odd", "same"), (3, "odd", "same")]
        + [(i, f"s{i:02}", "y") for i in range(20)])


def plain_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_manifest(rows: list[tuple], received) -> list[tuple]:
    leaf = lambda row: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(row), leaf(received(row)), row[0]))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_levels([r[2] for r in sorted(groups[g], key=lambda r: r[:4])]) for g in names}
    top = plain_levels([trees[g][-1][0] for g in names])
    found = []
    for number, g in enumerate(names):
        for place, (_, _, own, folded, key) in enumerate(sorted(groups[g], key=lambda r: r[:4])):
            siblings = ""
            for levels, at in ((trees[g], place), (top, number)):
                for nodes in levels[:-1]:
                    run = at // 16 * 16
                    left, right = "".join(nodes[run:at]), "".join(nodes[at + 1:run + 16])
                    siblings, folded, at = siblings + left + right, digest(left + folded + right), at // 16
            found.append((key, own, trees[g][-1][0], top[-1][0], digest(siblings), folded, folded == top[-1][0]))
    return found


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:17], []])
def test_manifest_proves_rows_and_finds_changed_ones(spark, rows):
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, source string, text string, digest string")
    changed = F.when(F.col("doc_id") % 5 == 0, F.upper("text")).otherwise(F.col("text"))
    got = manifest.build_manifest(docs, manifest.row_digest("doc_id", "source", "text"),
                                  manifest.row_digest("doc_id", "source", changed)).collect()
    want = plain_manifest(rows, lambda r: (r[0], r[1], r[2].upper() if r[2] and r[0] is not None and r[0] % 5 == 0 else r[2]))
    assert Counter(map(tuple, got)) == Counter(want)


# Trie -----------------------------------------------------------------------

def plain_trie(talks: dict[int, list[tuple]]) -> list[tuple]:
    members = defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, found in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(found) - 1) * len(path[-1][1]) if path else 0
    return [(found[0], len(path), members[path[:-1]][0] if path else None, len(found), children[path], leaves[path],
             saved[path], digest(",".join(str(c) for c in found if len(talks[c]) == len(path))))
            for path, found in members.items()]


def test_trie_equals_plain_prefixes(spark, monkeypatch):
    """Made-up talks that part at every depth, with ties, nulls, empty turns, one long talk and some without turns."""
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", 3)
    choose = random.Random(4)
    rows = [(conv, turn, choose.choice(["user", None]), choose.choice(["a", "bb", "", None]))
            for conv in range(-20, 200) for turn in range(choose.randrange(1, 10))]
    rows += [(500, turn, "user", "a") for turn in range(150)] + [(501, turn, "user", "a") for turn in range(149)]
    rows += [(502, None, "user", "a"), (502, 0, "user", "bb"), (502, 0, "user", "a"), (503, 0, "user", "a"), (503, 0, "user", "a")]
    talks = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks[conv].append((role or "", text or ""))
    talks |= {900: [], 901: []}
    turns = spark.createDataFrame([(*r, "extra") for r in [*rows, (None, 0, "user", "lost")]],
                                  "conv_id long, turn long, role string, text string, depth string")
    got = prefix_trie.build_prefix_trie(turns, spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    assert Counter(map(tuple, got.collect())) == Counter(plain_trie(talks))
    assert prefix_trie.build_prefix_trie(turns.limit(0)).collect() == []


# Repeated bytes -------------------------------------------------------------

@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_ranks_sort_suffixes(letters):
    choose = random.Random(letters)
    for size in range(40):
        symbols = [choose.randint(1, letters) for _ in range(size)]
        assert np.argsort(suffix_ranks(np.array(symbols, np.int64))).tolist() == sorted(range(size), key=lambda i: symbols[i:])


def plain_removal(texts: list[str | None]) -> list[tuple]:
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    found = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        found.append((len(d), sum(gone), len([run for run in bytes(gone).split(b"\0") if run]),
                      bytes(c for c, out in zip(d, gone) if not out)))
    return found


@pytest.mark.parametrize("sorted_together", [4096, 1])
def test_repeated_bytes_equal_a_plain_search(spark, monkeypatch, sorted_together):
    """Made-up texts: copies, near copies, exactly 199 and 200 shared bytes, runs of one letter, cut characters."""
    monkeypatch.setattr(byte_repeats, "BUCKET_PASSAGES", sorted_together)
    monkeypatch.setattr(byte_repeats, "BYTES_AT_ONCE", 1000)
    choose = random.Random(8)
    text = lambda size: "".join(choose.choice("abcdefgh ") for _ in range(size))
    passage, long = text(200), text(4000)
    texts = [None, "", "short", passage, "x" + passage, text(50) + passage[1:] + text(50), "a" * 450, "a" * 199, long, long,
             long[:1500] + "!" + long[1500:], long[:1500] + "?" + long[1501:2500] + text(300), "é" * 150 + "ü", "ü" + "é" * 150,
             "ab" * 300, long[3000:3300] + long[3000:3300], text(700)]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(None, passage + "z", "extra"), (3, passage, "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    got = byte_repeats.remove_byte_repeats(docs).collect()
    want = [(r[0], *found) for r, found in zip(rows, plain_removal([r[1] for r in rows]))]
    assert Counter((r[0], *r[1:4], bytes(r[4])) for r in got) == Counter(want)
    assert byte_repeats.remove_byte_repeats(docs.limit(0)).collect() == []
