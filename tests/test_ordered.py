"""Bucketed ordered scans equal plain in-order loops, with buckets far smaller than keys."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marquee.operators.ordered import next_value, position, previous_value, running_max


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    out = []
    for key in range(4):
        n = rnd.choice([1, 5, 40])
        for i in range(n):
            # Key 0 is hot: it holds most rows.
            out.append((key, i, rnd.choice([None, rnd.randint(0, 100)])))
    out += [(0, 1000 + i, rnd.randint(0, 100)) for i in range(60)]
    return out


def brute(rows, fn):
    by_key: dict = {}
    for k, o, v in sorted(rows):
        by_key.setdefault(k, []).append((o, v))
    out = {}
    for k, items in by_key.items():
        for i, (o, v) in enumerate(items):
            out[(k, o)] = fn(items, i)
    return out


def run(spark, rows, helper, **kw):
    df = spark.createDataFrame(rows, "k int, o int, v int")
    res = helper(df, ["k"], ["o"], bucket=F.floor(F.col("o") / 3), out="r", **kw)
    return {(r["k"], r["o"]): r["r"] for r in res.collect()}


def test_previous_and_next(spark, rows):
    assert run(spark, rows, previous_value, value="v") == brute(
        rows, lambda items, i: items[i - 1][1] if i > 0 else None)
    assert run(spark, rows, next_value, value="v") == brute(
        rows, lambda items, i: items[i + 1][1] if i + 1 < len(items) else None)


def test_running_max(spark, rows):
    def upto(items, i, incl):
        vals = [v for _, v in items[: i + 1 if incl else i] if v is not None]
        return max(vals) if vals else None
    assert run(spark, rows, running_max, value="v") == brute(rows, lambda it, i: upto(it, i, True))
    assert run(spark, rows, running_max, value="v", inclusive=False) == brute(
        rows, lambda it, i: upto(it, i, False))


def test_position(spark, rows):
    df = spark.createDataFrame(rows, "k int, o int, v int")
    res = position(df, ["k"], ["o"], F.floor(F.col("o") / 3), "r")
    got = {(r["k"], r["o"]): r["r"] for r in res.collect()}
    assert got == brute(rows, lambda items, i: i + 1)
