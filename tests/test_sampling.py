"""Uniform, reproducible samples."""

from __future__ import annotations

from collections import Counter

from marquee.operators.sampling import sample_rows


def test_sample_is_reproducible_and_sized(spark):
    df = spark.range(1000).withColumnRenamed("id", "user_id")
    a = [r[0] for r in sample_rows(df, ["user_id"], 10, seed=3).collect()]
    b = [r[0] for r in sample_rows(df, ["user_id"], 10, seed=3).collect()]
    c = [r[0] for r in sample_rows(df, ["user_id"], 10, seed=4).collect()]
    assert a == b and len(set(a)) == 10 and a != c
    assert sample_rows(df.limit(5), ["user_id"], 10, seed=1).count() == 5


def test_sample_is_uniform_despite_id_gaps(spark):
    # Ids with large gaps: a pick by id range would favour ids after gaps.
    ids = [1, 2, 3, 1000, 1001, 50000, 50001, 50002, 900000, 900001]
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    counts = Counter()
    seeds = 120
    for seed in range(seeds):
        for r in sample_rows(df, ["user_id"], 3, seed=seed).collect():
            counts[r[0]] += 1
    expected = seeds * 3 / len(ids)
    chi2 = sum((counts[i] - expected) ** 2 / expected for i in ids)
    assert chi2 < 27.9  # 99.9th percentile of chi-square with 9 degrees of freedom
