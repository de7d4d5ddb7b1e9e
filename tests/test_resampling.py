"""Sampling with replacement: exact size, fair draws, and the same result for any layout."""

import math

import numpy as np

from flowlens.operators import resampling
from flowlens.operators.resampling import sample_with_replacement, shuffled_numbers


def test_draws_are_complete_fair_and_repeatable(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_ROWS", 64)
    monkeypatch.setattr(resampling, "FAN_BITS", 3)
    n = 6000
    df = spark.range(n).selectExpr("id", "cast(id % 7 as string) as draws", "if(id % 5 = 0, null, id) as block")
    rows = sample_with_replacement(df, seed=4).collect()
    assert sorted(r["draw"] for r in rows) == list(range(1, n + 1))
    assert all(r["draws"] == str(r["id"] % 7) and r["block"] == (r["id"] if r["id"] % 5 else None) for r in rows)
    ids = np.array([r["id"] for r in sorted(rows)])
    for part in (ids, ids[:3000], ids[3000:], ids[::2]):  # every stretch of draws covers the table evenly
        share = 1 - math.exp(-len(part) / n)
        assert abs(len(set(part)) - share * n) < 2 * math.sqrt(n) + 1
        assert abs(part.mean() - n / 2) < 4 * n / math.sqrt(12 * len(part))
    assert abs(np.corrcoef(ids, np.arange(n))[0, 1]) < 4 / math.sqrt(n)
    assert sorted(rows) == sorted(sample_with_replacement(df.repartition(5), seed=4).collect())
    assert sorted(rows) != sorted(sample_with_replacement(df, seed=5).collect())


def test_other_sizes_and_small_tables(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k int, v string")
    assert sample_with_replacement(df, 500, 1).count() == 500
    assert {r["k"] for r in sample_with_replacement(df, 500, 1).collect()} == {1, 2}
    assert sample_with_replacement(df, 0, 1).count() == 0
    assert sample_with_replacement(df.limit(0), 9, 1).count() == 0 == sample_with_replacement(df.limit(0)).count()


def test_a_random_order_holds_every_number_once():
    for count in (1, 2, 3, 1000, 4097):
        assert sorted(shuffled_numbers(np.arange(count), count, 3)) == list(range(count))
