"""Exact search against all inner products."""

import numpy as np
import pytest

from flowlens.llm import tree_search

SCHEMA = "vec_id long, vector array<long>"


def best(rows, query, k):
    scores = sorted({(-int(np.dot(np.array(v, object), np.array(query[1], object))), i) for i, v in rows if i != query[0]})[:k]
    return [(query[0], rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]


@pytest.mark.parametrize("size", [3, 400_000_000])
def test_results_equal_all_products(spark, monkeypatch, size):
    monkeypatch.setattr(tree_search, "SHARD_ROWS", 700)
    monkeypatch.setattr(tree_search, "QUERY_ROWS", 50)
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(3000, 8)) * size).astype(int)
    vectors[1000:2000] = vectors[1000]
    vectors[5:9] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [None] * 8), (9040, [1]), (9060, []), (None, rows[0][1]), rows[40], rows[40]]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = sorted(tuple(r) for r in tree_search.largest_products(table.where("vec_id % 20 = 0"), table, 20).collect())
    assert found == [x for row in rows[::20] for x in best(rows, row, 20)]


def test_few_vectors_and_empty_tables(spark):
    rows = [(i, [i - 3, 2]) for i in range(6)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r) for r in tree_search.largest_products(table, table, 20).collect()) == [x for row in rows for x in best(rows, row, 20)]
    assert tree_search.largest_products(table, table.limit(0)).count() == 0
    assert tree_search.largest_products(table.limit(0), table).count() == 0


def test_boxes_spare_most_of_a_clustered_shard():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(32, 4)) * 1000
    rows = np.repeat(centres, 512, axis=0).astype(int) + rng.integers(-9, 9, (32 * 512, 4))
    ids = np.arange(len(rows))
    order = tree_search.median_order(ids, rows)
    tree = tree_search._Tree(ids[order], rows[order].astype(float))
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            read.append(key)
            return np.asarray(self)[key]

    tree.rows = tree.rows.view(Counted)
    tree_search.best_products(np.array([-1]), rows[:1].astype(float), tree, 20, np.full(1, tree_search.LEAST), np.zeros(1, np.int64))
    assert len(read) <= 4 < len(tree.spans) - tree.leaves
