"""Exact search for the largest inner products, by KD-trees over shards of the vectors.

Each shard's vectors are halved at the median of their widest dimension, again and again, and
every node keeps the tight box around its vectors. No vector in a box can have a larger inner
product with a query than the box's best corner. A query opens the node with the best bound
first and stops when no open node can still improve on the worst of its best vectors. Every
query is searched in one shard first; the score of its worst hit there goes along to all the
others, which then open only what can beat it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.stored import stored

SHARD_ROWS = 16384
QUERY_ROWS = 8192
LEAF_ROWS = 512
LEAST = np.iinfo(np.int64).min

FOUND = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.ChunkedArray, count: int) -> np.ndarray:
    return np.asarray(vectors.combine_chunks().flatten()).reshape(count, -1)


def median_order(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The order of rows that puts the halves of every node next to each other, down to the leaves."""
    parts = [np.argsort(ids, kind="stable")]
    while len(parts[0]) > LEAF_ROWS:
        halves = []
        for part in parts:
            widest = np.ptp(rows[part], axis=0).argmax()
            part = part[np.lexsort((ids[part], rows[part, widest]))]
            halves += [part[:(len(part) + 1) // 2], part[(len(part) + 1) // 2:]]
        parts = halves
    return np.concatenate(parts)


def _shard_tree(shard: pa.Table) -> pa.Table:
    """One row with all of a shard's vectors in tree order, in the shortest integers that hold them."""
    ids, rows = shard["vec_id"].to_numpy(), _matrix(shard["vector"], shard.num_rows)
    kind = np.result_type(*map(np.min_scalar_type, (rows.min(initial=-1), rows.max(initial=0))))
    order = median_order(ids, rows)
    return pa.table({"shard": shard["shard"][:1], "kind": [kind.str], "ids": [ids[order].tobytes()], "vectors": [rows[order].astype(kind).tobytes()]})


class _Tree:
    """A shard's vectors and, as a binary heap, each node's rows, box and smallest id."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.rows, self.spans = ids, rows, [(0, len(ids))]
        begin = 0
        while self.spans[begin][1] - self.spans[begin][0] > LEAF_ROWS:
            level = self.spans[begin:]
            begin = len(self.spans)
            for first, last in level:
                middle = first + (last - first + 1) // 2
                self.spans += [(first, middle), (middle, last)]
        self.leaves = begin
        self.low, self.high = (np.stack([choose(rows[a:b], axis=0) for a, b in self.spans]) for choose in (np.min, np.max))
        self.least_id = np.array([ids[a:b].min() for a, b in self.spans])


def best_products(own: np.ndarray, queries: np.ndarray, tree: _Tree, k: int, floor_score: np.ndarray, floor_id: np.ndarray) -> tuple[np.ndarray, ...]:
    """Number of the query, id and score of every query's ``k`` best vectors that come before its floor.

    A vector comes before another if its score is larger, or equal and its id smaller.
    """
    scores, ids = np.full((len(own), k), LEAST), np.full((len(own), k), np.iinfo(np.int64).max)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    bounds = np.full((len(own), len(tree.spans)), LEAST, queries.dtype)
    bounds[:, 0] = up @ tree.high[0] + down @ tree.low[0]
    active = np.arange(len(own))
    while len(active):
        node = bounds[active].argmax(axis=1)
        bound = bounds[active, node]
        open_ = (bound > LEAST) & (bound >= floor_score[active])
        active, node, bound = active[open_], node[open_], bound[open_]
        bounds[active, node] = LEAST
        useful = (bound > floor_score[active]) | (tree.least_id[node] < floor_id[active])
        for at in np.unique(node[useful]).tolist():
            asked = active[useful & (node == at)]
            if at < tree.leaves:
                for child in (2 * at + 1, 2 * at + 2):
                    bounds[asked, child] = up[asked] @ tree.high[child] + down[asked] @ tree.low[child]
                continue
            first, last = tree.spans[at]
            products, there = queries[asked] @ tree.rows[first:last].T, tree.ids[first:last]
            better = (products > floor_score[asked, None]) | ((products == floor_score[asked, None]) & (there < floor_id[asked, None]))
            row, column = np.nonzero(better & (there != own[asked, None]))
            hit = np.unique(row)
            owner = np.concatenate([row, np.repeat(hit, k)])
            score = np.concatenate([products[row, column].astype(np.int64), scores[asked[hit]].ravel()])
            vec_id = np.concatenate([there[column], ids[asked[hit]].ravel()])
            order = np.lexsort((vec_id, ~score, owner))
            owner, score, vec_id = owner[order], score[order], vec_id[order]
            best = np.flatnonzero(np.arange(len(owner)) - np.searchsorted(owner, owner) < k)
            hit = asked[hit]
            scores[hit], ids[hit] = score[best].reshape(-1, k), vec_id[best].reshape(-1, k)
            full = hit[scores[hit, -1] > LEAST]
            floor_score[full], floor_id[full] = scores[full, -1], ids[full, -1]
    query, rank = np.nonzero(scores > LEAST)
    return query, ids[query, rank], scores[query, rank]


def _searcher(k: int):
    """Searches one shard's tree for one block of queries."""
    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        if not asked.num_rows or not shard.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        ids = np.frombuffer(shard["ids"][0].as_py(), np.int64)
        rows = np.frombuffer(shard["vectors"][0].as_py(), shard["kind"][0].as_py()).reshape(len(ids), -1)
        own, queries = asked["query_id"].to_numpy(), _matrix(asked["vector"], asked.num_rows)
        largest = [max(int(x.max(initial=0)), -int(x.min(initial=0))) for x in (rows, queries)]
        # doubles hold such sums exactly and multiply much faster than long integers
        kind = np.float64 if largest[0] * largest[1] * max(1, rows.shape[1]) < 2**53 else np.int64
        tree, floors = _Tree(ids, rows.astype(kind)), (asked["floor_score"].to_numpy().copy(), asked["floor_id"].to_numpy().copy())
        parts = [slice(i, i + 1024) for i in range(0, len(own), 1024)]
        found = [(own[part][query], vec_id, score) for part in parts
                 for query, vec_id, score in [best_products(own[part], queries[part].astype(kind), tree, k, *(x[part] for x in floors))]]
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    return search


def _ranked(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order))


def largest_products(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` of ``vectors`` with the largest inner product for each of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have columns ``vec_id`` and ``vector``, an array of longs. The result is exact
    as long as scores fit a long: all ties go to the smaller id, a query never finds its own
    id, and one with fewer than ``k`` candidates gets all of them. Rows without id, null
    vectors, those with null components and those of another dimension than most take no part.
    Equal rows count once; an id with several vectors is found, and searches, with each.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").cast("long"), "vector").where("vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null)")

    index, asked = usable(vectors), usable(queries)
    sizes = index.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimension, rows = (sizes["n"], sizes["count"]) if sizes else (0, 0)
    shards, blocks = max(1, -(-rows // SHARD_ROWS)), max(1, -(-asked.count() // QUERY_ROWS))
    index = index.where(F.size("vector") == dimension).distinct()
    trees = stored(index.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int")).groupBy("shard")
                   .applyInArrow(_shard_tree, "shard int, kind string, ids binary, vectors binary"), "shard_trees")
    asked = (asked.where(F.size("vector") == dimension).distinct().withColumnRenamed("vec_id", "query_id")
             .withColumn("block", F.pmod(F.xxhash64("query_id", "vector"), F.lit(blocks)).cast("int")))

    def search(rows: DataFrame, first: bool) -> DataFrame:
        """Each block of queries in its first shard, or in all others."""
        own = F.col("block") % shards == F.col("shard")
        pairs = [side.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).where(own if first else ~own).groupBy("block", "shard")
                 for side, name, n in ((rows, "shard", shards), (trees, "block", blocks))]
        return pairs[0].cogroup(pairs[1]).applyInArrow(_searcher(k), FOUND)

    nearby = stored(search(asked.withColumns({"floor_score": F.lit(int(LEAST)), "floor_id": F.lit(0).cast("long")}), True), "first_hits")
    floors = _ranked(nearby).where(F.col("rank") == k).select("query_id", F.col("score").alias("floor_score"), F.col("vec_id").alias("floor_id"))
    rest = asked.join(floors, "query_id", "left").fillna({"floor_score": int(LEAST), "floor_id": 0})
    return _ranked(nearby.unionAll(search(rest, False))).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
