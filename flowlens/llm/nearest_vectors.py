"""Approximate nearest neighbours by cross-polytope hashing.

Each of several tables turns all vectors by its own pseudo-random rotation (random signs and
a fast Hadamard transform, three times over) and files a vector under the signed axis it then
lies closest to. A query looks at several of its closest axes in every table, and all vectors
found there are ranked by their exact inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from flowlens.llm.stored import stored

TABLES = 16
PROBES = 8
BLOCK_ROWS = 4096
ROUNDS = 3


def closest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each vector under one table's rotation, nearest first."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (ROUNDS, width))
    for own in signs:
        turned *= own
        half = 1
        while half < width:
            pairs = turned.reshape(len(vectors), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(vectors), width)
            half *= 2
    both = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :count] if count > 1 else both.argmax(axis=1)[:, None]


def _matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    values = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _buckets(dimension: int, tables: int, probes: int) -> Column:
    """The buckets a vector belongs to, or is looked up in, over all tables."""
    def buckets(vectors: pa.Array) -> pa.Array:
        matrix = _matrix(vectors, dimension)
        found = [(closest_axes(matrix, table, probes) + (table << 20)) for table in range(tables)]
        joined = np.concatenate(found, axis=1)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * joined.shape[1]),
                                        pa.array(joined.ravel().astype(np.int64)))

    return F.explode(F.arrow_udf(buckets, "array<long>").asNondeterministic()("vector")).alias("bucket")


def _search(queries: DataFrame, index: DataFrame, dimension: int, tables: int, probes: int, k: int) -> DataFrame:
    """The best ``k`` vectors of each query within each bucket it looks at.

    Buckets are cut into blocks of about ``BLOCK_ROWS`` rows on both sides and every pair of
    blocks is one task's work, so no bucket is too large, however common a direction is.
    """
    def rank(asked: pa.Table, filed: pa.Table) -> pa.Table:
        filed = filed.sort_by("vec_id")
        ids, own = filed["vec_id"].to_numpy(), asked["query_id"].to_numpy()
        # einsum adds up every product in the same order, so equal vectors tie exactly
        scores = np.einsum("qd,vd->qv", _matrix(asked["vector"], dimension), _matrix(filed["vector"], dimension))
        scores[own[:, None] == ids[None, :]] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        found = pa.table({"query_id": np.repeat(own, best.shape[1]), "vec_id": ids[best.ravel()],
                          "score": np.take_along_axis(scores, best, axis=1).ravel()})
        return found.filter(pa.array(np.isfinite(found["score"].to_numpy())))

    asked = queries.select("query_id", "vector", _buckets(dimension, tables, probes))
    filed = index.select("vec_id", "vector", _buckets(dimension, tables, 1))
    blocks = [rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))
              for rows, name in ((asked, "ask_blocks"), (filed, "file_blocks"))]
    sizes = stored(blocks[0].join(blocks[1], "bucket"), "bucket_sizes")
    keys = ["bucket", "ask_block", "file_block"]

    def placed(rows: DataFrame, name: str, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks").cast("int") - 1)).alias(f"{other}_block")
        block = F.pmod(F.xxhash64(name), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block")
        return rows.join(sizes, "bucket").select(name, "vector", "bucket", block, every)

    left, right = placed(asked, "query_id", "ask", "file"), placed(filed, "vec_id", "file", "ask")
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(
        lambda a, b: rank(a, b) if a.num_rows and b.num_rows else _NOTHING, "query_id long, vec_id long, score double")


_NOTHING = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have columns ``vec_id`` and ``embedding``. Nearest means the largest inner
    product, in double precision; ties go to the smaller id, and a query never finds its own
    id. The hashing goes by direction, so it suits vectors of about equal length. A query
    for which the probed buckets hold fewer than ``k`` vectors is compared with all of them.
    Rows without id, vectors that are null, zero, of another dimension than most, or hold
    null or non-finite components take no part.
    """
    def usable(rows: DataFrame) -> DataFrame:
        values = F.transform("embedding", lambda x: x.cast("double"))
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        return rows.select(F.col("vec_id").cast("long"), values.alias("vector")).where(F.col("vec_id").isNotNull() & sound)

    index = usable(vectors)
    common = index.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimension = common["n"] if common else 1
    index = index.where(F.size("vector") == dimension)
    asked = usable(queries).where(F.size("vector") == dimension).withColumnRenamed("vec_id", "query_id")
    found = stored(_search(asked, index, dimension, tables, probes, k), "found")
    enough = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= k)
    width = 1 << max(1, (dimension - 1).bit_length())
    rest = _search(asked.join(enough, "query_id", "left_anti"), index, dimension, 1, 2 * width, k)
    best = found.unionAll(rest).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
