"""A Merkle manifest of a dataset, with a proof for every row.

Each row's digest is a leaf. The rows of one source, in order, make a tree of their own in
which up to ``FAN`` neighbours share a parent, and the roots of all sources make the top tree.
Whoever knows the top root can check a single row from its proof: the digests beside its path.

Proofs are made for a block of neighbouring rows at a time. Most digests that the block's
proofs need follow from its own rows, so it first works out which nodes are missing, over all
its rows together, and fetches each of them once (an octopus proof). Inner nodes that several
rows share are then derived once, and every row's own proof is read off locally.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlens.llm.stored import stored

FAN = 16
FAN_BITS = 4
BLOCK_ROWS = 2048
TOP = -1

#: The digests left and right of the path at each level, from the leaf's up to the root's children.
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column | str) -> Column:
    """The SHA-256 of a row: each column as text after its length in bytes and a colon, or ``-`` if null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's root if the row is intact."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (source, key, leaf, row) with ``tree``, the number of the source, ``place`` and ``size`` in it, and ``block``.

    Rows are sorted over all partitions. A partition's rows are numbered where they lie, and
    the counts of earlier partitions, a small table, turn that into places.
    """
    order = ["source", "key", "leaf", "salt"]
    # the salt only spreads rows that are equal in all the rest
    spread = leaves.withColumn("salt", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    line = F.monotonically_increasing_id()
    lines = stored(spread.select("source", "key", "leaf", "row", F.shiftright(line, 33).alias("part"), line.bitwiseAND((1 << 33) - 1).alias("line")), "manifest_lines")
    counts = lines.groupBy("part", "source").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    whole, before = Window.partitionBy("source"), Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.select("part", "source", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.sum("n").over(whole).alias("size")),
                    "manifest_counts")
    begun = counts.where("earlier = 0")
    per_part = begun.groupBy("part").count()
    offsets = per_part.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("trees"))
    trees = begun.join(offsets, "part").select("source", (F.col("trees") + F.row_number().over(Window.partitionBy("part").orderBy("first")) - 1).alias("tree"))
    named = counts.join(trees.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).drop("own")
    named = named.select(F.col("part").alias("at"), F.col("source").alias("own"), "first", "earlier", "size", "tree")
    joined = lines.join(named, (F.col("part") == F.col("at")) & F.col("source").eqNullSafe(F.col("own")))
    return joined.select("row", "leaf", "tree", (F.col("line") - F.col("first") + F.col("earlier")).alias("place"), "size",
                         F.struct("part", F.floor(F.col("line") / BLOCK_ROWS).alias("number")).alias("block"))


def _levels(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (tree, place, size, digest): the same columns and ``level``."""
    level, nodes, n = leaves.select("tree", "place", "size", "digest"), None, 0
    longest = level.agg(F.max("size")).first()[0] or 0
    while True:
        level = level if n == 0 else stored(level, "manifest_level")
        numbered = level.withColumn("level", F.lit(n))
        nodes = numbered if nodes is None else nodes.unionAll(numbered)
        if longest <= FAN ** n:
            return nodes
        children = F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda c: c["digest"])
        level = (level.where(F.col("size") > FAN ** n).groupBy("tree", F.shiftright("place", FAN_BITS).alias("place"), "size")
                 .agg(F.sha2(F.array_join(children, ""), 256).alias("digest")))
        n += 1


def _width(size: int, level: int) -> int:
    """How many nodes a tree of ``size`` leaves has at a level."""
    return -(-size // FAN ** level)


def _walk(places: np.ndarray, size: int):
    """For each level below the root: the level, the places known there, and the siblings that are missing."""
    level = 0
    while _width(size, level) > 1:
        parents = np.unique(places >> FAN_BITS)
        family = (parents[:, None] * FAN + np.arange(FAN)).ravel()
        yield level, places, np.setdiff1d(family[family < _width(size, level)], places, assume_unique=True)
        places, level = parents, level + 1


def _segments(rows: pa.Table) -> list[tuple[int, int, np.ndarray]]:
    """The trees of a block's rows in order: number, size, and the rows' numbers."""
    trees, sizes = rows["tree"].to_numpy(), rows["size"].to_numpy()
    order = np.argsort(trees, kind="stable")
    return [(int(trees[own[0]]), int(sizes[own[0]]), own) for own in np.split(order, np.flatnonzero(np.diff(trees[order])) + 1) if len(own)]


def _missing_nodes(sources: int):
    """Finds the nodes that one block's proofs need and its rows don't give."""
    def missing(rows: pa.Table) -> pa.Table:
        places, segments = rows["place"].to_numpy(), _segments(rows)
        wanted = [(tree, level, place) for tree, size, own in segments for level, _, gone in _walk(np.unique(places[own]), size) for place in gone.tolist()]
        wanted += [(TOP, level, place) for level, _, gone in _walk(np.array([tree for tree, _, _ in segments]), sources) for place in gone.tolist()]
        columns = list(zip(*wanted, strict=True)) or [[], [], []]
        return pa.table({"block": pa.array([rows["block"][0].as_py()] * len(wanted), rows.schema.field("block").type),
                         "tree": pa.array(columns[0], pa.int64()), "level": pa.array(columns[1], pa.int32()), "place": pa.array(columns[2], pa.int64())})

    return missing


def _paths(known: dict[int, str], fetched: dict[int, dict[int, str]], size: int) -> tuple[str, list[dict[int, tuple[str, str]]]]:
    """The root over some known leaves and, for each level, the digests left and right of every known node."""
    beside = []
    for level, places, _ in _walk(np.array(sorted(known)), size):
        nodes, parents, here = known | fetched[level], {}, {}
        for parent in np.unique(places >> FAN_BITS).tolist():
            family = range(parent * FAN, min((parent + 1) * FAN, _width(size, level)))
            joined = "".join(nodes[place] for place in family)
            parents[parent] = hashlib.sha256(joined.encode()).hexdigest()
            for i, place in enumerate(family):
                if place in known:
                    here[place] = joined[:64 * i], joined[64 * (i + 1):]
        beside.append(here)
        known = parents
    return next(iter(known.values())), beside


def _prove(sources: int):
    """Derives the inner nodes of one block and reads off each row's proof."""
    def prove(rows: pa.Table, nodes: pa.Table) -> pa.Table:
        fetched: dict[int, dict[int, dict[int, str]]] = defaultdict(lambda: defaultdict(dict))
        for tree, level, place, digest in zip(*(nodes[c].to_pylist() for c in ("tree", "level", "place", "digest")), strict=True):
            fetched[tree][level][place] = digest
        leaves, places, segments = rows["leaf"].to_pylist(), rows["place"].to_pylist(), _segments(rows)
        own = {tree: _paths({places[i]: leaves[i] for i in mine}, fetched[tree], size) for tree, size, mine in segments}
        root, above = _paths({tree: subroot for tree, (subroot, _) in own.items()}, fetched[TOP], sources)
        subroots, before, after, lengths = [""] * len(leaves), [None] * len(leaves), [None] * len(leaves), np.zeros(len(leaves), np.int32)
        for tree, _, mine in segments:
            subroot, beside = own[tree]
            upper = [level[tree >> (FAN_BITS * n)] for n, level in enumerate(above)]
            for i in mine.tolist():
                path = [level[places[i] >> (FAN_BITS * n)] for n, level in enumerate(beside)] + upper
                subroots[i], before[i], after[i], lengths[i] = subroot, [x for x, _ in path], [x for _, x in path], len(path)
        steps = pa.StructArray.from_arrays([pa.array([x for path in side for x in path], pa.string()) for side in (before, after)], ["before", "after"])
        proofs = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), steps)
        return pa.table({"row": rows["row"], "leaf": rows["leaf"], "subroot": pa.array(subroots, pa.string()),
                         "root": pa.array([root] * len(leaves), pa.string()), "proof": proofs})

    return prove


def row_proofs(rows: DataFrame, source: Column | str, key: Column | str, leaf: Column | str, carried: Column) -> DataFrame:
    """Every row's proof in the manifest of all ``rows``: ``row``, ``leaf``, ``subroot``, ``root``, ``proof``.

    ``source`` names the tree a row belongs to and ``key`` its order there; rows equal in both
    are ordered by digest. Trees are ordered by source as well. Null sources and keys come
    first and count like any other value; all columns of ``rows`` may have any name. ``leaf``
    is the row's digest (``row_digest``) and ``carried``, a struct, is handed through as
    ``row``. ``subroot`` is the root of the row's source, ``root`` that of the whole table.
    Equal rows are leaves of their own. An empty table has no roots and gives no rows.
    """
    named = [(F.col(c) if isinstance(c, str) else c).alias(name) for c, name in ((source, "source"), (key, "key"), (leaf, "leaf"))]
    placed = stored(_placed(stored(rows.select(*named, carried.alias("row")), "manifest_leaves")), "manifest_places")
    nodes = _levels(placed.withColumnRenamed("leaf", "digest"))
    subroots = stored(nodes.where(f"size <= shiftleft(1L, {FAN_BITS} * level)")
                      .select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "digest"), "manifest_subroots")
    sources = subroots.count()
    nodes = nodes.unionByName(_levels(subroots.withColumn("size", F.lit(sources).cast("long"))))
    asked = placed.groupBy("block").applyInArrow(_missing_nodes(sources), "block struct<part: long, number: long>, tree long, level int, place long")
    fetched = asked.join(nodes.select("tree", "level", "place", "digest"), ["tree", "level", "place"])
    schema = StructType([placed.schema["row"], *StructType.fromDDL(f"leaf string, subroot string, root string, proof {PROOF}")])
    return placed.groupBy("block").cogroup(fetched.groupBy("block")).applyInArrow(_prove(sources), schema)
