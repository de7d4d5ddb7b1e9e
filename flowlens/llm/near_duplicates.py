"""Near-duplicate documents, found with an LSH forest over MinHash signatures.

Texts with the same set of word shingles are merged first. Every distinct set then enters
several sorted orders of its signature, each starting at another hash. Sets next to each
other in an order share the longest common prefix there, so how deep a comparison goes
adapts to how crowded that region is, and no group is ever listed pair by pair. Candidate
pairs are confirmed on the full shingle sets. A first pass over each set's likeliest
neighbours joins nearly all of every group. Where a prefix is so crowded that several
components still share it, the sets meet in blocks: there the whole signatures rule out most
partners, all others are compared in full at once, and only links that join components leave
the block. So no candidate stays unchecked, and the links stay in proportion to the sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.components import connected_components
from flowlens.llm.stored import stored
from flowlens.llm.text_arrays import Texts, run_hashes, slices, words

HASHES = 128
PREFIX = 4
DEPTH = 12
NEAR = 2
BLOCK = 1024
COLUMNS = 4096

_random = np.random.default_rng(4)
_FACTORS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words than ``size`` is one shingle."""
    hashes, first = words(texts)
    counts = np.diff(first)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    ends = np.cumsum(shingles)
    starts = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[:-1] - (ends - shingles), shingles)
    values = run_hashes(hashes, starts, np.minimum(starts + size, np.repeat(first[1:], shingles)))
    return [np.unique(values[end - n:end]) for n, end in zip(shingles, ends, strict=True)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit MinHash values per non-empty set."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = np.stack([np.minimum.reduceat(values * a + b, starts) for a, b in zip(_FACTORS, _SHIFTS, strict=True)], axis=1)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(">u2")


def _sketch_column(size: int):
    @F.arrow_udf("struct<n: long, set_id: binary, signature: binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        counts, ids, marks = [], [], []
        for part in slices(texts):
            sets = shingle_sets(part, size)
            filled = [s for s in sets if len(s)]
            rows = iter(signatures(filled)) if filled else iter(())
            for s in sets:
                counts.append(len(s))
                ids.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                marks.append(next(rows).tobytes() if len(s) else None)
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.array(marks, pa.binary())],
                                          ["n", "set_id", "signature"])

    return sketch.asNondeterministic()


def _set_column(size: int):
    @F.arrow_udf("binary")
    def whole_set(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for part in slices(texts) for s in shingle_sets(part, size)], pa.binary())

    return whole_set.asNondeterministic()


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    """A binary column of equally long values as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _close_pairs(rows: pa.RecordBatch, old: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of pairs at most ``reach`` places apart in one order that share its first ``PREFIX`` hashes.

    The later row of a pair is none of the first ``old``.
    """
    prefix = np.ascontiguousarray(_rows(rows["label"], np.uint8)[:, :2 * PREFIX]).view(np.uint64).ravel()
    tree = rows["tree"].to_numpy()
    later, earlier = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, min(reach, rows.num_rows - 1) + 1):
        at = np.arange(max(step, old), rows.num_rows)
        at = at[(prefix[at] == prefix[at - step]) & (tree[at] == tree[at - step])]
        later.append(at)
        earlier.append(at - step)
    return np.concatenate(earlier), np.concatenate(later)


def _neighbours(reach: int):
    """Finds ``_close_pairs`` along sorted rows that arrive batch by batch."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*carried, batch])
            found = _close_pairs(rows, rows.num_rows - batch.num_rows, reach)
            carried = [rows.slice(max(0, rows.num_rows - reach))]
            yield pa.RecordBatch.from_arrays([rows["set_id"].take(pa.array(x)) for x in found], ["a", "b"])

    return pairs


def candidate_pairs(sets: DataFrame, reach: int) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of ``set_id`` that stand near each other in any sorted order of their signatures.

    ``sets`` has ``set_id`` and ``signature``. Sets of similarity 0.75 share a prefix in about
    ten of the 32 orders, so an edge between two partitions of one order costs nothing that
    the others don't have.
    """
    ring = F.concat("signature", F.substring("signature", 1, 2 * DEPTH))
    trees = F.explode(F.sequence(F.lit(0), F.lit(HASHES // PREFIX - 1))).alias("tree")
    orders = (sets.select("set_id", ring.alias("ring"), trees)
              .select("tree", F.expr(f"substring(ring, tree * {2 * PREFIX} + 1, {2 * DEPTH})").alias("label"), "set_id"))
    return (orders.repartitionByRange("tree", "label", "set_id").sortWithinPartitions("tree", "label", "set_id")
            .mapInArrow(_neighbours(reach), "a binary, b binary")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _across(least: float):
    """Finds the sets that may be linked to another component, along rows sorted by ``cell``.

    That takes a share of ``least`` equal hashes with one of its sets. A pair counts only in the
    first order in which it shares a prefix, and for two blocks only in the cell where they meet.
    """
    def involved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.concat_batches([*carried, batch])
            cell, tree, block, mixed = (rows[name].to_numpy(zero_copy_only=False) for name in ("cell", "tree", "block", "mixed"))
            component, marks = _rows(rows["component"], np.uint64), _rows(rows["signature"], np.uint16)
            at, step, met = np.arange(rows.num_rows - batch.num_rows, rows.num_rows), 0, np.zeros(rows.num_rows, bool)
            while len(at):
                step += 1
                at = at[at >= step]
                at = at[cell[at] == cell[at - step]]
                found = at[((block[at] != block[at - step]) == mixed[at]) & (component[at] != component[at - step]).any(axis=1)]
                equal = marks[found] == marks[found - step]
                first = equal.reshape(-1, HASHES // PREFIX, PREFIX).all(axis=2).argmax(axis=1)
                found = found[(equal.mean(axis=1) >= least) & (first == tree[found])]
                met[found] = met[found - step] = True
            yield pa.RecordBatch.from_arrays([rows[name].filter(pa.array(met)) for name in ("cell", "set_id", "component")], ["cell", "set_id", "component"])
            carried = [rows.slice(int(np.searchsorted(cell, cell[-1])))]

    return involved


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every two sets of a block."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shingles, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # a shingle that only one set has is in no intersection
    several = counts > 1
    places = np.cumsum(several) - 1
    owner, column = owner[several[column]], places[column[several[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(several.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        both += holds @ holds.T
    return both


def _joining_links(percent: int):
    """Compares the sets of one cell in full and gives just enough links to join their components where they belong together."""
    def links(rows: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["whole"]]
        sizes, both = np.array([len(x) for x in sets]), common_shingles(sets).astype(np.int64)
        linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
        component = np.unique(np.array(rows["component"].to_pylist(), object), return_inverse=True)[1]
        open_, found = np.ones(len(sets), bool), []
        for start in range(len(sets)):
            reached = np.flatnonzero((component == component[start]) & open_).tolist()
            open_[reached] = False
            for at in reached:
                new = np.flatnonzero(linked[at] & open_)
                for other in new[np.unique(component[new], return_index=True)[1]].tolist():
                    found.append((at, other))
                    own = np.flatnonzero(component == component[other])
                    open_[own] = False
                    reached += own.tolist()
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": rows["set_id"].take(pa.array(a)), "b": rows["set_id"].take(pa.array(b))})

    return links


def crossing_links(sets: DataFrame, whole: DataFrame, least: float, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the components of all sets that share a prefix in any order.

    ``sets`` has ``set_id``, ``signature`` and ``component``, ``whole`` the full sets. Only
    prefixes that several components share are looked at. Their sets are dealt into blocks,
    and every two blocks meet in a cell of their own, so a crowded prefix is spread over many
    tasks.
    """
    trees = F.explode(F.sequence(F.lit(0), F.lit(HASHES // PREFIX - 1))).alias("tree")
    places = (sets.select("set_id", "component", "signature", trees)
              .select("set_id", "component", "tree", F.expr(f"xxhash64(tree, substring(signature, tree * {2 * PREFIX} + 1, {2 * PREFIX}))").alias("prefix")))
    shared = (places.groupBy("prefix").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
              .where("least < most").select("prefix", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    dealt = (places.drop("component").join(shared, "prefix").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("set_id", "tree", "block", (F.col("block") != F.col("other")).alias("mixed"),
                     F.xxhash64("prefix", F.least("block", "other"), F.greatest("block", "other")).alias("cell")))
    involved = (dealt.join(sets.select("set_id", "signature", "component"), "set_id").repartition("cell").sortWithinPartitions("cell")
                .mapInArrow(_across(least), "cell long, set_id binary, component binary").distinct())
    return stored(involved, "involved").join(whole, "set_id").groupBy("cell").applyInArrow(_joining_links(percent), "a binary, b binary")


def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal MinHash values, an estimate of the similarity."""
    return pa.array((_rows(a, np.uint16) == _rows(b, np.uint16)).mean(axis=1) if len(a) else [], pa.float64())


def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    """Size of the intersection of two sorted sets of shingle hashes."""
    pairs = zip(a, b, strict=True)
    return pa.array([len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64),
                                        assume_unique=True)) for x, y in pairs], pa.int64())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose whole sets reach the similarity."""
    left = sets.select(F.col("set_id").alias("a"), F.col("whole").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("whole").alias("right"))
    measured = (pairs.select("a", "b").join(left, "a").join(right, "b")
                .select("a", "b", ((F.length("left") + F.length("right")) / 8).cast("long").alias("total"),
                        F.arrow_udf(_shared, "long").asNondeterministic()("left", "right").alias("both")))
    return measured.where(f"100 * both >= {percent} * (total - both)").select("a", "b").distinct()


def _likeliest(pairs: DataFrame) -> DataFrame:
    """For every set its likeliest partner with a smaller id and the one with a larger id."""
    before = pairs.groupBy("b").agg(F.max_by("a", F.struct("likeness", "a")).alias("a"))
    after = pairs.groupBy("a").agg(F.max_by("b", F.struct("likeness", "b")).alias("b"))
    return after.unionByName(before).distinct()


def near_duplicates(documents: DataFrame, percent: int = 75, shingle_words: int = 5) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, and ``text_key``, a hash of its text.

    Two documents are linked when their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest id reachable over
    links, and the document with that id is ``kept``. Words are separated by blanks and
    compared without the case of A-Z. A text with fewer words is one shingle. Null and blank
    texts have no shingle, are linked with nothing and are kept. Ids that repeat give a row each.
    """
    texts = documents.select("doc_id", "text")
    sketches = stored(texts.select("doc_id", F.xxhash64("text").alias("text_key"), _sketch_column(shingle_words)("text").alias("s"))
                      .select("doc_id", "text_key", "s.*"), "sketches")
    one = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    sets = stored(sketches.where("n > 0").groupBy("set_id")
                  .agg(F.min(one).alias("one"), F.min("signature").alias("signature"))
                  .select("set_id", "one.doc_id", "one.text_key", "signature"), "sets")
    marks = sets.select("set_id", "signature")
    pairs = stored(
        candidate_pairs(marks, NEAR).join(marks.toDF("a", "left"), "a").join(marks.toDF("b", "right"), "b")
        .select("a", "b", F.arrow_udf(_agreement, "double").asNondeterministic()("left", "right").alias("likeness")), "pairs")

    members = pairs.select(F.col("a").alias("set_id")).unionAll(pairs.select("b")).distinct()
    wanted = sets.join(members, "set_id").select("set_id", F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    whole = stored(texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("key")))
                   .select("set_id", _set_column(shingle_words)("text").alias("whole")), "whole_sets")

    least = percent / 100 - 0.15
    links = stored(_confirmed(_likeliest(pairs.where(F.col("likeness") >= least)), whole, percent), "confirmed")
    groups = connected_components(links)
    crowd = stored(marks.join(members, "set_id").join(groups, F.col("set_id") == F.col("node"), "left")
                   .select("set_id", "signature", F.coalesce("component", "set_id").alias("component")), "crowd")
    crossing = stored(crossing_links(crowd, whole, least, percent), "crossing")
    components = connected_components(links.unionAll(crossing))

    placed = sets.select("set_id", "doc_id").join(components, F.col("set_id") == F.col("node"), "left")
    grouped = placed.select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select("set_id", "component_id")
    return (sketches.join(labels, "set_id", "left")
            .select("doc_id", F.col("text_key").alias("key"), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), F.col("key").alias("text_key")).drop("key"))
