"""Drawing rows with replacement, at any size of table and sample.

Rows fall into blocks by a hash of their key. The draws are dealt down a tree over the blocks:
each node passes its draws on to its children in proportion to their rows (a multinomial
draw), until each block knows how many of them are its own. A block then draws its rows by
itself, so nothing is broadcast and no table is sorted as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BLOCK_ROWS = 1 << 16
FAN_BITS = 10
SHARES = "block long, rows long, first long, draws long"


def _random(seed: int, *place: int) -> np.random.Generator:
    """The random numbers of one node or block; they depend on nothing else."""
    return np.random.Generator(np.random.Philox(np.random.SeedSequence([seed & (1 << 64) - 1, *place])))


def shuffled_numbers(numbers: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Where a random order of ``0 .. count - 1`` puts some of them, without writing out the whole order.

    Each number is cut into two halves that are mixed into each other in turns, which can be
    undone and so never gives a number twice; one beyond ``count`` is mixed again.
    """
    half = np.uint64(max(1, -(-int(count - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = _random(seed, 0).integers(0, 1 << 63, 6, dtype=np.uint64)
    places, open_ = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(open_):
        left, right = places[open_] >> half, places[open_] & mask
        for key in keys:
            mixed = (right ^ key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        places[open_] = (left << half) | right
        open_ = open_[places[open_] >= count]
    return places.astype(np.int64)


def _dealt(seed: int, depth: int):
    """Deals one node's draws to its children, which follow each other in the node's range of draws."""
    def deal(children: pa.Table) -> pa.Table:
        children = children.sort_by("block")
        rows, parent = children["rows"].to_numpy(), children["parent"][0].as_py()
        draws = _random(seed, 1, depth, parent).multinomial(children["draws"][0].as_py(), rows / rows.sum())
        first = children["first"][0].as_py() + np.cumsum(draws) - draws
        return pa.table({"block": children["block"], "rows": children["rows"], "first": first, "draws": draws})

    return deal


def block_shares(blocks: DataFrame, n: int, bits: int, seed: int) -> DataFrame:
    """How many of ``n`` draws each block gets and the number of its first one, for ``blocks`` (block, rows) of ``bits`` bits."""
    shares = blocks.sparkSession.createDataFrame([(0, 0, 0, n)], SHARES)
    for depth, known in enumerate(range(0, bits, FAN_BITS)):
        wide = min(bits, known + FAN_BITS)
        children = blocks.groupBy(F.shiftright("block", bits - wide).alias("block")).agg(F.sum("rows").alias("rows"))
        parents = shares.where("draws > 0").select(F.col("block").alias("parent"), "first", "draws")
        children = children.withColumn("parent", F.shiftright("block", wide - known)).join(parents, "parent")
        shares = children.groupBy("parent").applyInArrow(_dealt(seed, depth), SHARES)
    return shares.where("draws > 0").select("block", "first", "draws")


def sample_with_replacement(df: DataFrame, n: int | None = None, seed: int = 0) -> DataFrame:
    """``n`` rows (by default as many as ``df`` has), each drawn from all of ``df``, numbered 1 to ``n`` in column ``draw``.

    Every draw is equally likely to give any row, whatever the others gave. The same rows and
    seed give the same draws, however the rows are stored. Rows that are equal in all columns
    are drawn from in one task. An empty ``df`` gives no draws.
    """
    total = df.count()
    n = total if n is None else n
    bits = max(0, (total // BLOCK_ROWS).bit_length())
    mark = F.xxhash64(F.lit(seed), *df.columns)
    placed = df.select(F.struct(*df.columns).alias("row"), mark.alias("mark"),
                       (F.shiftrightunsigned(mark, 64 - bits) if bits else F.lit(0).cast("long")).alias("block"))
    shares = block_shares(placed.groupBy("block").agg(F.count("*").alias("rows")), n if total else 0, bits, seed)

    def draw(rows: pa.Table) -> pa.Table:
        first, draws, own = (rows[c][0].as_py() for c in ("first", "draws", "block"))
        order = np.argsort(rows["mark"].to_numpy(), kind="stable")
        picked = pa.Table.from_struct_array(rows["row"]).take(pa.array(order[_random(seed, 2, own).integers(0, len(order), draws)]))
        return picked.add_column(0, "draw", pa.array(shuffled_numbers(np.arange(first, first + draws), n, seed) + 1))

    return placed.join(shares, "block").groupBy("block").applyInArrow(draw, StructType([StructField("draw", LongType()), *df.schema.fields]))
