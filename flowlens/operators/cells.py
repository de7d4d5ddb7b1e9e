"""A wide-column event store kept as a DataFrame of cells.

A cell is (row_key, family, qualifier); mutations carry ``ts`` (version time), ``seq``
(arrival order, breaks ties) and ``op``: ``put``, ``delete_cell`` or ``delete_row``.
All reads are bulk DataFrame operations: the newest mutation per cell is an aggregate,
row deletions are an aggregate per row key joined back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


CELL = ("row_key", "family", "qualifier")


def _order(ts: str = "ts", seq: str = "seq"):
    return F.struct(F.col(ts).alias("ts"), F.col(seq).alias("seq"))


def _row_deletes(mutations: DataFrame) -> DataFrame:
    return mutations.where(F.col("op") == "delete_row").groupBy("row_key").agg(F.max(_order()).alias("_row_del"))


def current_cells(mutations: DataFrame) -> DataFrame:
    """Cells whose last put/delete_cell is a put not followed by a delete_row of the row,
    with that put's value and ts."""
    last = mutations.where(F.col("op").isin("put", "delete_cell")).groupBy(*CELL).agg(
        F.max_by(F.struct("op", "value", "ts", "seq"), _order()).alias("_last"))
    puts = last.where(F.col("_last.op") == "put")
    joined = puts.join(_row_deletes(mutations), "row_key", "left")
    live = F.col("_row_del").isNull() | (F.col("_row_del") < F.struct(F.col("_last.ts").alias("ts"), F.col("_last.seq").alias("seq")))
    return joined.where(live).select(*CELL, F.col("_last.value").alias("value"), F.col("_last.ts").alias("ts"))


def live_versions(mutations: DataFrame, family: str | None = None) -> DataFrame:
    """Puts not followed, in (ts, seq) order, by a delete of their cell or their row."""
    m = mutations if family is None else mutations.where(F.col("family") == family)
    cell_del = m.where(F.col("op") == "delete_cell").groupBy(*CELL).agg(F.max(_order()).alias("_cell_del"))
    puts = m.where(F.col("op") == "put").withColumn("_at", _order())
    joined = puts.join(cell_del, list(CELL), "left").join(_row_deletes(mutations), "row_key", "left")
    live = (F.col("_cell_del").isNull() | (F.col("_cell_del") < F.col("_at"))) & (
        F.col("_row_del").isNull() | (F.col("_row_del") < F.col("_at")))
    return joined.where(live).select(*CELL, "ts", "seq", "value")


def get_cells(mutations: DataFrame, family: str, t_from: int, t_to: int, versions: int = 1) -> DataFrame:
    """Up to ``versions`` newest live versions per cell with ts in [t_from, t_to)."""
    v = live_versions(mutations, family).where((F.col("ts") >= t_from) & (F.col("ts") < t_to))
    w = Window.partitionBy(*CELL).orderBy(F.col("ts").desc(), F.col("seq").desc())
    # Copies of one mutation share (ts, seq), so they tie and collapse to one version.
    ranked = v.withColumn("version", F.dense_rank().over(w)).where(F.col("version") <= versions)
    return ranked.dropDuplicates([*CELL, "version"]).select(*CELL, F.col("version").cast("int"), "ts", "value")


def scan_cells(cells: DataFrame, start: str, stop: str, limit: int, family: str) -> DataFrame:
    """Cells of ``family`` in the first ``limit`` row keys of [start, stop) (the limit counts rows)."""
    in_range = cells.where((F.col("family") == family) & (F.col("row_key") >= start) & (F.col("row_key") < stop))
    rows = in_range.select("row_key").distinct().orderBy("row_key").limit(limit)
    return in_range.join(F.broadcast(rows), "row_key", "left_semi").select("row_key", "qualifier", "value", "ts")


def filter_cells(cells: DataFrame, family: str, qualifier: str, value: str, prefixes: Sequence[str]) -> DataFrame:
    """Cells of ``family`` whose qualifier starts with a prefix, in rows whose
    ``family:qualifier`` cell equals ``value``; rows lacking that cell are dropped."""
    matching = (F.col("qualifier") == qualifier) & (F.col("value") == value)
    own = cells.where(F.col("family") == family).withColumn("_kept", F.bool_or(matching).over(Window.partitionBy("row_key")))
    wanted = F.lit(False)
    for p in prefixes:
        wanted = wanted | F.col("qualifier").startswith(p)
    return own.where(F.col("_kept") & wanted).select("row_key", "qualifier", "value")


def cells_to_rows(cells: DataFrame, family: str, mapping: Mapping[str, str]) -> DataFrame:
    """One row per row key with a cell in ``family``; one column per mapped qualifier, cast to
    the mapped type (NULL when absent or not castable)."""
    fam = cells.where(F.col("family") == family)
    aggs = [F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in mapping]
    wide = fam.groupBy("row_key").agg(*aggs)
    return wide.select("row_key", *[
        (F.col(q) if t == "string" else F.col(q).try_cast(t)).alias(q) for q, t in mapping.items()])
