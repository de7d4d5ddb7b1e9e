"""Jobs over the wide-column event store's mutation log (``cell_puts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import cells as ops
from flowlens.session import scratch_path
from flowlens.sources import files
from flowlens.sources.tables import read_table

EVENT_COLUMNS = {"u_ud": "string", "u_sd": "string", "en": "string", "pl": "string", "p_url": "string", "s_time": "bigint"}


def _mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_puts")


def apply_cell_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells of the event store after applying every put and delete in (ts, seq) order."""
    return ops.current_cells(_mutations(spark, data_dir))


def get_cells(spark: SparkSession, data_dir: str, family: str = "info", t_from: int = 1773014400000,
              t_to: int = 1773100800000, versions: int = 3) -> DataFrame:
    """Up to n newest live versions per cell of a family within a time range."""
    return ops.get_cells(_mutations(spark, data_dir), family, t_from, t_to, versions)


def scan_cells(spark: SparkSession, data_dir: str, start: str = "1772928000000", stop: str = "1773014400000",
               limit: int = 1000, family: str = "info") -> DataFrame:
    """Current cells of a family in the first n row keys of a key range."""
    in_range = apply_cell_mutations(spark, data_dir).where(F.col("row_key").between(start, stop) & (F.col("family") == family))
    return ops.scan_cells(files.materialize(in_range, scratch_path(spark, "cells")), start, stop, limit, family)


def filter_cells(spark: SparkSession, data_dir: str, value: str = "e_l",
                 prefixes=("u_", "pl", "s_time", "browser")) -> DataFrame:
    """Cells with selected qualifier prefixes in rows whose event column equals a value."""
    return ops.filter_cells(apply_cell_mutations(spark, data_dir), "info", "en", value, prefixes)


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells pivoted into a typed table with one column per mapped qualifier."""
    return ops.cells_to_rows(apply_cell_mutations(spark, data_dir), "info", EVENT_COLUMNS)


# ---- Reference SQL (DuckDB) over the same tables, used by the tests ------------------------
APPLY_CELL_MUTATIONS_SQL = """WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS rn
  FROM cell_puts WHERE op IN ('put', 'delete_cell'))
SELECT row_key, family, qualifier, value, ts FROM ranked r WHERE rn = 1 AND op = 'put'
  AND NOT EXISTS (SELECT 1 FROM cell_puts d WHERE d.op = 'delete_row' AND d.row_key = r.row_key
                  AND (d.ts > r.ts OR (d.ts = r.ts AND d.seq > r.seq)))"""

GET_CELLS_SQL = """WITH live AS (SELECT DISTINCT p.row_key, p.family, p.qualifier, p.ts, p.seq, p.value FROM cell_puts p
  WHERE p.op = 'put' AND p.family = 'info'
  AND NOT EXISTS (SELECT 1 FROM cell_puts d WHERE d.op = 'delete_cell' AND d.row_key = p.row_key AND d.family = p.family
                  AND d.qualifier = p.qualifier AND (d.ts > p.ts OR (d.ts = p.ts AND d.seq > p.seq)))
  AND NOT EXISTS (SELECT 1 FROM cell_puts d WHERE d.op = 'delete_row' AND d.row_key = p.row_key
                  AND (d.ts > p.ts OR (d.ts = p.ts AND d.seq > p.seq)))
  AND p.ts >= 1773014400000 AND p.ts < 1773100800000)
SELECT row_key, family, qualifier, CAST(row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS INT) AS version,
  ts, value FROM live QUALIFY version <= 3"""

SCAN_CELLS_SQL = f"""WITH c AS ({APPLY_CELL_MUTATIONS_SQL}),
r AS (SELECT DISTINCT row_key FROM c WHERE family = 'info' AND row_key >= '1772928000000' AND row_key < '1773014400000' ORDER BY row_key LIMIT 1000)
SELECT row_key, qualifier, value, ts FROM c WHERE family = 'info' AND row_key IN (SELECT row_key FROM r)"""

FILTER_CELLS_SQL = f"""WITH c AS ({APPLY_CELL_MUTATIONS_SQL})
SELECT row_key, qualifier, value FROM c WHERE family = 'info'
  AND (starts_with(qualifier, 'u_') OR starts_with(qualifier, 'pl') OR starts_with(qualifier, 's_time') OR starts_with(qualifier, 'browser'))
  AND row_key IN (SELECT row_key FROM c WHERE family = 'info' AND qualifier = 'en' AND value = 'e_l')"""

CELLS_TO_ROWS_SQL = rf"""WITH c AS ({APPLY_CELL_MUTATIONS_SQL})
SELECT row_key, max(value) FILTER (WHERE qualifier = 'u_ud') AS u_ud, max(value) FILTER (WHERE qualifier = 'u_sd') AS u_sd,
  max(value) FILTER (WHERE qualifier = 'en') AS en, max(value) FILTER (WHERE qualifier = 'pl') AS pl,
  max(value) FILTER (WHERE qualifier = 'p_url') AS p_url, CASE WHEN regexp_full_match(trim(max(value) FILTER (WHERE qualifier = 's_time')), '[+-]?\d+')
    THEN TRY_CAST(max(value) FILTER (WHERE qualifier = 's_time') AS BIGINT) END AS s_time
FROM c WHERE family = 'info' GROUP BY row_key"""
