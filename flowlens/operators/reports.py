"""Report tables: upserts of KPI columns, surrogate dimension ids and the date dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.time import sunday_week_number


def upsert_columns(target: DataFrame, updates: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   run_date: Column | str, created: str = "created") -> DataFrame:
    """Merge ``updates`` into ``target`` on ``keys``, changing only ``columns``.

    Keys only in the target are unchanged; keys in both keep the target's other columns and
    ``created`` and take the update's ``columns``; keys only in the update get NULL in the
    other columns and ``created = run_date``. Merging the same updates twice gives the same
    table. One full outer join with presence flags; the result is a new snapshot.
    """
    run = F.lit(run_date).cast("date") if isinstance(run_date, str) else run_date
    t = target.withColumn("_in_t", F.lit(True))
    u = updates.select(*keys, *columns).withColumn("_in_u", F.lit(True))
    joined = t.alias("t").join(u.alias("u"), list(keys), "full")
    out = [F.col(k) for k in keys]
    for c in target.columns:
        if c in keys:
            continue
        if c in columns:
            out.append(F.when(F.col("_in_u"), F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c == created:
            out.append(F.when(F.col("_in_t"), F.col(f"t.{c}")).otherwise(run).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def combine_measures(frames: Sequence[DataFrame], keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Outer-combine KPI frames that share ``keys``: one row per key present in any frame,
    each measure from the frame that has it, 0 when absent.

    A union and one aggregation replace a chain of full outer joins (one shuffle in total).
    """
    aligned = []
    for f in frames:
        aligned.append(f.select(*keys, *[(F.col(m) if m in f.columns else F.lit(None).cast("long")).alias(m) for m in measures]))
    union = aligned[0]
    for f in aligned[1:]:
        union = union.unionByName(f)
    return union.groupBy(*keys).agg(*[F.coalesce(F.max(m), F.lit(0)).cast("long").alias(m) for m in measures])


def assign_ids(values: DataFrame, existing: DataFrame, group: str = "dimension", value: str = "natural_key",
               id_col: str = "id") -> DataFrame:
    """Stable surrogate ids: existing (group, value) ids are kept; new values are numbered
    after the group's largest id, in value order. Returns the whole dimension table."""
    distinct = values.select(group, value).where(F.col(value).isNotNull()).distinct()
    new = distinct.join(existing.select(group, value), [group, value], "left_anti")
    top = existing.groupBy(group).agg(F.max(id_col).alias("_top"))
    w = Window.partitionBy(group).orderBy(value)
    numbered = new.join(F.broadcast(top), group, "left").select(
        group, value, (F.coalesce(F.col("_top"), F.lit(0)) + F.row_number().over(w)).cast("long").alias(id_col))
    return existing.select(group, value, F.col(id_col).cast("long")).unionByName(numbered)


DATE_GRAINS = ("year", "season", "month", "week", "day")


def date_dimension(dates: DataFrame, day: str = "event_date") -> DataFrame:
    """Calendar rows at year, quarter (season), month, week (Sunday start) and day grain for
    the given days; finer fields are 0 and ``calendar`` is the period's first day."""
    d = dates.select(F.col(day).alias("d")).where(F.col("d").isNotNull()).distinct()
    sunday = F.date_sub(F.col("d"), F.dayofweek("d") - 1)
    q_first = F.make_date(F.year("d"), (F.quarter("d") - 1) * 3 + 1, F.lit(1))
    zero = F.lit(0)
    rows = F.array(
        F.struct(F.lit("day").alias("type"), F.year("d").alias("year"), F.quarter("d").alias("season"), F.month("d").alias("month"),
                 sunday_week_number(F.col("d")).alias("week"), F.dayofmonth("d").alias("day"), F.col("d").alias("calendar")),
        F.struct(F.lit("week").alias("type"), F.year(sunday).alias("year"), F.quarter(sunday).alias("season"),
                 F.month(sunday).alias("month"), sunday_week_number(sunday).alias("week"), zero.alias("day"), sunday.alias("calendar")),
        F.struct(F.lit("month").alias("type"), F.year("d").alias("year"), F.quarter("d").alias("season"), F.month("d").alias("month"),
                 zero.alias("week"), zero.alias("day"), F.trunc("d", "month").alias("calendar")),
        F.struct(F.lit("season").alias("type"), F.year("d").alias("year"), F.quarter("d").alias("season"), zero.alias("month"),
                 zero.alias("week"), zero.alias("day"), q_first.alias("calendar")),
        F.struct(F.lit("year").alias("type"), F.year("d").alias("year"), zero.alias("season"), zero.alias("month"),
                 zero.alias("week"), zero.alias("day"), F.trunc("d", "year").alias("calendar")),
    )
    out = d.select(F.inline(rows)).distinct()
    return out.select("type", *[F.col(c).cast("int") for c in ("year", "season", "month", "week", "day")], "calendar")
