"""Exact visitor counts over any range of days, from one bitmap of numbered visitors per day.

A visitor gets a number once. Each day then stores, for every platform, which numbers it saw,
as bitmaps of 32,768 numbers each. Joining the bitmaps of several days gives everybody seen on
any of them, so a month is counted exactly without reading its events again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.kpis import DAY, grouped_totals, with_dimensions

#: Numbers begin at a new bitmap for every load and task, so that none needs another's count.
BITMAP_BITS = 15

NUMBERS_SCHEMA = "u_ud string, number bigint"
DAYS_SCHEMA = "platform string, bucket bigint, visitors binary, event_date date"


def new_numbers(events: DataFrame, known: DataFrame) -> DataFrame:
    """Numbers (u_ud, number) for the visitors of ``events`` that ``known`` doesn't have.

    They are final only once written: computing them again may number visitors differently.
    """
    new = events.where("u_ud is not null").select("u_ud").distinct().join(known.select("u_ud"), "u_ud", "left_anti")
    top = known.agg(F.max("number")).first()[0]
    start = 0 if top is None else (top >> BITMAP_BITS) + 1 << BITMAP_BITS
    return new.select("u_ud", (F.monotonically_increasing_id() + F.lit(start)).alias("number"))


def visitor_days(events: DataFrame, numbers: DataFrame) -> DataFrame:
    """Per day and platform, the bitmaps of its visitors: ``platform``, ``bucket``, ``visitors``, ``event_date``.

    A group whose events have no visitor id keeps one empty bitmap, so it stays on record.
    """
    seen = with_dimensions(events.withColumns({"browser": F.lit(None).cast("string"), "browser_v": F.lit(None).cast("string")})).select(DAY, "platform", "u_ud").distinct()
    numbered = seen.join(numbers, "u_ud", "left")
    bitmaps = numbered.groupBy("platform", F.bitmap_bucket_number("number").alias("bucket"), DAY)
    return bitmaps.agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("visitors")).select("platform", "bucket", "visitors", DAY)


def _counted(bitmaps: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Distinct visitors per ``keys`` and platform, and over all platforms."""
    joined = grouped_totals(bitmaps, [[*keys, "bucket", "platform"], [*keys, "bucket"]], [F.bitmap_or_agg("visitors").alias("visitors")])
    return joined.groupBy(*keys, "platform").agg(F.sum(F.bitmap_count("visitors")).alias(out))


def period_active_users(days: DataFrame) -> DataFrame:
    """Distinct visitors of every week, month, quarter and year with stored days, and the sum of their daily counts."""
    starts = {"week": F.date_sub(DAY, F.dayofweek(DAY) - 1), "month": F.trunc(DAY, "month"), "season": F.trunc(DAY, "quarter"), "year": F.trunc(DAY, "year")}
    periods = F.inline(F.array(*[F.struct(F.lit(name).alias("type"), start.alias("calendar")) for name, start in starts.items()]))
    dated = days.select(DAY).distinct().select(DAY, periods)
    active = _counted(days.join(dated, DAY), ["type", "calendar"], "active_users")
    daily = _counted(days, [DAY], "users").join(dated, DAY).groupBy("type", "calendar", "platform").agg(F.sum("users").alias("user_days"))
    return active.join(daily, ["type", "calendar", "platform"]).select("type", "calendar", "platform", "active_users", "user_days")
