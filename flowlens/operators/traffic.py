"""Road-traffic operators over the passage table.

A *monitor* is a checkpoint holding several cameras; a *passage* is one car seen by
one camera. Passage columns: passage_id, date, monitor_id, camera_id, car,
action_time (text, hours may overflow past 23), speed, road_id, area_id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.numbers import band, ratio_half_up
from flowlens.functions.time import clock_timestamp, slot_label, utc_clock, utc_date
from flowlens.operators.relational import (
    counts_text,
    merge_value_counts,
    partitions_for,
    salted_count,
    top_k,
    top_n_per_group,
    uniform_hash,
    value_counts,
    value_histogram,
)

# Hours of 24 and above roll into the next day when passage times are read.
PASSAGE_MAX_HOUR = 99


def passage_time(p: DataFrame) -> Column:
    return clock_timestamp(F.col("action_time"), PASSAGE_MAX_HOUR)


def passages_between(p: DataFrame, start: str | None, end: str | None, monitors: Sequence[str] | None = None,
                     cars: Sequence[str] | None = None, areas: Sequence[str] | None = None) -> DataFrame:
    """Passages whose date text lies in [start, end] (inclusive) and whose columns are in the
    given lists. An absent list (None) keeps all; an empty list keeps nothing."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end))
    for column, values in (("monitor_id", monitors), ("car", cars), ("area_id", areas)):
        if values is not None:
            cond = cond & (F.col(column).isin(list(values)) if values else F.lit(False))
    return p.where(cond)


def monitor_summary(p: DataFrame) -> DataFrame:
    """Per monitor: greatest area_id, distinct cameras (sorted, comma-joined), their count and
    the number of passage rows."""
    return p.groupBy("monitor_id").agg(
        F.max("area_id").alias("area_id"),
        F.sort_array(F.collect_set("camera_id")).alias("_cams"),
        F.count(F.lit(1)).alias("car_count"),
    ).select(
        "monitor_id", "area_id", F.array_join("_cams", ",").alias("camera_ids"),
        F.size("_cams").cast("long").alias("camera_count"), "car_count",
    )


def monitor_health(p: DataFrame, cameras: DataFrame) -> DataFrame:
    """Per registered monitor: registered, working and silent cameras, silent ids and strays.

    A camera is a (monitor_id, camera_id) pair. Passages are scanned once: their distinct
    pairs (partial aggregation absorbs hot monitors) are fully outer-joined to the
    register, and one aggregation per monitor counts all four kinds.
    """
    register = cameras.select("monitor_id", "camera_id").distinct().withColumn("_reg", F.lit(True))
    seen = p.select("monitor_id", "camera_id").distinct().withColumn("_seen", F.lit(True))
    both = register.join(seen, ["monitor_id", "camera_id"], "full")
    registered = F.col("_reg").isNotNull()
    observed = F.col("_seen").isNotNull()
    per_monitor = both.groupBy("monitor_id").agg(
        F.count_if(registered).alias("registered"),
        F.count_if(registered & observed).alias("working"),
        F.sort_array(F.collect_list(F.when(registered & ~observed, F.col("camera_id")))).alias("_silent"),
        F.count_if(observed & ~registered).alias("strays"),
    ).where(F.col("registered") > 0)
    return per_monitor.select(
        "monitor_id", "registered", "working",
        (F.col("registered") - F.col("working")).alias("silent"),
        F.array_join("_silent", ",").alias("silent_camera_ids"),
        "strays",
        (F.col("registered") == F.col("working")).alias("is_normal"),
    )


def health_totals(health: DataFrame) -> DataFrame:
    """One row: normal and abnormal monitors and cameras, and ``monitor:silent_ids`` entries of
    abnormal monitors in monitor order joined with ``~``."""
    abnormal = F.when(~F.col("is_normal"), F.struct("monitor_id", "silent_camera_ids"))
    return health.agg(
        F.count_if(F.col("is_normal")).alias("normal_monitors"),
        F.count_if(~F.col("is_normal")).alias("abnormal_monitors"),
        F.coalesce(F.sum("working"), F.lit(0)).cast("long").alias("normal_cameras"),
        F.coalesce(F.sum("silent"), F.lit(0)).cast("long").alias("abnormal_cameras"),
        F.array_join(
            F.transform(F.sort_array(F.collect_list(abnormal)),
                        lambda s: F.concat(s["monitor_id"], F.lit(":"), s["silent_camera_ids"])), "~",
        ).alias("abnormal_infos"),
    )


def top_monitors(p: DataFrame, cameras: DataFrame, n: int = 3) -> DataFrame:
    """The n busiest monitors (passage rows) among monitors both registered and seen."""
    registered = cameras.select("monitor_id").distinct()
    counts = p.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("car_count"))
    candidates = counts.join(registered, "monitor_id", "left_semi")
    ranked = top_k(candidates, [F.col("car_count").desc(), F.col("monitor_id").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "monitor_id", "car_count")


def top_monitor_passages(p: DataFrame, cameras: DataFrame, n: int = 3) -> DataFrame:
    """All passages at the monitors of ``top_monitors``; the key set has at most n rows."""
    top = top_monitors(p, cameras, n).select("monitor_id")
    return p.join(F.broadcast(top), "monitor_id", "left_semi")


def speed_bands(speed: Column) -> dict[str, Column]:
    """Band predicates: low [0, 60), normal [60, 90), medium [90, 120), high 120+."""
    return {
        "high": speed >= 120,
        "medium": (speed >= 90) & (speed < 120),
        "normal": (speed >= 60) & (speed < 90),
        "low": (speed >= 0) & (speed < 60),
    }


def top_speeding_monitors(p: DataFrame, n: int = 3) -> DataFrame:
    """Monitors ranked by high, medium, normal, low band counts (descending), then monitor_id."""
    bands = speed_bands(F.col("speed"))
    counts = p.groupBy("monitor_id").agg(*[F.count_if(pred).alias(name) for name, pred in bands.items()])
    order = [F.col(b).desc() for b in ("high", "medium", "normal", "low")] + [F.col("monitor_id").asc()]
    return top_k(counts, order, n).select(F.col("rank").cast("int"), "monitor_id", "high", "medium", "normal", "low")


def cars_in_both(p: DataFrame, monitors_a: Sequence[str], monitors_b: Sequence[str]) -> DataFrame:
    """Distinct cars seen at some monitor of A and at some monitor of B."""
    in_a = F.col("monitor_id").isin(list(monitors_a))
    in_b = F.col("monitor_id").isin(list(monitors_b))
    return (
        p.where(in_a | in_b)
        .groupBy("car").agg(F.bool_or(in_a).alias("_a"), F.bool_or(in_b).alias("_b"))
        .where(F.col("_a") & F.col("_b")).select("car")
    )


def trajectories(p: DataFrame) -> DataFrame:
    """Per car: its monitors ordered by (time, passage_id) joined with ``->``, and the passage count.

    The text is assembled in two levels -- per car and UTC day, then per car -- so one car's
    passages are spread over as many tasks as it has days.
    """
    timed = p.withColumn("_t", passage_time(p))
    per_day = timed.groupBy("car", utc_date(F.col("_t")).alias("_day")).agg(
        F.sort_array(F.collect_list(F.struct("_t", "passage_id", "monitor_id"))).alias("_steps"),
    ).select("car", "_day", F.array_join(F.transform("_steps", lambda s: s["monitor_id"]), "->").alias("_text"),
             F.size("_steps").alias("_n"))
    return per_day.groupBy("car").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_day", "_text"))), lambda s: s["_text"]), "->").alias("trajectory"),
        F.sum("_n").cast("long").alias("passages"),
    )


def car_trajectories(p: DataFrame, via: str, limit: int = 3) -> DataFrame:
    """Whole trajectories of the ``limit`` smallest cars that passed ``via``."""
    cars = p.where(F.col("monitor_id") == via).select("car").distinct().orderBy("car").limit(limit)
    return trajectories(p.join(F.broadcast(cars), "car", "left_semi"))


def route_prefix_counts(p: DataFrame, route: Sequence[str]) -> DataFrame:
    """For k = 1..len(route): positions in all trajectories where the next k monitors equal the
    route's first k (overlapping occurrences all count).

    Trajectories are ordered by (time, passage_id) per car. Instead of one window per car,
    each car is cut into hourly chunks: ``lead`` looks ahead inside a chunk, and the first
    few monitors of the following chunks (at most len(route) - 1, gathered per chunk)
    complete the look-ahead across chunk edges.
    """
    k_max = len(route)
    look = k_max - 1
    t = passage_time(p)
    rows = p.select("car", "monitor_id", "passage_id", t.alias("_t")).withColumn("_chunk", F.date_trunc("hour", "_t"))
    w = Window.partitionBy("car", "_chunk").orderBy("_t", "passage_id")
    rows = rows.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_m", F.count(F.lit(1)).over(Window.partitionBy("car", "_chunk")))
    for j in range(1, look + 1):
        rows = rows.withColumn(f"_lead{j}", F.lead("monitor_id", j).over(w))
    starts = rows.where(F.col("monitor_id") == route[0])
    if look > 0:
        # Each chunk's first `look` monitors; the filter on the row number becomes a group
        # limit applied before the shuffle, so only that many rows per chunk move.
        heads = rows.where(F.col("_rn") <= look).groupBy("car", "_chunk").agg(
            F.transform(F.sort_array(F.collect_list(F.struct("_rn", "monitor_id"))), lambda s: s["monitor_id"]).alias("_head"))
        following = Window.partitionBy("car").orderBy("_chunk").rowsBetween(1, look)
        tails = heads.select("car", "_chunk", F.slice(F.flatten(F.collect_list("_head").over(following)), 1, look).alias("_tail"))
        starts = starts.join(tails, ["car", "_chunk"], "left")
    matched = F.lit(True)
    counts = []
    for k in range(1, k_max + 1):
        if k == 1:
            nxt = F.col("monitor_id")
        else:
            j = k - 1
            over = F.col("_rn") + j - F.col("_m")
            nxt = F.when(over > 0, F.try_element_at("_tail", over.cast("int"))).otherwise(F.col(f"_lead{j}"))
        matched = matched & F.coalesce(nxt == F.lit(route[k - 1]), F.lit(False))
        counts.append(F.count_if(matched).alias(f"c{k}"))
    totals = starts.agg(*counts)
    stacked = ", ".join(f"{k}, '{','.join(route[:k])}', c{k}" for k in range(1, k_max + 1))
    return totals.select(F.expr(f"stack({k_max}, {stacked}) as (step, prefix, occurrences)")).select(
        F.col("step").cast("int"), "prefix", F.col("occurrences").cast("long"))


def route_conversion(counts: DataFrame) -> DataFrame:
    """Each prefix's occurrences over the previous prefix's, rounded half up to two places;
    no row for step 1 or a zero count."""
    w = Window.orderBy("step")
    return (
        counts.select(
            "step", F.lag("prefix").over(w).alias("from_prefix"), F.col("prefix").alias("to_prefix"),
            F.lag("occurrences").over(w).alias("_prev"), "occurrences",
        )
        .where((F.col("step") >= 2) & (F.col("occurrences") > 0))
        .select("step", "from_prefix", "to_prefix", ratio_half_up(F.col("occurrences"), F.col("_prev")).alias("rate"))
    )


def enrich_area(p: DataFrame, areas: DataFrame) -> DataFrame:
    """Passages joined to area names; passages of unknown areas drop out."""
    names = areas.select("area_id", "area_name")
    return p.join(names, "area_id", "inner")


def area_road_flow(enriched: DataFrame) -> DataFrame:
    """Per area name and road: passage rows and ``monitor_id=count`` pairs joined with ``|``."""
    return value_histogram(enriched, ["area_name", "road_id"], "monitor_id", out="monitor_infos", count_col="car_count").select(
        "area_name", "road_id", F.col("car_count").cast("long"), "monitor_infos")


DAY_FLOW_SCHEMA = "area_name string, road_id string, car_count bigint, monitors array<struct<v: string, n: bigint>>, date string"


def daily_road_flow(enriched: DataFrame) -> DataFrame:
    """``area_road_flow`` of every logged date, with the monitors' counts as an array that can be added up."""
    return value_counts(enriched, ["date", "area_name", "road_id"], "monitor_id", "monitors", "car_count").select("area_name", "road_id", "car_count", "monitors", "date")


def summed_road_flow(days: DataFrame, keys: Sequence[str] = ("area_name", "road_id")) -> DataFrame:
    """``area_road_flow`` of any collection of single days, one result for each of ``keys``."""
    total = merge_value_counts(days, keys, "monitors", "car_count")
    return total.select(*keys, "car_count", counts_text("monitors").alias("monitor_infos"))


FLOW_LEVELS = ("A LEVEL", "B LEVEL", "C LEVEL")
FLOW_DEFAULT = "D LEVEL"


def area_top_roads(flow: DataFrame, n: int = 3, levels: Sequence[int] = (170, 160, 150)) -> DataFrame:
    """The n busiest roads per area (ties to the smaller numeric road id), graded by flow."""
    order = [F.col("car_count").desc(), F.col("road_id").try_cast("long").asc(), F.col("road_id").asc()]
    ranked = top_n_per_group(flow, ["area_name"], order, n)
    return ranked.select(
        "area_name", F.col("rank").cast("int"), "road_id", "car_count", "monitor_infos",
        band(F.col("car_count"), levels, FLOW_LEVELS, FLOW_DEFAULT).alias("flow_level"),
    )


def salted_area_road_counts(enriched: DataFrame, salts: int = 10) -> DataFrame:
    """Area-road passage counts aggregated through a salt column; equal to the plain counts."""
    return salted_count(enriched, ["area_name", "road_id"], salts, salt_source=["passage_id"], count_col="car_count")


def top_speeds_per_monitor(p: DataFrame, n: int = 10) -> DataFrame:
    """The n fastest passages per monitor (ties to the smaller passage_id); NULL speeds ignored."""
    ranked = top_n_per_group(p.where(F.col("speed").isNotNull()), ["monitor_id"],
                             [F.col("speed").desc(), F.col("passage_id").asc()], n)
    return ranked.select("monitor_id", F.col("rank").cast("int"), "passage_id", "car", "speed", "action_time")


def cars_per_time_slot(p: DataFrame, minutes: int = 5) -> DataFrame:
    """Per monitor and slot of ``minutes`` aligned to the hour: distinct cars and their count."""
    t = passage_time(p)
    seconds = F.unix_seconds(t)
    in_hour = F.pmod(seconds, F.lit(3600))
    start_s = seconds - in_hour + F.floor(in_hour / (minutes * 60)) * (minutes * 60)
    slots = p.where(t.isNotNull()).select(
        "monitor_id", "car", F.timestamp_seconds(start_s).alias("slot_start"),
        F.timestamp_seconds(start_s + minutes * 60).alias("_end"))
    # Distinct (monitor, slot, car) first: a hash aggregate that also absorbs repeated
    # captures, so the list-building aggregate sees each car once per slot.
    distinct_cars = slots.distinct()
    agg = distinct_cars.groupBy("monitor_id", "slot_start", "_end").agg(F.sort_array(F.collect_list("car")).alias("_cars"))
    return agg.select(
        "monitor_id", "slot_start", slot_label(F.col("slot_start"), F.col("_end")).alias("slot"),
        F.size("_cars").cast("long").alias("car_count"), F.array_join("_cars", ",").alias("cars"),
    )


def passage_time_keys(p: DataFrame) -> DataFrame:
    """Typed event time (clock overflow repaired) and its day, hour and minute keys."""
    timed = p.select("passage_id", "date", passage_time(p).alias("event_time"))
    when = F.col("event_time")
    day = utc_date(when).cast("string")
    digits = F.replace(day, F.lit("-"), F.lit(""))
    return timed.select(
        "passage_id", "event_time",
        digits.alias("day_key"),
        F.concat_ws("_", day, utc_clock(when, minutes=False)).alias("hour_key"),
        F.concat(digits, utc_clock(when, "")).alias("minute_key"),
        (F.col("date") == day).alias("date_matches"),
        F.unix_millis("event_time").alias("epoch_ms"),
    )


def stratified_car_sample(p: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample distinct (date, hour, car) units per hour in proportion to the hour's share of the
    day, with a daily quota of ``n div days``.

    Hour quota = min(units_hour * (n div days) div units_day, units_hour). Units are ranked
    per hour by a seeded hash; since no quota exceeds n, the window keeps a literal n rows
    per hour before the shuffle and the quota filter runs afterwards.
    """
    units = p.select("date", F.regexp_extract("action_time", r"^\S* (\d{2})", 1).alias("hour"), "car").distinct()
    per_hour = units.groupBy("date", "hour").agg(F.count(F.lit(1)).alias("_uh"))
    per_hour = per_hour.select(
        "date", "hour", "_uh",
        F.sum("_uh").over(Window.partitionBy("date")).alias("_ud"),
        units.select(F.count_distinct("date")).scalar().alias("_days"),
    ).select("date", "hour", F.least(
        F.floor(F.col("_uh") * F.floor(F.lit(n) / F.col("_days")) / F.col("_ud")), F.col("_uh")).cast("long").alias("_quota"))
    ranked = top_n_per_group(units.withColumn("_draw", uniform_hash(seed, "date", "hour", "car")),
                             ["date", "hour"], [F.col("_draw"), F.col("car")], n, rank_col="_rn")
    return ranked.join(F.broadcast(per_hour), ["date", "hour"]).where(F.col("_rn") <= F.col("_quota")).select("date", "hour", "car")


def sampled_car_passages(p: DataFrame, sample: DataFrame) -> DataFrame:
    """Every passage of the sampled cars, at any hour; the sample is bounded by its n."""
    return p.join(F.broadcast(sample.select("car").distinct()), "car", "left_semi")


def unlisted_car_passages(p: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Passages whose car is on no watch-list entry (any listing period)."""
    listed = watchlist.select("car").distinct()
    return p.join(listed, "car", "left_anti")


def monitor_daily_flow(p: DataFrame) -> DataFrame:
    """Per monitor and logged day: passages, distinct cars and the mean of the valid speeds."""
    return p.groupBy("monitor_id", "date").agg(
        F.count("*").alias("passages"), F.count_distinct("car").alias("cars"), F.avg(F.when(F.col("speed") >= 0, F.col("speed"))).alias("avg_speed"))


def companion_cars(p: DataFrame, car: str, minutes: int = 5) -> DataFrame:
    """Cars seen at the same monitor in the same slot of ``minutes`` as ``car``: how often, where and when."""
    seconds = F.unix_seconds(passage_time(p))
    seen = p.select("monitor_id", "car", (seconds - F.pmod(seconds, F.lit(minutes * 60))).alias("slot")).where("slot is not null")
    met = seen.where(F.col("car") != car).distinct().join(seen.where(F.col("car") == car).select("monitor_id", "slot").distinct(), ["monitor_id", "slot"])
    return met.groupBy("car").agg(
        F.count("*").alias("meetings"), F.count_distinct("monitor_id").alias("monitors"),
        F.timestamp_seconds(F.min("slot")).alias("first_slot"), F.timestamp_seconds(F.max("slot")).alias("last_slot"))


READING = ("event_date", "event_time", "monitor_id", "camera_id", "car", "speed", "road_id", "area_id")


def clean_passages(p: DataFrame) -> DataFrame:
    """One row per reading: clocks repaired, negative speeds blanked, repeated captures merged and counted.

    Passages whose action time can't be read are left out. The result is partitioned by car, in
    parts that stay as large when the table grows, so that following one car needs no other shuffle.
    """
    timed = p.withColumn("event_time", passage_time(p)).where("event_time is not null").withColumns({
        "event_date": utc_date(F.col("event_time")), "speed": F.when(F.col("speed") >= 0, F.col("speed"))})
    return timed.repartition(partitions_for(p), "car").groupBy(*READING).agg(F.min("passage_id").alias("passage_id"), F.count("*").alias("captures")).select(
        "passage_id", *READING, "captures")


def link_travel_times(cleaned: DataFrame) -> DataFrame:
    """Trips and travel times between monitors that cars pass one after the other."""
    along = Window.partitionBy("car").orderBy("event_time", "passage_id")
    legs = cleaned.select("car", F.lag("monitor_id").over(along).alias("from_monitor"), F.col("monitor_id").alias("to_monitor"),
                          (F.unix_seconds("event_time") - F.unix_seconds(F.lag("event_time").over(along))).alias("seconds"))
    return legs.where("from_monitor != to_monitor").groupBy("from_monitor", "to_monitor").agg(
        F.count("*").alias("trips"), F.count_distinct("car").alias("cars"), F.min("seconds").alias("min_seconds"),
        F.median("seconds").alias("median_seconds"))


def area_journeys(cleaned: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Journeys between areas by hour of departure: how many, of how many cars, and their mean minutes.

    A car's journey ends where more than the pause passes before its next passage; those of one
    passage are left out. Session windows build journeys, and each task shortens its rows to
    journeys before they are shuffled where ``spark.sql.sessionWindow.merge.sessions.in.local.partition`` is set.
    """
    # Passage times are whole seconds: the extra microsecond keeps a pause of exactly this length inside.
    gap = f"{pause_minutes * 60_000_000 + 1} microseconds"
    step = F.struct("event_time", "passage_id", "area_id")
    journeys = cleaned.groupBy("car", F.session_window("event_time", gap)).agg(
        F.min(step).alias("start"), F.max(step).alias("end"), F.count("*").alias("passages")).where("passages > 1")
    started = F.unix_seconds("start.event_time")
    return journeys.select(
        "car", F.col("start.area_id").alias("from_area"), F.col("end.area_id").alias("to_area"),
        F.pmod(F.floor(started / 3600), F.lit(24)).cast("int").alias("hour"),
        ((F.unix_seconds("end.event_time") - started) / 60).alias("minutes"),
    ).groupBy("from_area", "to_area", "hour").agg(
        F.count("*").alias("journeys"), F.count_distinct("car").alias("cars"), F.avg("minutes").alias("avg_minutes"))
