"""Road-traffic jobs over the passage, camera-register and area tables."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import traffic as ops
from flowlens.operators.relational import distribute_sort as distribute_sort_op
from flowlens.operators.relational import sample_exact as sample_exact_op
from flowlens.operators.relational import sample_fraction as sample_fraction_op
from flowlens.operators.resampling import sample_with_replacement as resample
from flowlens.functions.text import unpack_rows
from flowlens.session import scratch_path
from flowlens.sources.catalog import column_profile, create_database, load_table
from flowlens.sources.tables import read_table

SAMPLE_SEED = 20260302


def _passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passages")


def passages_between(spark: SparkSession, data_dir: str, start: str = "2026-03-09", end: str = "2026-03-11",
                     areas=("01", "05", "13"), monitors=None, cars=None) -> DataFrame:
    """Passages of a date range (inclusive, on the date text) and optional monitor, car and area lists."""
    return ops.passages_between(_passages(spark, data_dir), start, end, monitors, cars,
                                list(areas) if areas is not None else None)


def monitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monitor: its greatest area, its distinct cameras and the number of passages."""
    return ops.monitor_summary(_passages(spark, data_dir))


def monitor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered monitor: registered, working and silent cameras, silent ids and stray cameras."""
    return ops.monitor_health(_passages(spark, data_dir), read_table(spark, data_dir, "cameras"))


def health_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row camera-health summary with the silent cameras of abnormal monitors listed."""
    return ops.health_totals(monitor_health(spark, data_dir))


def top_monitors(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The busiest registered monitors by passage count."""
    return ops.top_monitors(_passages(spark, data_dir), read_table(spark, data_dir, "cameras"), n)


def top_monitor_passages(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every passage recorded at the busiest registered monitors."""
    p = _passages(spark, data_dir).drop("date")
    return ops.top_monitor_passages(p, read_table(spark, data_dir, "cameras"), n).select(
        "passage_id", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id", "area_id")


def top_speeding_monitors(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Monitors ranked by their high, medium, normal and low speed-band counts."""
    return ops.top_speeding_monitors(_passages(spark, data_dir), n)


def cars_in_both(spark: SparkSession, data_dir: str, monitors_a=("0001", "0002", "0003"), monitors_b=("0040", "0041"),
                 start: str = "2026-03-02", end: str = "2026-03-15") -> DataFrame:
    """Cars seen at both of two checkpoint sets within a date range."""
    p = ops.passages_between(_passages(spark, data_dir), start, end)
    return ops.cars_in_both(p, monitors_a, monitors_b)


def car_trajectories(spark: SparkSession, data_dir: str, via: str = "0001", limit: int = 3) -> DataFrame:
    """Whole checkpoint sequences of the first cars (by plate) that passed a given checkpoint."""
    return ops.car_trajectories(_passages(spark, data_dir), via, limit)


def stratified_car_sample(spark: SparkSession, data_dir: str, start: str = "2026-03-02", end: str = "2026-03-03",
                          n: int = 100, seed: int = SAMPLE_SEED) -> DataFrame:
    """Cars sampled per hour in proportion to the hour's traffic, with a daily quota."""
    p = ops.passages_between(_passages(spark, data_dir), start, end)
    return ops.stratified_car_sample(p, n, seed)


def sampled_car_passages(spark: SparkSession, data_dir: str, start: str = "2026-03-02", end: str = "2026-03-03",
                         n: int = 100, seed: int = SAMPLE_SEED) -> DataFrame:
    """Every passage, at any hour, of the cars the stratified sample drew."""
    p = ops.passages_between(_passages(spark, data_dir), start, end)
    sample = ops.stratified_car_sample(p, n, seed)
    return ops.sampled_car_passages(p, sample).select("passage_id", "date", "monitor_id", "car", "action_time", "speed")


DEFAULT_ROUTE = ("0001", "0002", "0003", "0004", "0005")


def route_prefix_counts(spark: SparkSession, data_dir: str, route=DEFAULT_ROUTE) -> DataFrame:
    """Consecutive occurrences of each prefix of a checkpoint route in all cars' trajectories."""
    return ops.route_prefix_counts(_passages(spark, data_dir), list(route))


def route_conversion(spark: SparkSession, data_dir: str, route=DEFAULT_ROUTE) -> DataFrame:
    """Share of each route prefix's occurrences that continue to the next checkpoint."""
    return ops.route_conversion(route_prefix_counts(spark, data_dir, route))


def enrich_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages with their area names; passages of unknown areas dropped."""
    e = ops.enrich_area(_passages(spark, data_dir), read_table(spark, data_dir, "areas"))
    return e.select("passage_id", "area_id", "area_name", "road_id", "monitor_id", "car")


def area_road_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and road: passages and a per-monitor breakdown."""
    return ops.area_road_flow(enrich_area(spark, data_dir))


def unpack_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed monitor counts of the area-road report as one row per monitor."""
    rows = unpack_rows(area_road_flow(spark, data_dir), "monitor_infos", ["area_name", "road_id"], "monitor_id", "passages")
    return rows.withColumn("passages", F.when(F.col("passages").rlike(r"\A[+-]?[0-9]+\z"), F.col("passages").try_cast("bigint")))


def area_top_roads(spark: SparkSession, data_dir: str, n: int = 3, levels=(170, 160, 150)) -> DataFrame:
    """The busiest roads of each area, graded by flow level."""
    return ops.area_top_roads(area_road_flow(spark, data_dir), n, levels)


def salted_area_road_counts(spark: SparkSession, data_dir: str, salts: int = 10) -> DataFrame:
    """Area-road passage counts aggregated through a salt column (equal to plain counts)."""
    return ops.salted_area_road_counts(enrich_area(spark, data_dir), salts)


def top_speeds_per_monitor(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The fastest passages recorded at each monitor."""
    return ops.top_speeds_per_monitor(_passages(spark, data_dir), n)


def cars_per_time_slot(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Cars seen together at each monitor in each five-minute slot."""
    return ops.cars_per_time_slot(_passages(spark, data_dir), minutes)


def passage_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed passage times with clock overflow repaired, and their day, hour and minute keys."""
    return ops.passage_time_keys(_passages(spark, data_dir))


def unlisted_car_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages whose car is on no watch-list entry."""
    p = _passages(spark, data_dir).select("passage_id", "car", "monitor_id")
    return ops.unlisted_car_passages(p, read_table(spark, data_dir, "watchlist")).select("passage_id", "car", "monitor_id")


def sample_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """Reproducible Bernoulli sample of passages."""
    p = _passages(spark, data_dir).select("passage_id", "monitor_id", "car")
    return sample_fraction_op(p, fraction, seed, "passage_id")


def sample_exact(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly n passages drawn uniformly without replacement, reproducibly."""
    p = _passages(spark, data_dir).select("passage_id", "monitor_id", "car")
    return sample_exact_op(p, n, seed, "passage_id")


def sample_with_replacement(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = SAMPLE_SEED) -> DataFrame:
    """Passages drawn with replacement, by default as many as there are.

    Figures computed from samples with different seeds vary as much as the figures themselves
    are uncertain, which gives their error bars.
    """
    return resample(_passages(spark, data_dir).select("passage_id", "monitor_id", "car"), n, seed)


def distribute_sort(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Passages hash-partitioned by monitor into ``partitions`` and time-sorted within each;
    the ``partition`` column shows where each row landed. The default number is the session's
    number of shuffle partitions."""
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    p = _passages(spark, data_dir)
    p = p.withColumn("_t", ops.passage_time(p))
    laid_out = distribute_sort_op(p, ["monitor_id"], ["_t", "passage_id"], partitions)
    return laid_out.withColumn("partition", F.spark_partition_id()).drop("_t")


def monitor_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages, distinct cars and mean speed per monitor and day."""
    return ops.monitor_daily_flow(read_table(spark, data_dir, "passages"))


def companion_cars(spark: SparkSession, data_dir: str, car: str = "黔Q0X7Z1") -> DataFrame:
    """Cars that travel with a given car: how often and at how many checkpoints they were seen together."""
    return ops.companion_cars(read_table(spark, data_dir, "passages"), car)


def link_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and typical travel time between each pair of checkpoints that cars pass one after the other."""
    return ops.link_travel_times(ops.clean_passages(read_table(spark, data_dir, "passages")))


def area_journeys(spark: SparkSession, data_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Where car journeys begin and end: journeys between areas by hour of departure."""
    return ops.area_journeys(ops.clean_passages(_passages(spark, data_dir)), pause_minutes)


TRAFFIC_TABLES = {"monitor_flow_action": "passages", "monitor_camera_info": "cameras", "area_info": "areas"}


def load_traffic_database(spark: SparkSession, data_dir: str, database: str = "traffic") -> DataFrame:
    """Load passages, cameras and areas into the tables of the traffic database, replacing them, and profile every stored column."""
    create_database(spark, database)
    profiles = []
    for table, source in TRAFFIC_TABLES.items():
        load_table(read_table(spark, data_dir, source), f"{database}.{table}", "overwrite")
        profiles.append(column_profile(spark.table(f"{database}.{table}")).select(F.lit(table).alias("table_name"), "*"))
    return functools.reduce(DataFrame.unionAll, profiles)


def clean_passages(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every reading once, with repaired clock and speed, stored by day below ``warehouse``.

    Passages with an unreadable time are stored beside it with a reason. A run replaces both tables.
    """
    base = warehouse or scratch_path(spark, "warehouse")
    passages = read_table(spark, data_dir, "passages")
    cleaned = ops.clean_passages(passages)
    cleaned.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(f"{base}/clean_passages")
    rejected = passages.where(ops.passage_time(passages).isNull()).withColumn("reason", F.lit("bad_time"))
    rejected.write.mode("overwrite").parquet(f"{base}/rejected_passages")
    return spark.read.schema(cleaned.schema).parquet(f"{base}/clean_passages").select(cleaned.columns)


# ---- Reference SQL (DuckDB) over the same tables, used by the tests ------------------------
# Passage time: action_time with hours past 23 rolled into the next day.
PASSAGE_TIME_SQL = r"""CASE WHEN regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(substr(action_time, 1, 10), '%Y-%m-%d') IS NOT NULL
  AND CAST(substr(action_time, 15, 2) AS INT) <= 59 AND CAST(substr(action_time, 18, 2) AS INT) <= 59
  THEN CAST(substr(action_time, 1, 10) AS DATE) + to_hours(CAST(substr(action_time, 12, 2) AS INT))
       + to_minutes(CAST(substr(action_time, 15, 2) AS INT)) + to_seconds(CAST(substr(action_time, 18, 2) AS INT)) END"""

PASSAGES_BETWEEN_SQL = """SELECT * FROM passages WHERE date BETWEEN '2026-03-09' AND '2026-03-11' AND area_id IN ('01', '05', '13')"""

MONITOR_SUMMARY_SQL = """SELECT monitor_id, max(area_id) AS area_id, string_agg(DISTINCT camera_id, ',' ORDER BY camera_id) AS camera_ids,
  count(DISTINCT camera_id) AS camera_count, count(*) AS car_count FROM passages GROUP BY monitor_id"""

MONITOR_HEALTH_SQL = """WITH reg AS (SELECT DISTINCT monitor_id, camera_id FROM cameras),
seen AS (SELECT DISTINCT monitor_id, camera_id FROM passages),
chk AS (SELECT r.monitor_id, r.camera_id, s.camera_id IS NOT NULL AS w FROM reg r LEFT JOIN seen s USING (monitor_id, camera_id)),
agg AS (SELECT monitor_id, count(*) AS registered, count(*) FILTER (WHERE w) AS working,
  coalesce(string_agg(camera_id, ',' ORDER BY camera_id) FILTER (WHERE NOT w), '') AS silent_camera_ids FROM chk GROUP BY monitor_id),
str AS (SELECT monitor_id, count(*) AS strays FROM seen s
  WHERE NOT EXISTS (SELECT 1 FROM reg r WHERE r.monitor_id = s.monitor_id AND r.camera_id = s.camera_id) GROUP BY monitor_id)
SELECT a.monitor_id, registered, working, registered - working AS silent, silent_camera_ids,
  CAST(coalesce(strays, 0) AS BIGINT) AS strays, registered = working AS is_normal FROM agg a LEFT JOIN str USING (monitor_id)"""

HEALTH_TOTALS_SQL = f"""WITH h AS ({MONITOR_HEALTH_SQL})
SELECT count(*) FILTER (WHERE is_normal) AS normal_monitors, count(*) FILTER (WHERE NOT is_normal) AS abnormal_monitors,
  CAST(coalesce(sum(working), 0) AS BIGINT) AS normal_cameras, CAST(coalesce(sum(silent), 0) AS BIGINT) AS abnormal_cameras,
  coalesce(string_agg(monitor_id || ':' || silent_camera_ids, '~' ORDER BY monitor_id) FILTER (WHERE NOT is_normal), '') AS abnormal_infos
FROM h"""

TOP_MONITORS_SQL = """WITH c AS (SELECT monitor_id, count(*) AS car_count FROM passages
  WHERE monitor_id IN (SELECT monitor_id FROM cameras) GROUP BY monitor_id)
SELECT CAST(row_number() OVER (ORDER BY car_count DESC, monitor_id) AS INT) AS rank, monitor_id, car_count FROM c QUALIFY rank <= 3"""

TOP_MONITOR_PASSAGES_SQL = f"""SELECT passage_id, monitor_id, camera_id, car, action_time, speed, road_id, area_id FROM passages
WHERE monitor_id IN (SELECT monitor_id FROM ({TOP_MONITORS_SQL}))"""

TOP_SPEEDING_MONITORS_SQL = """WITH c AS (SELECT monitor_id, count(*) FILTER (WHERE speed >= 120) AS high,
  count(*) FILTER (WHERE speed >= 90 AND speed < 120) AS medium, count(*) FILTER (WHERE speed >= 60 AND speed < 90) AS normal,
  count(*) FILTER (WHERE speed >= 0 AND speed < 60) AS low FROM passages GROUP BY monitor_id)
SELECT CAST(row_number() OVER (ORDER BY high DESC, medium DESC, normal DESC, low DESC, monitor_id) AS INT) AS rank,
  monitor_id, high, medium, normal, low FROM c QUALIFY rank <= 3"""

CARS_IN_BOTH_SQL = """SELECT car FROM passages WHERE date BETWEEN '2026-03-02' AND '2026-03-15'
GROUP BY car HAVING bool_or(monitor_id IN ('0001', '0002', '0003')) AND bool_or(monitor_id IN ('0040', '0041'))"""

CAR_TRAJECTORIES_SQL = f"""WITH p AS (SELECT *, {PASSAGE_TIME_SQL} AS t FROM passages),
cars AS (SELECT DISTINCT car FROM passages WHERE monitor_id = '0001' ORDER BY car LIMIT 3)
SELECT car, string_agg(monitor_id, '->' ORDER BY t NULLS FIRST, passage_id) AS trajectory, count(*) AS passages
FROM p WHERE car IN (SELECT car FROM cars) GROUP BY car"""

ROUTE_PREFIX_COUNTS_SQL = f"""WITH p AS (SELECT car, monitor_id, passage_id, {PASSAGE_TIME_SQL} AS t FROM passages),
s AS (SELECT monitor_id AS m0, lead(monitor_id, 1) OVER w AS m1, lead(monitor_id, 2) OVER w AS m2,
  lead(monitor_id, 3) OVER w AS m3, lead(monitor_id, 4) OVER w AS m4
  FROM p WINDOW w AS (PARTITION BY car ORDER BY t NULLS FIRST, passage_id))
SELECT 1 AS step, '0001' AS prefix, count(*) FILTER (WHERE m0 = '0001') AS occurrences FROM s
UNION ALL SELECT 2, '0001,0002', count(*) FILTER (WHERE m0 = '0001' AND m1 = '0002') FROM s
UNION ALL SELECT 3, '0001,0002,0003', count(*) FILTER (WHERE m0 = '0001' AND m1 = '0002' AND m2 = '0003') FROM s
UNION ALL SELECT 4, '0001,0002,0003,0004', count(*) FILTER (WHERE m0 = '0001' AND m1 = '0002' AND m2 = '0003' AND m3 = '0004') FROM s
UNION ALL SELECT 5, '0001,0002,0003,0004,0005',
  count(*) FILTER (WHERE m0 = '0001' AND m1 = '0002' AND m2 = '0003' AND m3 = '0004' AND m4 = '0005') FROM s"""

ROUTE_CONVERSION_SQL = f"""WITH c AS ({ROUTE_PREFIX_COUNTS_SQL}),
l AS (SELECT step, lag(prefix) OVER (ORDER BY step) AS from_prefix, prefix AS to_prefix,
  lag(occurrences) OVER (ORDER BY step) AS prev, occurrences FROM c)
SELECT step, from_prefix, to_prefix, CAST(((200 * occurrences + prev) // (2 * prev)) AS DOUBLE) / 100 AS rate
FROM l WHERE step >= 2 AND occurrences > 0"""

ENRICH_AREA_SQL = """SELECT passage_id, area_id, area_name, road_id, monitor_id, car FROM passages JOIN areas USING (area_id)"""

AREA_ROAD_FLOW_SQL = """WITH e AS (SELECT area_name, road_id, monitor_id FROM passages JOIN areas USING (area_id)),
m AS (SELECT area_name, road_id, monitor_id, count(*) AS n FROM e GROUP BY area_name, road_id, monitor_id)
SELECT area_name, road_id, CAST(sum(n) AS BIGINT) AS car_count, string_agg(monitor_id || '=' || n, '|' ORDER BY monitor_id) AS monitor_infos
FROM m GROUP BY area_name, road_id"""

UNPACK_FIELDS_SQL = f"""WITH f AS (SELECT area_name, road_id, unnest(string_split(monitor_infos, '|')) AS piece,
  unnest(range(len(string_split(monitor_infos, '|')))) AS place FROM ({AREA_ROAD_FLOW_SQL}))
SELECT area_name, road_id, split_part(piece, '=', 1) AS monitor_id, TRY_CAST(arg_max(split_part(piece, '=', 2), place) AS BIGINT) AS passages
FROM f WHERE regexp_full_match(piece, '[^=]*=[^=]+') GROUP BY ALL"""

AREA_TOP_ROADS_SQL = f"""WITH f AS ({AREA_ROAD_FLOW_SQL})
SELECT area_name, CAST(row_number() OVER (PARTITION BY area_name ORDER BY car_count DESC, TRY_CAST(road_id AS BIGINT), road_id) AS INT) AS rank,
  road_id, car_count, monitor_infos,
  CASE WHEN car_count > 170 THEN 'A LEVEL' WHEN car_count > 160 THEN 'B LEVEL' WHEN car_count > 150 THEN 'C LEVEL' ELSE 'D LEVEL' END AS flow_level
FROM f QUALIFY rank <= 3"""

SALTED_AREA_ROAD_COUNTS_SQL = """SELECT area_name, road_id, count(*) AS car_count FROM passages JOIN areas USING (area_id) GROUP BY area_name, road_id"""

TOP_SPEEDS_PER_MONITOR_SQL = """SELECT monitor_id, CAST(row_number() OVER (PARTITION BY monitor_id ORDER BY speed DESC, passage_id) AS INT) AS rank,
  passage_id, car, speed, action_time FROM passages WHERE speed IS NOT NULL QUALIFY rank <= 10"""

CARS_PER_TIME_SLOT_SQL = f"""WITH p AS (SELECT monitor_id, car, {PASSAGE_TIME_SQL} AS t FROM passages),
s AS (SELECT monitor_id, car, date_trunc('hour', t) + to_minutes(CAST(floor(minute(t) / 5) * 5 AS INT)) AS slot_start FROM p WHERE t IS NOT NULL)
SELECT monitor_id, slot_start,
  strftime(slot_start, '%Y-%m-%d %H:%M') || '~' || CASE WHEN CAST(slot_start + INTERVAL 5 MINUTE AS DATE) <> CAST(slot_start AS DATE)
    THEN strftime(slot_start, '%Y-%m-%d') || ' 24:00' ELSE strftime(slot_start + INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M') END AS slot,
  count(DISTINCT car) AS car_count, string_agg(DISTINCT car, ',' ORDER BY car) AS cars
FROM s GROUP BY monitor_id, slot_start"""

PASSAGE_TIME_KEYS_SQL = f"""WITH p AS (SELECT passage_id, date, {PASSAGE_TIME_SQL} AS event_time FROM passages)
SELECT passage_id, event_time, strftime(event_time, '%Y%m%d') AS day_key, strftime(event_time, '%Y-%m-%d_%H') AS hour_key,
  strftime(event_time, '%Y%m%d%H%M') AS minute_key, date = strftime(event_time, '%Y-%m-%d') AS date_matches,
  epoch_ms(event_time) AS epoch_ms FROM p"""

AREA_JOURNEYS_SQL = f"""WITH p AS (SELECT *, {PASSAGE_TIME_SQL} AS t FROM passages),
c AS (SELECT min(passage_id) AS id, t, car, area_id FROM p WHERE t IS NOT NULL
  GROUP BY t, monitor_id, camera_id, car, CASE WHEN speed >= 0 THEN speed END, road_id, area_id),
b AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true)::INT AS begins FROM c WINDOW w AS (PARTITION BY car ORDER BY t, id)),
j AS (SELECT *, sum(begins) OVER (PARTITION BY car ORDER BY t, id) AS j FROM b),
g AS (SELECT car, arg_min(area_id, (t, id)) AS from_area, arg_max(area_id, (t, id)) AS to_area, CAST(hour(min(t)) AS INT) AS hour,
  (epoch(max(t)) - epoch(min(t))) / 60 AS minutes FROM j GROUP BY car, j HAVING count(*) > 1)
SELECT from_area, to_area, hour, count(*) AS journeys, count(DISTINCT car) AS cars, avg(minutes) AS avg_minutes FROM g GROUP BY ALL"""

UNLISTED_CAR_PASSAGES_SQL = """SELECT passage_id, car, monitor_id FROM passages WHERE car NOT IN (SELECT car FROM watchlist)"""
