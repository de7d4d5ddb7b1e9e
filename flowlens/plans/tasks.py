"""Traffic job runs driven by stored task parameters, and passage-text loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import passages as pl
from flowlens.operators import traffic as ops
from flowlens.plans.reports import _warehouse
from flowlens.session import scratch_path
from flowlens.sources import files
from flowlens.sources.tables import read_table

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

AFTER_TEXT = "after_task_param"


def is_json(text: str) -> Column:
    """Whether a text is one complete JSON value: only then is a field that follows it in an object found."""
    framed = F.concat(F.lit('{"text":'), F.col(text), F.lit(f',"{AFTER_TEXT}":1}}'))
    return F.coalesce(F.get_json_object(framed, f"$.{AFTER_TEXT}") == "1", F.lit(False))


def task_settings(tasks: DataFrame) -> DataFrame:
    """Typed run settings from each task's JSON object of string arrays.

    Scalars are the first element of their array (NULL when absent, not an array, empty or
    the text is not JSON); lists are whole arrays in order.
    """
    p = F.when(is_json("task_param"), F.col("task_param"))

    def first(field: str):
        return F.get_json_object(p, f"$.{field}[0]")

    def whole(field: str):
        return F.from_json(F.get_json_object(p, f"$.{field}"), "array<string>")

    def as_date(c):
        return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))

    return tasks.select(
        "task_id", "task_name",
        as_date(first("startDate")).alias("start_date"), as_date(first("endDate")).alias("end_date"),
        first("topNum").try_cast("int").alias("top_num"), first("extractNum").try_cast("int").alias("extract_num"),
        first("roadFlow").alias("road_flow"),
        whole("cars").alias("cars"), whole("areas").alias("areas"),
        whole("monitorIdsA").alias("monitor_ids_a"), whole("monitorIdsB").alias("monitor_ids_b"),
    )


def resolve_task_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored task's JSON parameters as typed run settings."""
    return task_settings(read_table(spark, data_dir, "task_params"))


def _settings(spark: SparkSession, data_dir: str, task_id: int):
    """The one settings row of ``task_id`` (a single row reaches the driver)."""
    task = read_table(spark, data_dir, "task_params").where(F.col("task_id") == task_id)
    row = task_settings(task.where(is_json("task_param"))).first()
    if row is None:
        raise ValueError(f"task {task_id} is missing or its parameters are not JSON")
    return row


def _text(d):
    return d.isoformat() if d is not None else None


def _selected(spark: SparkSession, data_dir: str, s) -> DataFrame:
    return ops.passages_between(read_table(spark, data_dir, "passages"), _text(s.start_date), _text(s.end_date),
                                None, s.cars, s.areas)


def run_task(spark: SparkSession, data_dir: str, task_id: int) -> DataFrame:
    """Run the traffic job the task names with the task's parameters."""
    s = _settings(spark, data_dir, task_id)
    p = _selected(spark, data_dir, s)
    cameras = read_table(spark, data_dir, "cameras")
    name = (s.task_name or "").strip().lower()
    if name == "monitor health":
        return ops.monitor_health(ops.passages_between(read_table(spark, data_dir, "passages"), _text(s.start_date), _text(s.end_date)), cameras)
    if name == "busiest monitors":
        return ops.top_monitors(p, cameras, s.top_num or 3)
    if name == "speed ranking":
        return ops.top_speeding_monitors(p, s.top_num or 3)
    if name == "car collision":
        return ops.cars_in_both(p, s.monitor_ids_a or [], s.monitor_ids_b or [])
    if name == "car tracks":
        return ops.trajectories(p)
    if name == "route conversion":
        route = [r.strip() for r in (s.road_flow or "").split(",") if r.strip()]
        return ops.route_conversion(ops.route_prefix_counts(p, route)) if route else p.limit(0)
    if name == "area top roads":
        return ops.area_top_roads(ops.area_road_flow(ops.enrich_area(p, read_table(spark, data_dir, "areas"))), s.top_num or 3)
    if name == "car sample":
        return ops.stratified_car_sample(p, s.extract_num or 100, task_id)
    return p


def run_traffic_task(spark: SparkSession, data_dir: str, task_id: int = 2) -> DataFrame:
    """Run the traffic job stored task ``task_id`` names, with the task's parameters."""
    return run_task(spark, data_dir, task_id)


def monitor_health_report(spark: SparkSession, data_dir: str, task_id: int = 1, warehouse: str | None = None) -> DataFrame:
    """Camera health for a task's date range: per-monitor details and one-row totals are
    stored under the task id (replacing only that task's rows); returns the details."""
    s = _settings(spark, data_dir, task_id)
    p = ops.passages_between(read_table(spark, data_dir, "passages"), _text(s.start_date), _text(s.end_date))
    health = ops.monitor_health(p, read_table(spark, data_dir, "cameras")).withColumn("task_id", F.lit(task_id).cast("long"))
    base = _warehouse(spark, warehouse)
    details = files.materialize(health, scratch_path(spark, "health"))
    files.write_partitioned(details, f"{base}/monitor_health", ["task_id"])
    totals = ops.health_totals(details).withColumn("task_id", F.lit(task_id).cast("long"))
    files.write_partitioned(totals, f"{base}/monitor_health_totals", ["task_id"])
    stored = spark.read.parquet(f"{base}/monitor_health").where(F.col("task_id") == task_id)
    return stored.select(F.col("task_id").cast("long"), "monitor_id", "registered", "working", "silent", "silent_camera_ids",
                         "strays", "is_normal")


def load_road_flow_days(spark: SparkSession, data_dir: str, warehouse: str) -> None:
    """Store the area-road flow of every logged date in table ``road_flow_days``; a date loaded again replaces only its own."""
    enriched = ops.enrich_area(read_table(spark, data_dir, "passages"), read_table(spark, data_dir, "areas"))
    files.write_partitioned(ops.daily_road_flow(enriched), f"{warehouse}/road_flow_days", ["date"])


def road_flow_of_tasks(settings: DataFrame, days: DataFrame) -> DataFrame:
    """Area-road flow over each task's date range, both ends included, from stored single days.

    Tasks without two dates in order get no rows.
    """
    dates = days.select("date").distinct()
    wanted = settings.join(F.broadcast(dates), F.col("date").between(F.col("start_date").cast("string"), F.col("end_date").cast("string")))
    return ops.summed_road_flow(days.join(wanted.select("task_id", "date"), "date"), ["task_id", "area_name", "road_id"])


def task_road_flow(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Area-road flow for every task's own date range, added up from single-day reports that are stored first."""
    base = _warehouse(spark, warehouse)
    load_road_flow_days(spark, data_dir, base)
    days = files.read_if_exists(spark, f"{base}/road_flow_days", ops.DAY_FLOW_SCHEMA)
    return road_flow_of_tasks(resolve_task_params(spark, data_dir), days)


def load_passage_lines(spark: SparkSession, data_dir: str, warehouse: str | None = None, load: str = "feed") -> DataFrame:
    """Load the feed's text lines into the typed passage table, keeping rejected lines apart
    with a reason; returns the accepted rows.

    Both tables are partitioned by ``load`` (the name of the delivery), passages also by date.
    Running a load again replaces its own rows only, so later deliveries add to a date.
    """
    lines = read_table(spark, data_dir, "passage_feed").select("value")
    base = _warehouse(spark, warehouse)
    classified = files.materialize(pl.classify_lines(lines), scratch_path(spark, "passage_lines"))
    accepted = classified.where(F.col("reason").isNull()).select(*pl.PASSAGE_COLUMNS)
    rejected = classified.where(F.col("reason").isNotNull()).select(F.col("value").alias("line"), "reason")
    accepted.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(f"{base}/passages/load={load}")
    rejected.write.mode("overwrite").parquet(f"{base}/passage_rejects/load={load}")
    return accepted


def normalize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed message read leniently, so that malformed ones keep what is readable."""
    return pl.normalized_fields(read_table(spark, data_dir, "passage_feed"))


# ---- Reference SQL (DuckDB) over the same tables, used by the tests ------------------------
def _first_sql(field: str) -> str:
    return f"CASE WHEN json_valid(task_param) THEN json_extract_string(task_param, '$.{field}[0]') END"


def _whole_sql(field: str) -> str:
    return (f"CASE WHEN json_valid(task_param) AND json_type(task_param, '$.{field}') = 'ARRAY' "
            f"THEN CAST(json_extract(task_param, '$.{field}') AS VARCHAR[]) END")


def _int_sql(text: str) -> str:
    return rf"CASE WHEN regexp_full_match(trim({text}), '[+-]?\d+') THEN TRY_CAST({text} AS INTEGER) END"


def _date_sql(field: str) -> str:
    first = _first_sql(field)
    return rf"CASE WHEN regexp_full_match({first}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST({first} AS DATE) END"


RESOLVE_TASK_PARAMS_SQL = f"""SELECT task_id, task_name, {_date_sql('startDate')} AS start_date, {_date_sql('endDate')} AS end_date,
  {_int_sql(_first_sql('topNum'))} AS top_num, {_int_sql(_first_sql('extractNum'))} AS extract_num,
  {_first_sql('roadFlow')} AS road_flow, {_whole_sql('cars')} AS cars, {_whole_sql('areas')} AS areas,
  {_whole_sql('monitorIdsA')} AS monitor_ids_a, {_whole_sql('monitorIdsB')} AS monitor_ids_b
FROM task_params"""

TASK_ROAD_FLOW_SQL = f"""WITH t AS (SELECT task_id, start_date, end_date FROM ({RESOLVE_TASK_PARAMS_SQL})),
m AS (SELECT task_id, area_name, road_id, monitor_id, count(*) AS n FROM passages JOIN areas USING (area_id)
  JOIN t ON date BETWEEN CAST(start_date AS VARCHAR) AND CAST(end_date AS VARCHAR) GROUP BY ALL)
SELECT task_id, area_name, road_id, CAST(sum(n) AS BIGINT) AS car_count, string_agg(monitor_id || '=' || n, '|' ORDER BY monitor_id) AS monitor_infos
FROM m GROUP BY task_id, area_name, road_id"""
