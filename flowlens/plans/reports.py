"""Daily report jobs: KPI tables upserted into stored report tables with surrogate ids,
the date dimension, partitioned event storage and text export.

Stored tables live below a ``warehouse`` folder passed by the caller; when none is given a
fresh folder under the session's checkpoint root is used (a first run on empty tables).
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import kpis
from flowlens.operators import reports as ops
from flowlens.operators import visitors
from flowlens.plans import traffic, weblog
from flowlens.session import scratch_path
from flowlens.sources import files
from flowlens.sources.tables import read_table

DIMENSION_SCHEMA = "dimension string, natural_key string, id bigint"
# Report dates are day-grain members of the date dimension, keyed like its rows: "day|yyyy-MM-dd".
DATE_GRAIN_COLUMN = "_date_type"
REPORT_DATE = ["_date_type", "event_date"]
DEPTH_KEYS = ("event_date", "platform", "kpi_id")
USER_KEYS = ("event_date", "platform")
BROWSER_KEYS = ("event_date", "platform", "browser", "browser_version")
USER_MEASURES = ("new_install_users", "active_users", "new_members", "active_members", "sessions", "sessions_length")
BROWSER_MEASURES = USER_MEASURES + ("pv",)


def _run_date(run_date: str | None) -> str:
    return run_date or dt.date.today().isoformat()


def _warehouse(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or scratch_path(spark, "warehouse")


def _natural_key(cols: list[str]) -> Column:
    """Key columns as one text, joined by ``|``. A bar inside one of several parts is escaped, so that no two keys meet."""
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws("|", *[F.replace(F.col(c).cast("string"), F.lit("|"), F.lit("\\|")) for c in cols])


def _natural_keys(df: DataFrame, dims: dict[str, list[str]]) -> DataFrame:
    """(dimension, natural_key) rows for the given dimension -> key columns mapping, from one pass over ``df``."""
    keys = F.array(*[F.struct(F.lit(name).alias("dimension"), _natural_key(cols).alias("natural_key")) for name, cols in dims.items()])
    return df.select(F.inline(keys)).distinct()


def resolve_ids(keys: DataFrame, base: str) -> DataFrame:
    """Extend the dimension table at ``base`` with ``keys`` and publish it; returns the table."""
    return files.update(keys.sparkSession, base, DIMENSION_SCHEMA, lambda existing: ops.assign_ids(keys, existing))


def _with_ids(df: DataFrame, dims: DataFrame, mapping: dict[str, list[str]]) -> DataFrame:
    out = df
    for name, cols in mapping.items():
        d = dims.where(F.col("dimension") == name).select(F.col("natural_key").alias(f"_{name}_key"), F.col("id").alias(f"{name}_dimension_id"))
        out = out.withColumn(f"_{name}_key", _natural_key(cols)).join(d, f"_{name}_key", "left").drop(f"_{name}_key")
    return out


def store_report(report: DataFrame, warehouse: str, table: str, dim_map: dict[str, list[str]], keys, measures,
                  run_date: str, all_measures=None) -> DataFrame:
    """Upsert ``report`` into the stored table, which holds the surrogate ids beside the
    natural keys they stand for; returns the stored rows by natural key.

    ``all_measures`` are the table's, if the report has only some of them.
    """
    all_measures = all_measures or measures
    # Its keys and its measures are read apart, so it is computed once and kept.
    report = files.materialize(report, scratch_path(report.sparkSession, "report")).withColumn(DATE_GRAIN_COLUMN, F.lit("day"))
    dims = resolve_ids(_natural_keys(report, dim_map), f"{warehouse}/dimensions")
    id_cols = [f"{d}_dimension_id" for d in dim_map]
    schema = ", ".join([f"{c} bigint" for c in id_cols] + [f"{c} {report.schema[c].dataType.simpleString()}" for c in keys]
                       + [f"{m} bigint" for m in all_measures] + ["created date"])
    updates = _with_ids(report, dims, dim_map).select(*id_cols, *keys, *measures)
    stored = upsert_into(updates, f"{warehouse}/{table}", [*id_cols, *keys], measures, run_date, schema)
    return stored.select(*keys, *all_measures, "created")


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table written once under the checkpoint root, shared by a job's KPIs."""
    return files.materialize(weblog.events(spark, data_dir), scratch_path(spark, "events"))


def view_depth_rows(events: DataFrame) -> DataFrame:
    return kpis.view_depth(events, "u_ud", kpis.KPI_VIEW_DEPTH_USERS).unionByName(
        kpis.view_depth(events, "u_sd", kpis.KPI_VIEW_DEPTH_SESSIONS))


def view_depth_report(spark: SparkSession, data_dir: str, run_date: str | None = None, warehouse: str | None = None) -> DataFrame:
    """View-depth rows (visitors, KPI 5; sessions, KPI 6) upserted into ``stats_view_depth``."""
    report = view_depth_rows(stored_events(spark, data_dir))
    return store_report(report, _warehouse(spark, warehouse), "stats_view_depth",
                         {"date": REPORT_DATE, "platform": ["platform"]}, DEPTH_KEYS, kpis.DEPTH_COLUMNS, _run_date(run_date))


def user_report_rows(events: DataFrame, members: DataFrame) -> DataFrame:
    frames = [kpis.new_users(events), kpis.active_users(events), kpis.new_members(events, members),
              kpis.active_members(events), kpis.sessions(events)]
    return ops.combine_measures(frames, USER_KEYS, USER_MEASURES)


def browser_report_rows(events: DataFrame, members: DataFrame) -> DataFrame:
    frames = [kpis.new_users(events, True), kpis.active_users(events, True), kpis.new_members(events, members, True),
              kpis.active_members(events, True), kpis.sessions(events, True), kpis.page_views(events)]
    return ops.combine_measures(frames, BROWSER_KEYS, BROWSER_MEASURES)


def stats_user_report(spark: SparkSession, data_dir: str, run_date: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Six user, member and session KPIs per day and platform in ``stats_user``."""
    report = user_report_rows(stored_events(spark, data_dir), read_table(spark, data_dir, "members"))
    return store_report(report, _warehouse(spark, warehouse), "stats_user",
                         {"date": REPORT_DATE, "platform": ["platform"]}, USER_KEYS, USER_MEASURES, _run_date(run_date))


def stats_browser_report(spark: SparkSession, data_dir: str, run_date: str | None = None, warehouse: str | None = None) -> DataFrame:
    """User, member, session and page-view KPIs per day, platform and browser in ``stats_device_browser``."""
    report = browser_report_rows(stored_events(spark, data_dir), read_table(spark, data_dir, "members"))
    return store_report(report, _warehouse(spark, warehouse), "stats_device_browser",
                         {"date": REPORT_DATE, "platform": ["platform"], "browser": ["browser", "browser_version"]},
                         BROWSER_KEYS, BROWSER_MEASURES, _run_date(run_date))


def upsert_into(updates: DataFrame, base: str, keys, columns, run_date: str, schema: str) -> DataFrame:
    """Merge ``updates`` into the current snapshot at ``base`` (only ``columns`` change), publish
    the merged snapshot as current and return it."""
    return files.update(updates.sparkSession, base, schema,
                        lambda target: ops.upsert_columns(target, updates, list(keys), list(columns), run_date))


def load_visitor_days(events: DataFrame, warehouse: str) -> None:
    """Number the new visitors of ``events`` in table ``visitor_numbers`` and store each day's visitors in ``visitor_days``.

    A day loaded again replaces only its own visitors; a visitor keeps the first number.
    """
    spark, numbers = events.sparkSession, f"{warehouse}/visitor_numbers"

    def known() -> DataFrame:
        table = files.read_if_exists(spark, numbers, visitors.NUMBERS_SCHEMA)
        return spark.createDataFrame([], visitors.NUMBERS_SCHEMA) if table is None else table

    visitors.new_numbers(events, known()).write.mode("append").parquet(numbers)
    files.write_partitioned(visitors.visitor_days(events, known()), f"{warehouse}/visitor_days", ["event_date"])


def period_active_users(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Distinct visitors of every week, month, quarter and year, counted from the stored visitors of single days."""
    base = _warehouse(spark, warehouse)
    load_visitor_days(files.materialize(weblog.visits_by_day(spark, data_dir), scratch_path(spark, "visits")), base)
    return visitors.period_active_users(spark.read.schema(visitors.DAYS_SCHEMA).parquet(f"{base}/visitor_days"))


STATS_INBOUND_KEYS = ("event_date", "platform", "source_id")
STATS_INBOUND_MEASURES = ("active_users", "sessions", "bounce_sessions")


def load_inbound(report: DataFrame, warehouse: str, run_date: str | None = None) -> DataFrame:
    """Upsert the referrer measures that ``report`` has into ``stats_inbound``, leaving the others; returns the table."""
    measures = [m for m in STATS_INBOUND_MEASURES if m in report.columns]
    stored = store_report(report, warehouse, "stats_inbound", {"date": REPORT_DATE, "platform": ["platform"]}, STATS_INBOUND_KEYS, measures,
                           _run_date(run_date), STATS_INBOUND_MEASURES)
    return stored.fillna(0, list(STATS_INBOUND_MEASURES))


def stats_inbound_report(spark: SparkSession, data_dir: str, run_date: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Visitors, sessions and bounces per day, platform and referrer source in ``stats_inbound``."""
    base = _warehouse(spark, warehouse)
    events, sources = stored_events(spark, data_dir), read_table(spark, data_dir, "inbound_sources")
    load_inbound(kpis.inbound_stats(events, sources, weblog.OWN_HOSTS), base, run_date)
    return load_inbound(kpis.inbound_bounces(events, sources, weblog.OWN_HOSTS), base, run_date)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows at year, quarter, month, week and day grain for the days with events."""
    return ops.date_dimension(weblog.events(spark, data_dir).select("event_date"))


def dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys of every report dimension: platform, browser, date, KPI and location."""
    events = stored_events(spark, data_dir)
    members = read_table(spark, data_dir, "members")
    users = user_report_rows(events, members)
    browsers = browser_report_rows(events, members)
    depth = view_depth_rows(events)
    location = kpis.location_stats(events)
    dates = ops.date_dimension(events.select("event_date"))
    parts = [
        _natural_keys(users, {"platform": ["platform"]}),
        _natural_keys(browsers, {"platform": ["platform"], "browser": ["browser", "browser_version"]}),
        _natural_keys(depth, {"platform": ["platform"], "kpi": ["kpi_id"]}),
        _natural_keys(location, {"platform": ["platform"], "location": ["country", "province", "city"]}),
        _natural_keys(dates, {"date": ["type", "calendar"]}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def resolve_dimension_ids(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stable surrogate ids for every dimension value in the reports, stored and extended per run."""
    return resolve_ids(dimension_keys(spark, data_dir), f"{_warehouse(spark, warehouse)}/dimensions")


# ``first_seen`` is the day on which a run added the member; NULL for those registered before.
REGISTER_SCHEMA = "member_id string, created date, last_visit_date date, first_seen date"


def stored_register(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """The stored member register, which starts as the ``members`` table."""
    base = f"{warehouse}/member_info"
    if files.current_version(spark, base) is None:
        files.publish(read_table(spark, data_dir, "members").select("member_id", "created", "last_visit_date"), base, after=0)
    return files.read_current(spark, base, REGISTER_SCHEMA)


def advance_register(events: DataFrame, warehouse: str) -> DataFrame:
    """Add the members of ``events`` to the stored register and move the last visits on; returns the register."""
    def advanced(known: DataFrame) -> DataFrame:
        before = known.select("member_id", "first_seen", F.lit(True).alias("_known"))
        return kpis.member_register_update(events, known).join(before, "member_id", "left").withColumn(
            "first_seen", F.when(F.col("_known"), F.col("first_seen")).otherwise(F.col("created"))).drop("_known")

    return files.update(events.sparkSession, f"{warehouse}/member_info", REGISTER_SCHEMA, advanced)


def member_register(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish the advanced member register as the current ``member_info`` table and return it.

    A run starts from the register that the last one published; the first starts from the
    ``members`` table.
    """
    base = _warehouse(spark, warehouse)
    stored_register(spark, data_dir, base)
    return advance_register(weblog.member_days(spark, data_dir), base).drop("first_seen")


LOCATION_KEYS = ("event_date", "platform", "country", "province", "city")
LOCATION_MEASURES = ("active_users", "sessions", "bounce_sessions")
HOURLY_KEYS = ("event_date", "platform", "kpi")
NIGHTLY_FIGURES = (*USER_MEASURES, "page_views", "external_sessions", "one_page_sessions", "peak_hour_users")


def nightly_web_run(spark: SparkSession, data_dir: str, run_date: str | None = None, warehouse: str | None = None, day: str | None = None) -> DataFrame:
    """The whole nightly run: log lines to stored events, the six report tables and the member register.

    Returns the headline figures of each stored day. With ``day`` only that day is loaded. A run may
    be repeated: a member counts as new on the day that first showed it, even once the register
    holds it. Of two runs at once, the later one fails with ``files.VersionTaken`` and can be repeated.
    """
    base, run_date = _warehouse(spark, warehouse), _run_date(run_date)
    events = weblog.ingest_access_log(spark, data_dir, base, day)
    first_day = F.lit(day or events.agg(F.min("event_date")).first()[0]).cast("date")
    known = stored_register(spark, data_dir, base).where(F.col("first_seen").isNull() | (F.col("first_seen") < first_day))
    sources = read_table(spark, data_dir, "inbound_sources")
    by_platform = {"date": REPORT_DATE, "platform": ["platform"]}

    users = store_report(user_report_rows(events, known), base, "stats_user", by_platform, USER_KEYS, USER_MEASURES, run_date)
    browsers = store_report(browser_report_rows(events, known), base, "stats_device_browser",
                            {**by_platform, "browser": ["browser", "browser_version"]}, BROWSER_KEYS, BROWSER_MEASURES, run_date)
    load_inbound(kpis.inbound_stats(events, sources, weblog.OWN_HOSTS), base, run_date)
    inbound = load_inbound(kpis.inbound_bounces(events, sources, weblog.OWN_HOSTS), base, run_date)
    depth = store_report(view_depth_rows(events), base, "stats_view_depth", by_platform, DEPTH_KEYS, kpis.DEPTH_COLUMNS, run_date)
    store_report(kpis.location_stats(events), base, "stats_device_location",
                 {**by_platform, "location": ["country", "province", "city"]}, LOCATION_KEYS, LOCATION_MEASURES, run_date)
    hours = kpis.hourly_active_users(events).unionByName(kpis.hourly_sessions(events)).unionByName(kpis.hourly_session_length(events))
    hourly = store_report(hours, base, "stats_hourly", {**by_platform, "kpi": ["kpi"]}, HOURLY_KEYS, kpis.HOUR_COLUMNS, run_date)
    advance_register(events, base)

    views = browsers.where("browser_version = 'all'").groupBy("event_date", "platform").agg(F.sum("pv").alias("page_views"))
    figures = [users, views, inbound.where(F.col("source_id") == kpis.ALL_SOURCE).withColumnRenamed("sessions", "external_sessions").drop("active_users"),
               depth.where(F.col("kpi_id") == kpis.KPI_VIEW_DEPTH_SESSIONS).withColumnRenamed("pv1", "one_page_sessions"),
               hourly.where("kpi = 'hourly_active_user'").withColumn("peak_hour_users", F.greatest(*kpis.HOUR_COLUMNS))]
    return ops.combine_measures([f.where(F.col("platform") == kpis.ALL) for f in figures], ["event_date"], NIGHTLY_FIGURES)


def load_daily_partitions(spark: SparkSession, data_dir: str, day: str = "2026-03-10", warehouse: str | None = None) -> DataFrame:
    """Store the events of ``day`` as its year/month/day partition, replacing only that one, and read it back."""
    d = dt.date.fromisoformat(day)
    path = f"{_warehouse(spark, warehouse)}/events_by_day"
    loaded = weblog.events(spark, data_dir).where(F.col("event_date") == d)
    loaded.write.mode("overwrite").parquet(f"{path}/year={d.year}/month={d.month}/day={d.day}")
    back = spark.read.schema(loaded.schema.add("year", "integer").add("month", "integer").add("day", "integer")).parquet(path)
    back = back.where((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))
    return back.select("row_key", "s_time", "en", "u_ud", "year", "month", "day")


def export_delimited(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Export area top roads as tab-separated lines into ``target`` (replaced) and read them back."""
    path = target or scratch_path(spark, "export")
    rows = traffic.area_top_roads(spark, data_dir).select("area_name", "rank", "road_id", "car_count", "monitor_infos", "flow_level")
    files.write_delimited(rows, path, "\t")
    return spark.read.text(path)


# ---- Reference SQL (DuckDB) over the same tables, used by the tests ------------------------

PERIOD_ACTIVE_USERS_SQL = f"""WITH e AS (SELECT event_date, platform, u_ud FROM ({weblog.EVENTS_SQL})),
g AS (SELECT event_date, platform, u_ud FROM e WHERE platform != 'all' UNION SELECT event_date, 'all', u_ud FROM e),
p AS (SELECT *, unnest([{{'type': 'week', 'calendar': event_date - CAST(dayofweek(event_date) AS INT)}},
  {{'type': 'month', 'calendar': CAST(date_trunc('month', event_date) AS DATE)}}, {{'type': 'season', 'calendar': CAST(date_trunc('quarter', event_date) AS DATE)}},
  {{'type': 'year', 'calendar': CAST(date_trunc('year', event_date) AS DATE)}}], recursive := true) FROM g)
SELECT type, calendar, platform, count(DISTINCT u_ud) AS active_users, count(DISTINCT (event_date, u_ud)) FILTER (WHERE u_ud IS NOT NULL) AS user_days
FROM p GROUP BY type, calendar, platform"""

STATS_INBOUND_REPORT_SQL = f"""SELECT event_date, platform, source_id, coalesce(active_users, 0) AS active_users, coalesce(sessions, 0) AS sessions,
  coalesce(bounce_sessions, 0) AS bounce_sessions, DATE '2026-03-16' AS created
FROM ({weblog.INBOUND_STATS_SQL}) FULL JOIN ({weblog.INBOUND_BOUNCES_SQL}) USING (event_date, platform, source_id)"""
