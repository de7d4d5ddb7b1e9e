"""Web clickstream jobs: the collector-log ETL and the daily KPI reports built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.ip import number_to_ip
from flowlens.functions.time import millis_to_date
from flowlens.operators import kpis
from flowlens.operators import visits
from flowlens.operators import weblog as etl
from flowlens.session import scratch_path
from flowlens.sources import files
from flowlens.sources.tables import read_table

OWN_HOSTS = ("shop.lumora.example",)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def _ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_ranges")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored event table as the ETL produces it from the raw lines."""
    return etl.ingest_events(_lines(spark, data_dir), _ranges(spark, data_dir))


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events without their locations, for reports that need none."""
    return etl.ingest_events(_lines(spark, data_dir), None)


def visits_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, platform and visitor of every event."""
    return _clean(spark, data_dir).select(millis_to_date(F.col("s_time")).alias("event_date"), "pl", "u_ud")


def _shared(frame: DataFrame) -> DataFrame:
    """``frame`` written once, for reports that read their events twice."""
    return files.materialize(frame, scratch_path(frame.sparkSession, "events"))


# ---- ETL steps -------------------------------------------------------------------------

def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted collector lines as address, server time (epoch ms) and query text."""
    return etl.parse_access_log(_lines(spark, data_dir))


def decode_query_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded key/value pairs of each accepted line's query string."""
    return etl.decode_query_params(etl.parse_access_log(_lines(spark, data_dir)))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.clean_events(etl.parse_access_log(_lines(spark, data_dir)))


def clean_events(spark: SparkSession, data_dir: str, warehouse: str | None = None, load: str = "all") -> DataFrame:
    """Typed events of the six known event codes, with custom kv_ attributes as a map.

    All other lines are stored with the reason below ``warehouse``, replacing those of an
    earlier run of the same ``load``.
    """
    typed = _shared(etl.typed_lines(_lines(spark, data_dir)))
    _keep_rejects(typed, warehouse or scratch_path(spark, "warehouse"), load)
    return etl.accepted_events(typed).drop(etl.USER_AGENT_FIELD)


def _keep_rejects(typed: DataFrame, warehouse: str, load: str) -> None:
    typed.where("reason is not null").select("line", "reason").write.mode("overwrite").parquet(f"{warehouse}/rejected_lines/load={load}")


def key_and_merge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store row keys of events, with events sharing a key merged and counted."""
    merged = etl.key_and_merge_events(_clean(spark, data_dir))
    return merged.select("row_key", "s_time", "u_ud", "u_mid", "en", "n_merged")


def etl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input, unparsed, bad-event, accepted and output record counts of one ETL run."""
    return etl.audit_counts(etl.typed_lines(_lines(spark, data_dir)))


def ingest_access_log(spark: SparkSession, data_dir: str, warehouse: str | None = None, day: str | None = None) -> DataFrame:
    """The whole log ETL: cleaned, merged, keyed, located and agent-labelled events.

    Stores them below ``warehouse`` as table ``events`` by ``event_date``, with the rejected
    lines and the audit counts of the run beside them, and returns the stored events. A run
    replaces only the days it has events of; with ``day`` it is only that one.
    """
    base, load = warehouse or scratch_path(spark, "warehouse"), day or "all"
    typed = _shared(etl.typed_lines(_lines(spark, data_dir)))
    _keep_rejects(typed, base, load)
    etl.audit_counts(typed).write.mode("overwrite").parquet(f"{base}/etl_audit/load={load}")
    loaded = etl.finish_events(etl.accepted_events(typed), _ranges(spark, data_dir), details=True)
    files.write_partitioned(loaded.where(F.col("event_date") == day) if day else loaded, f"{base}/events", ["event_date"])
    stored = files.read_if_exists(spark, f"{base}/events", loaded.schema)
    stored = loaded.limit(0) if stored is None else stored
    return (stored.where(F.col("event_date") == day) if day else stored).select(*etl.EVENT_COLUMNS)


def enrich_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent labels for every distinct agent text seen in accepted events, with its event count."""
    ev = etl.clean_events(etl.parse_access_log(_lines(spark, data_dir)), keep_user_agent=True)
    agents = ev.groupBy(etl.USER_AGENT_FIELD).agg(F.count(F.lit(1)).alias("events"))
    return etl.enrich_user_agent(agents).select(
        F.col(etl.USER_AGENT_FIELD).alias("user_agent"), "browser", "browser_v", "os", "os_v", "events")


def enrich_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country, province and city of each address range's place text."""
    return etl.enrich_region(_ranges(spark, data_dir))


def ip_range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event address placed in its address range, with location, carrier and region."""
    ev = _clean(spark, data_dir).select("s_time", "ip")
    return etl.ip_range_lookup(ev, _ranges(spark, data_dir)).select(
        "s_time", "ip", "ip_number", "location", "area", "country", "province", "city")


def ip_number_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range ends converted to dotted addresses and back."""
    from flowlens.functions.ip import ip_to_number
    r = _ranges(spark, data_dir).select("begin_ip", number_to_ip(F.col("begin_ip")).alias("begin_text"),
                                        number_to_ip(F.col("end_ip")).alias("end_text"))
    return r.withColumn("begin_back", ip_to_number(F.col("begin_text")))


def search_ip_ranges(spark: SparkSession, data_dir: str, text: str = "自治区") -> DataFrame:
    """Address ranges whose place or carrier text contains a search string."""
    r = _ranges(spark, data_dir)
    hit = F.col("location").contains(text) | F.col("area").contains(text)
    return r.where(hit).select("begin_ip", "end_ip", number_to_ip(F.col("begin_ip")).alias("begin_text"),
                               number_to_ip(F.col("end_ip")).alias("end_text"), "location", "area")


def extract_custom_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event and custom kv_ attribute."""
    return etl.custom_attributes(_clean(spark, data_dir))


def referrer_host(spark: SparkSession, data_dir: str, own_hosts=OWN_HOSTS) -> DataFrame:
    """Referrer hosts of page views, flagged when they are the site's own."""
    return etl.referrer_hosts(_clean(spark, data_dir), own_hosts)


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events as wide-column cells: one per non-blank column and custom attribute."""
    return etl.rows_to_cells(events(spark, data_dir))


def events_between(spark: SparkSession, data_dir: str, start: str = "2026-03-09 00:00:00",
                   end: str = "2026-03-10 00:00:00") -> DataFrame:
    """Events with start <= s_time < end (UTC), pruned on the event day first."""
    first, last = (dt.datetime.fromisoformat(x).replace(tzinfo=dt.timezone.utc) for x in (start, end))
    lo, hi = (int(x.timestamp() * 1000) for x in (first, last))
    pruned = _visits(spark, data_dir).where(F.col("event_date").between(first.date(), last.date()))
    return pruned.where((F.col("s_time") >= lo) & (F.col("s_time") < hi)).select("row_key", "s_time", "en", "u_ud", "u_sd", "pl")


# ---- KPIs ------------------------------------------------------------------------------

def order_flow(spark, data_dir):
    """Daily distinct orders, payments and refunds with the summed order amount, per platform and currency."""
    return kpis.order_flow(etl.ingest_events(_lines(spark, data_dir), None, details=True))


def custom_event_counts(spark, data_dir):
    """Daily custom events and durations per platform, category and action."""
    return kpis.custom_event_counts(etl.ingest_events(_lines(spark, data_dir), None, details=True))


def new_users(spark, data_dir):
    """Daily distinct visitors with a launch event, per platform and over all platforms."""
    return kpis.new_users(_visits(spark, data_dir))


def new_users_by_browser(spark, data_dir):
    """Daily new visitors per platform, browser and browser version."""
    return kpis.new_users(_visits(spark, data_dir), by_browser=True)


def active_users(spark, data_dir):
    """Daily distinct active visitors per platform and over all platforms."""
    return kpis.active_users(_visits(spark, data_dir))


def active_users_by_browser(spark, data_dir):
    """Daily distinct active visitors per platform, browser and browser version."""
    return kpis.active_users(_visits(spark, data_dir), by_browser=True)


def active_members(spark, data_dir):
    """Daily distinct valid member ids per platform and over all platforms."""
    return kpis.active_members(_visits(spark, data_dir))


def active_members_by_browser(spark, data_dir):
    """Daily distinct valid member ids per platform, browser and browser version."""
    return kpis.active_members(_visits(spark, data_dir), by_browser=True)


def new_members(spark, data_dir):
    """Members absent from the register, counted on their first day, per platform."""
    return kpis.new_members(_shared(_visits(spark, data_dir)), read_table(spark, data_dir, "members"))


def new_members_by_browser(spark, data_dir):
    """New members on their first day per platform, browser and browser version."""
    return kpis.new_members(_shared(_visits(spark, data_dir)), read_table(spark, data_dir, "members"), by_browser=True)


def member_days(spark, data_dir):
    """The days on which each member id is seen in the log."""
    return _clean(spark, data_dir).select(millis_to_date(F.col("s_time")).alias("event_date"), "u_mid").distinct()


def member_register_update(spark, data_dir):
    """The ``members`` table after the visits in the log."""
    return kpis.member_register_update(member_days(spark, data_dir), read_table(spark, data_dir, "members"))


def sessions(spark, data_dir):
    """Daily session count and summed session length per platform and over all platforms."""
    return kpis.sessions(_visits(spark, data_dir))


def sessions_by_browser(spark, data_dir):
    """Daily session count and summed length per platform, browser and browser version."""
    return kpis.sessions(_visits(spark, data_dir), by_browser=True)


def page_views(spark, data_dir):
    """Daily page-view events per platform, browser and browser version."""
    return kpis.page_views(_visits(spark, data_dir))


def hourly_active_users(spark, data_dir):
    """Distinct visitors per UTC hour of each day, as 24 hour columns per platform."""
    return kpis.hourly_active_users(_visits(spark, data_dir))


def hourly_sessions(spark, data_dir):
    """Distinct sessions per UTC hour of each day, as 24 hour columns per platform."""
    return kpis.hourly_sessions(_visits(spark, data_dir))


def hourly_session_length(spark, data_dir):
    """Summed in-hour session spans per UTC hour of each day, as 24 hour columns per platform."""
    return kpis.hourly_session_length(_visits(spark, data_dir))


def location_stats(spark, data_dir):
    """Daily visitors, sessions and bounced sessions per platform and location level."""
    return kpis.location_stats(_shared(events(spark, data_dir)))


def inbound_stats(spark, data_dir, own_hosts=OWN_HOSTS):
    """Daily visitors and sessions per external referrer source."""
    return kpis.inbound_stats(_visits(spark, data_dir), read_table(spark, data_dir, "inbound_sources"), own_hosts)


def inbound_bounces(spark, data_dir, own_hosts=OWN_HOSTS):
    """Daily one-page sessions credited to their first external referrer source."""
    return kpis.inbound_bounces(_shared(_visits(spark, data_dir)), read_table(spark, data_dir, "inbound_sources"), own_hosts)


def view_depth_users(spark, data_dir):
    """Visitors per day and platform bucketed by pages viewed."""
    return kpis.view_depth(_visits(spark, data_dir), "u_ud", kpis.KPI_VIEW_DEPTH_USERS)


def view_depth_sessions(spark, data_dir):
    """Sessions per day and platform bucketed by pages viewed."""
    return kpis.view_depth(_visits(spark, data_dir), "u_sd", kpis.KPI_VIEW_DEPTH_SESSIONS)


def purchase_funnel(spark, data_dir):
    """Daily sessions per platform that viewed a page, then requested an order, then paid."""
    return kpis.purchase_funnel(_visits(spark, data_dir))


def visitor_retention(spark, data_dir):
    """How many of each day's new visitors come back on each later day."""
    return kpis.visitor_retention(_shared(_visits(spark, data_dir).select("event_date", "u_ud", "en")))


def page_report(spark, data_dir):
    """Daily report per page: views, sessions, visits that begin and end there, and seconds spent."""
    return visits.page_report(_shared(visits.page_views_of_visits(_clean(spark, data_dir))))


def order_attribution(spark, data_dir, own_hosts=OWN_HOSTS):
    """Daily paid orders and their value per referrer source that last brought the buyer to the shop."""
    steps = _clean(spark, data_dir).where(F.col("en").isin("e_pv", "e_cs")).select("s_time", "en", "u_ud", "pl", "p_ref", "oid", "cua", "cut")
    no_agent = F.lit(None).cast("string")
    return visits.order_attribution(_shared(steps.withColumns({"browser": no_agent, "browser_v": no_agent})),
                                    read_table(spark, data_dir, "inbound_sources"), own_hosts)


def visitor_persons(spark, data_dir):
    """Visitor ids joined into persons through the member ids they share, to count people instead of browsers."""
    return visits.visitor_persons(_shared(_clean(spark, data_dir).select("u_ud", "u_mid").distinct()))


def rejected_log_lines(spark, data_dir):
    """The collector lines that give no event, each with the stage that rejected it and the reason."""
    rejected = etl.typed_lines(_lines(spark, data_dir)).where("reason is not null")
    stage = F.when(F.col("reason") == etl.BAD_EVENT, F.lit(etl.BAD_EVENT)).otherwise(F.lit("unparsed"))
    return rejected.select(F.col("line").alias("value"), stage.alias("stage"), "reason")


# ---- Reference SQL (DuckDB) over the same tables, used by the tests ------------------------
# White space trimmed around lines and treated as blank: space, tab, LF, VT, FF, CR.
WS_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def int_sql(text: str, sql_type: str = "BIGINT") -> str:
    """Integer text cast to ``sql_type``; NULL for anything else (DuckDB's cast would round decimals)."""
    return rf"CASE WHEN regexp_full_match(trim({text}), '[+-]?\d+') THEN TRY_CAST({text} AS {sql_type}) END"

PARSED_LINES_SQL = rf"""SELECT lid, f[1] AS ip,
  TRY_CAST(regexp_extract(f[2], '^(\d+)', 1) AS BIGINT) * 1000 + CAST(rpad(substr(regexp_extract(f[2], '^\d+\.?(\d*)$', 1), 1, 3), 3, '0') AS BIGINT) AS s_time,
  substr(f[4], strpos(f[4], '?') + 1) AS query
FROM (SELECT row_number() OVER () AS lid, string_split(trim(value, {WS_SQL}), '^A') AS f FROM access_log WHERE value IS NOT NULL)
WHERE len(f) = 4 AND strpos(f[4], '?') > 0 AND regexp_full_match(f[2], '\d+(\.\d+)?')
  AND TRY_CAST(regexp_extract(f[2], '^(\d+)', 1) AS BIGINT) <= {etl.LAST_SECOND}"""

PARSE_ACCESS_LOG_SQL = f"SELECT ip, s_time, query FROM ({PARSED_LINES_SQL})"

QUERY_PAIRS_SQL = f"""WITH p AS ({PARSED_LINES_SQL}),
x AS (SELECT lid, ip, s_time, i, string_split(query, '&')[i] AS piece FROM p, range(1, len(string_split(query, '&')) + 1) r(i)),
y AS (SELECT lid, ip, s_time, i, CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, 1, strpos(piece, '=') - 1) END AS key,
  CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, strpos(piece, '=') + 1) END AS raw FROM x),
z AS (SELECT lid, ip, s_time, i, key, url_decode(replace(raw, '+', ' ')) AS value FROM y
  WHERE raw IS NOT NULL AND regexp_full_match(raw, '([^%]|%[0-9A-Fa-f]{{2}})*'))
SELECT lid, ip, s_time, key, value FROM z WHERE trim(key, {WS_SQL}) <> '' AND trim(value, {WS_SQL}) <> ''
QUALIFY row_number() OVER (PARTITION BY lid, key ORDER BY i DESC) = 1"""

DECODE_QUERY_PARAMS_SQL = f"SELECT ip, s_time, key, value FROM ({QUERY_PAIRS_SQL})"

_FIELDS_SQL = ", ".join(f"max(value) FILTER (WHERE key = '{f}') AS \"{f}\"" for f in
                        ("en", "ver", "pl", "u_ud", "u_mid", "u_sd", "c_time", "l", "b_rst", "p_url", "p_ref", "tt", "oid", "on",
                         "cua", "cut", "pt", "ca", "ac", "du"))

CLEAN_EVENTS_SQL = f"""WITH p AS ({PARSED_LINES_SQL}), kv AS ({QUERY_PAIRS_SQL}),
w AS (SELECT lid, {_FIELDS_SQL},
  map_from_entries(coalesce(list({{'k': key, 'v': value}}) FILTER (WHERE starts_with(key, 'kv_')), [])) AS kv FROM kv GROUP BY lid)
SELECT p.ip, p.s_time, en, ver, pl, u_ud, u_mid, u_sd, {int_sql('c_time')} AS c_time, l, b_rst, p_url, p_ref, tt, oid, "on",
  cua, cut, pt, ca, ac, du, coalesce(kv, MAP {{}}) AS kv
FROM p LEFT JOIN w USING (lid) WHERE en IN ('e_l', 'e_pv', 'e_crt', 'e_cs', 'e_cr', 'e_e')"""

IP_NUMBER_SQL = r"""CASE WHEN regexp_full_match(ip, '(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})')
  AND CAST(regexp_extract(ip, '^(\d+)', 1) AS BIGINT) <= 255 AND CAST(regexp_extract(ip, '^\d+\.(\d+)', 1) AS BIGINT) <= 255
  AND CAST(regexp_extract(ip, '^\d+\.\d+\.(\d+)', 1) AS BIGINT) <= 255 AND CAST(regexp_extract(ip, '(\d+)$', 1) AS BIGINT) <= 255
  THEN CAST(regexp_extract(ip, '^(\d+)', 1) AS BIGINT) * 16777216 + CAST(regexp_extract(ip, '^\d+\.(\d+)', 1) AS BIGINT) * 65536
     + CAST(regexp_extract(ip, '^\d+\.\d+\.(\d+)', 1) AS BIGINT) * 256 + CAST(regexp_extract(ip, '(\d+)$', 1) AS BIGINT) END"""

REGIONS_SQL = """SELECT begin_ip, end_ip, location, area,
  CASE WHEN t = '局域网' OR pp <> '' OR t LIKE '%自治区%' OR t LIKE '%特别行政区%' OR pm <> '' THEN '中国' ELSE 'unknown' END AS country,
  CASE WHEN t = '局域网' THEN '上海市' WHEN pp <> '' THEN pp WHEN t LIKE '%自治区%' THEN regexp_extract(t, '^(.*?自治区)', 1)
       WHEN t LIKE '%特别行政区%' THEN regexp_extract(t, '^(.*?特别行政区)', 1) WHEN pm <> '' THEN pm ELSE 'unknown' END AS province,
  CASE WHEN t = '局域网' THEN 'unknown'
       WHEN pp <> '' THEN coalesce(nullif(regexp_extract(substr(t, length(pp) + 1), '^(.*?市)', 1), ''), 'unknown')
       WHEN t LIKE '%自治区%' THEN coalesce(nullif(regexp_extract(substr(t, length(regexp_extract(t, '^(.*?自治区)', 1)) + 1), '^(.*?市)', 1), ''), 'unknown')
       WHEN t LIKE '%特别行政区%' THEN 'unknown'
       WHEN pm <> '' THEN coalesce(nullif(regexp_extract(substr(t, length(pm) + 1), '^(.*?区)', 1), ''),
                                   nullif(regexp_extract(substr(t, length(pm) + 1), '^(.*?县)', 1), ''), 'unknown')
       ELSE 'unknown' END AS city
FROM (SELECT *, trim(location) AS t, regexp_extract(trim(location), '^(.+?省)', 1) AS pp,
  regexp_extract(trim(location), '^(.+?市)', 1) AS pm FROM ip_ranges)"""

ENRICH_REGION_SQL = f"SELECT begin_ip, end_ip, country, province, city FROM ({REGIONS_SQL})"

IP_RANGE_LOOKUP_SQL = f"""WITH e AS (SELECT s_time, ip, {IP_NUMBER_SQL} AS ip_number FROM ({CLEAN_EVENTS_SQL})), r AS ({REGIONS_SQL})
SELECT s_time, ip, ip_number, coalesce(r.location, 'unknown') AS location,
  coalesce(trim(regexp_replace(r.area, ' IPDB\\.EXAMPLE$', '')), 'unknown') AS area,
  coalesce(country, 'unknown') AS country, coalesce(province, 'unknown') AS province, coalesce(city, 'unknown') AS city
FROM e LEFT JOIN r ON e.ip_number BETWEEN r.begin_ip AND r.end_ip"""

IP_NUMBER_ROUNDTRIP_SQL = """SELECT begin_ip, begin_text, end_text,
  CAST(split_part(begin_text, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(begin_text, '.', 2) AS BIGINT) * 65536
  + CAST(split_part(begin_text, '.', 3) AS BIGINT) * 256 + CAST(split_part(begin_text, '.', 4) AS BIGINT) AS begin_back
FROM (SELECT begin_ip, concat_ws('.', begin_ip >> 24 & 255, begin_ip >> 16 & 255, begin_ip >> 8 & 255, begin_ip & 255) AS begin_text,
  concat_ws('.', end_ip >> 24 & 255, end_ip >> 16 & 255, end_ip >> 8 & 255, end_ip & 255) AS end_text FROM ip_ranges)"""

SEARCH_IP_RANGES_SQL = """SELECT begin_ip, end_ip, concat_ws('.', begin_ip >> 24 & 255, begin_ip >> 16 & 255, begin_ip >> 8 & 255, begin_ip & 255) AS begin_text,
  concat_ws('.', end_ip >> 24 & 255, end_ip >> 16 & 255, end_ip >> 8 & 255, end_ip & 255) AS end_text, location, area
FROM ip_ranges WHERE contains(location, '自治区') OR contains(area, '自治区')"""

EXTRACT_CUSTOM_ATTRIBUTES_SQL = f"""SELECT s_time, u_ud, en, e.key AS attr_key, e.value AS attr_value
FROM (SELECT s_time, u_ud, en, unnest(map_entries(kv)) AS e FROM ({CLEAN_EVENTS_SQL}))"""

HOST_SQL = r"nullif(lower(regexp_extract({url}, '^(?:[^:/?#]*://)?([^/?#:]*)', 1)), '')"

REFERRER_HOST_SQL = f"""SELECT s_time, u_sd, p_ref, {HOST_SQL.format(url='p_ref')} AS host,
  coalesce({HOST_SQL.format(url='p_ref')} IN ('shop.lumora.example'), false) AS is_own
FROM ({CLEAN_EVENTS_SQL}) WHERE en = 'e_pv'"""

# Stored events without agent labels: merged on (s_time, u_ud, u_mid, en) and placed by address.
EVENTS_SQL = f"""WITH c AS ({CLEAN_EVENTS_SQL}),
m AS (SELECT s_time, u_ud, u_mid, en, count(*) AS n_merged, max(ip) AS ip, max(pl) AS pl, max(u_sd) AS u_sd, max(p_url) AS p_url,
  max(p_ref) AS p_ref, max(oid) AS oid, max(cua) AS cua, max(cut) AS cut, max(ca) AS ca, max(ac) AS ac, max(du) AS du
  FROM c GROUP BY s_time, u_ud, u_mid, en),
r AS ({REGIONS_SQL}),
e AS (SELECT *, {IP_NUMBER_SQL} AS ip_number FROM m)
SELECT e.*, CAST(make_timestamp(s_time * 1000) AS DATE) AS event_date, hour(make_timestamp(s_time * 1000)) AS hour,
  coalesce(country, 'unknown') AS country, coalesce(province, 'unknown') AS province, coalesce(city, 'unknown') AS city,
  CASE WHEN pl IS NULL OR trim(pl, {WS_SQL}) = '' THEN 'unknown' ELSE pl END AS platform,
  CASE WHEN regexp_full_match(trim(u_mid), '[A-Za-z0-9]{{1,32}}') THEN trim(u_mid) END AS mid
FROM e LEFT JOIN r ON e.ip_number BETWEEN r.begin_ip AND r.end_ip"""

KEY_AND_MERGE_COUNTS_SQL = f"SELECT s_time, u_ud, u_mid, en, n_merged FROM ({EVENTS_SQL})"


def _platform_kpi_sql(measure: str, where: str = "TRUE") -> str:
    return f"""WITH e AS ({EVENTS_SQL})
SELECT event_date, CASE WHEN GROUPING(platform) = 1 THEN 'all' ELSE platform END AS platform, {measure}
FROM e WHERE {where} GROUP BY GROUPING SETS ((event_date, platform), (event_date))"""


NEW_USERS_SQL = _platform_kpi_sql("count(DISTINCT u_ud) AS new_install_users", "en = 'e_l'")
ACTIVE_USERS_SQL = _platform_kpi_sql("count(DISTINCT u_ud) AS active_users")
ACTIVE_MEMBERS_SQL = _platform_kpi_sql("count(DISTINCT mid) AS active_members", "mid IS NOT NULL")

NEW_MEMBERS_SQL = f"""WITH e AS ({EVENTS_SQL}),
f AS (SELECT * FROM e WHERE mid IS NOT NULL AND mid NOT IN (SELECT member_id FROM members)),
d AS (SELECT mid, min(event_date) AS first_day FROM f GROUP BY mid)
SELECT event_date, CASE WHEN GROUPING(platform) = 1 THEN 'all' ELSE platform END AS platform, count(DISTINCT mid) AS new_members
FROM f JOIN d USING (mid) WHERE event_date = first_day GROUP BY GROUPING SETS ((event_date, platform), (event_date))"""

MEMBER_REGISTER_UPDATE_SQL = f"""WITH e AS ({EVENTS_SQL}), s AS (SELECT mid AS member_id, min(event_date) AS f, max(event_date) AS l FROM e
  WHERE mid IS NOT NULL GROUP BY mid)
SELECT member_id, coalesce(m.created, s.f) AS created,
  CASE WHEN s.l IS NULL THEN m.last_visit_date ELSE greatest(coalesce(m.last_visit_date, s.l), s.l) END AS last_visit_date
FROM members m FULL OUTER JOIN s USING (member_id)"""

SESSIONS_SQL = f"""WITH e AS ({EVENTS_SQL}),
s AS (SELECT event_date, CASE WHEN GROUPING(platform) = 1 THEN 'all' ELSE platform END AS platform, u_sd,
  (max(s_time) - min(s_time)) // 1000 AS len FROM e WHERE u_sd IS NOT NULL
  GROUP BY GROUPING SETS ((event_date, platform, u_sd), (event_date, u_sd)))
SELECT event_date, platform, count(*) AS sessions, CAST(sum(len) AS BIGINT) AS sessions_length FROM s GROUP BY event_date, platform"""

_HOURS = range(24)


def _hourly_sql(kpi: str, measure: str, where: str = "TRUE") -> str:
    cols = ", ".join(f"{measure.format(h=h)} AS hour_{h:02d}" for h in _HOURS)
    return f"""WITH e AS ({EVENTS_SQL})
SELECT event_date, CASE WHEN GROUPING(platform) = 1 THEN 'all' ELSE platform END AS platform, '{kpi}' AS kpi, {cols}
FROM e WHERE {where} GROUP BY GROUPING SETS ((event_date, platform), (event_date))"""


HOURLY_ACTIVE_USERS_SQL = _hourly_sql("hourly_active_user", "count(DISTINCT u_ud) FILTER (WHERE hour = {h})")
HOURLY_SESSIONS_SQL = _hourly_sql("hourly_sessions", "count(DISTINCT u_sd) FILTER (WHERE hour = {h})")

HOURLY_SESSION_LENGTH_SQL = f"""WITH e AS ({EVENTS_SQL}),
s AS (SELECT event_date, CASE WHEN GROUPING(platform) = 1 THEN 'all' ELSE platform END AS platform, hour, u_sd,
  (max(s_time) - min(s_time)) // 1000 AS len FROM e WHERE u_sd IS NOT NULL
  GROUP BY GROUPING SETS ((event_date, platform, hour, u_sd), (event_date, hour, u_sd)))
SELECT event_date, platform, 'hourly_sessions_length' AS kpi,
  {", ".join(f"CAST(coalesce(sum(len) FILTER (WHERE hour = {h}), 0) AS BIGINT) AS hour_{h:02d}" for h in _HOURS)}
FROM s GROUP BY event_date, platform"""

LOCATION_STATS_SQL = f"""WITH e AS ({EVENTS_SQL}),
b AS (SELECT event_date, u_sd, count(*) FILTER (WHERE en = 'e_pv') = 1 AS bounced FROM e WHERE u_sd IS NOT NULL GROUP BY event_date, u_sd),
l AS (SELECT e.*, b.bounced, country AS c1, CASE WHEN country = 'unknown' THEN 'unknown' ELSE province END AS p1 FROM e
  LEFT JOIN b USING (event_date, u_sd)),
l2 AS (SELECT *, CASE WHEN p1 = 'unknown' THEN 'unknown' ELSE city END AS t1 FROM l)
SELECT event_date, CASE WHEN GROUPING(platform) = 1 THEN 'all' ELSE platform END AS platform, c1 AS country,
  CASE WHEN GROUPING(p1) = 1 THEN 'all' ELSE p1 END AS province, CASE WHEN GROUPING(t1) = 1 THEN 'all' ELSE t1 END AS city,
  count(DISTINCT u_ud) AS active_users, count(DISTINCT u_sd) AS sessions, count(DISTINCT u_sd) FILTER (WHERE bounced) AS bounce_sessions
FROM l2 GROUP BY GROUPING SETS ((event_date, platform, c1), (event_date, platform, c1, p1), (event_date, platform, c1, p1, t1),
  (event_date, c1), (event_date, c1, p1), (event_date, c1, p1, t1))"""

_SOURCES_SQL = f"""SELECT {HOST_SQL.format(url='url')} AS host, min(id) AS source_id FROM inbound_sources
  WHERE url IS NOT NULL AND {HOST_SQL.format(url='url')} IS NOT NULL GROUP BY 1"""

_EXTERNAL_SQL = f"""SELECT e.*, CAST(coalesce(s.source_id, 2) AS INT) AS source_id FROM
  (SELECT *, {HOST_SQL.format(url='p_ref')} AS host FROM ({EVENTS_SQL}) WHERE en = 'e_pv') e LEFT JOIN ({_SOURCES_SQL}) s USING (host)
  WHERE e.host IS NOT NULL AND e.host NOT IN ('shop.lumora.example')"""

INBOUND_STATS_SQL = f"""WITH x AS ({_EXTERNAL_SQL}),
y AS (SELECT * FROM x UNION ALL SELECT * REPLACE (1 AS source_id) FROM x WHERE source_id <> 1)
SELECT event_date, CASE WHEN GROUPING(platform) = 1 THEN 'all' ELSE platform END AS platform, source_id,
  count(DISTINCT u_ud) AS active_users, count(DISTINCT u_sd) AS sessions
FROM y GROUP BY GROUPING SETS ((event_date, platform, source_id), (event_date, source_id))"""

INBOUND_BOUNCES_SQL = f"""WITH e AS ({EVENTS_SQL}),
b AS (SELECT event_date, platform, u_sd FROM e WHERE u_sd IS NOT NULL GROUP BY event_date, platform, u_sd
  HAVING count(*) FILTER (WHERE en = 'e_pv') = 1),
x AS ({_EXTERNAL_SQL}),
f AS (SELECT event_date, platform, u_sd, arg_min(source_id, (s_time, source_id)) AS source_id FROM x WHERE u_sd IS NOT NULL
  GROUP BY event_date, platform, u_sd),
c AS (SELECT * FROM b JOIN f USING (event_date, platform, u_sd)),
y AS (SELECT * FROM c UNION ALL SELECT * REPLACE (1 AS source_id) FROM c WHERE source_id <> 1)
SELECT event_date, CASE WHEN GROUPING(platform) = 1 THEN 'all' ELSE platform END AS platform, source_id,
  count(DISTINCT u_sd) AS bounce_sessions
FROM y GROUP BY GROUPING SETS ((event_date, platform, source_id), (event_date, source_id))"""


def _view_depth_sql(unit: str, kpi_id: int) -> str:
    return f"""WITH e AS ({EVENTS_SQL}),
v AS (SELECT event_date, pl AS platform, {unit}, count(*) AS n FROM e WHERE en = 'e_pv' AND p_url IS NOT NULL AND pl IS NOT NULL
  AND {unit} IS NOT NULL GROUP BY event_date, pl, {unit})
SELECT event_date, CASE WHEN GROUPING(platform) = 1 THEN 'all' ELSE platform END AS platform, {kpi_id} AS kpi_id,
  count(*) FILTER (WHERE n = 1) AS pv1, count(*) FILTER (WHERE n = 2) AS pv2, count(*) FILTER (WHERE n = 3) AS pv3,
  count(*) FILTER (WHERE n = 4) AS pv4, count(*) FILTER (WHERE n >= 5 AND n < 10) AS pv5_10,
  count(*) FILTER (WHERE n >= 10 AND n < 30) AS pv10_30, count(*) FILTER (WHERE n >= 30 AND n < 60) AS pv30_60,
  count(*) FILTER (WHERE n >= 60) AS pv60_plus
FROM v GROUP BY GROUPING SETS ((event_date, platform), (event_date))"""


VIEW_DEPTH_USERS_SQL = _view_depth_sql("u_ud", 5)
VIEW_DEPTH_SESSIONS_SQL = _view_depth_sql("u_sd", 6)

EVENTS_BETWEEN_COUNTS_SQL = f"""SELECT s_time, en, u_ud, u_sd, pl FROM ({EVENTS_SQL})
WHERE s_time >= 1773014400000 AND s_time < 1773100800000"""

ETL_AUDIT_SQL = f"""SELECT (SELECT count(*) FROM access_log) AS input_lines,
  (SELECT count(*) FROM access_log) - (SELECT count(*) FROM ({PARSED_LINES_SQL})) AS unparsed,
  (SELECT count(*) FROM ({PARSED_LINES_SQL})) - (SELECT count(*) FROM ({CLEAN_EVENTS_SQL})) AS bad_event,
  (SELECT count(*) FROM ({CLEAN_EVENTS_SQL})) AS accepted,
  (SELECT count(*) FROM (SELECT DISTINCT s_time, u_ud, u_mid, en FROM ({CLEAN_EVENTS_SQL}))) AS output_events"""

ORDER_FLOW_SQL = f"""WITH e AS (SELECT *, CASE WHEN cut IS NULL OR trim(cut, {WS_SQL}) = '' THEN 'unknown' ELSE cut END AS currency,
  TRY_CAST(cua AS DECIMAL(18, 2)) AS amount, coalesce(oid, concat_ws('|', s_time, u_ud, u_mid)) AS request
  FROM ({EVENTS_SQL}) WHERE en IN ('e_crt', 'e_cs', 'e_cr')),
each AS (SELECT event_date, CASE WHEN GROUPING(platform) = 1 THEN 'all' ELSE platform END AS platform, currency, en, request,
  max(oid) AS oid, max(amount) AS amount FROM e
  GROUP BY GROUPING SETS ((event_date, platform, currency, en, request), (event_date, currency, en, request)))
SELECT event_date, platform, currency, count(oid) FILTER (WHERE en = 'e_crt') AS orders, count(oid) FILTER (WHERE en = 'e_cs') AS paid_orders,
  count(oid) FILTER (WHERE en = 'e_cr') AS refunded_orders,
  CAST(coalesce(sum(amount) FILTER (WHERE en = 'e_crt'), 0) AS DECIMAL(20, 2)) AS order_amount
FROM each GROUP BY event_date, platform, currency"""

CUSTOM_EVENT_COUNTS_SQL = f"""WITH e AS (SELECT *, CASE WHEN ca IS NULL OR trim(ca, {WS_SQL}) = '' THEN 'unknown' ELSE ca END AS category,
  CASE WHEN ac IS NULL OR trim(ac, {WS_SQL}) = '' THEN 'unknown' ELSE ac END AS action FROM ({EVENTS_SQL}) WHERE en = 'e_e')
SELECT event_date, CASE WHEN GROUPING(platform) = 1 THEN 'all' ELSE platform END AS platform, category, action,
  count(*) AS events, CAST(coalesce(sum({int_sql('du')}), 0) AS BIGINT) AS duration
FROM e GROUP BY GROUPING SETS ((event_date, platform, category, action), (event_date, category, action))"""

PAGE_REPORT_SQL = f"""WITH v AS (SELECT DISTINCT CAST(make_timestamp(s_time * 1000) AS DATE) AS event_date, u_sd, s_time, p_url
  FROM ({CLEAN_EVENTS_SQL}) WHERE en = 'e_pv' AND u_sd IS NOT NULL AND p_url IS NOT NULL),
o AS (SELECT *, lag(s_time) OVER w AS before, lead(s_time) OVER w AS after FROM v WINDOW w AS (PARTITION BY event_date, u_sd ORDER BY s_time, p_url))
SELECT event_date, p_url, count(*) AS views, count(DISTINCT u_sd) AS sessions, count(*) FILTER (WHERE before IS NULL) AS entries,
  count(*) FILTER (WHERE after IS NULL) AS exits, CAST(sum(coalesce((after - s_time) // 1000, 0)) AS BIGINT) AS seconds FROM o GROUP BY ALL"""

ORDER_ATTRIBUTION_SQL = f"""WITH c AS (SELECT * FROM ({CLEAN_EVENTS_SQL})),
p AS (SELECT * FROM c WHERE en = 'e_cs' AND oid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY oid ORDER BY s_time, u_ud NULLS LAST, cua NULLS LAST, cut NULLS LAST) = 1),
v AS (SELECT u_ud, s_time, coalesce(s.source_id, 2) AS source_id FROM (SELECT *, {HOST_SQL.format(url='p_ref')} AS host FROM c WHERE en = 'e_pv')
  LEFT JOIN ({_SOURCES_SQL}) s USING (host) WHERE host IS NOT NULL AND host NOT IN ('shop.lumora.example')),
a AS (SELECT p.oid, p.s_time, p.cua, p.cut, v.source_id FROM p LEFT JOIN v ON p.u_ud = v.u_ud AND v.s_time <= p.s_time
  QUALIFY row_number() OVER (PARTITION BY p.oid ORDER BY v.s_time DESC NULLS LAST, v.source_id) = 1)
SELECT CAST(make_timestamp(s_time * 1000) AS DATE) AS event_date, CAST(source_id AS INT) AS source_id, cut AS currency, count(*) AS orders,
  coalesce(sum(CASE WHEN regexp_full_match(cua, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(cua AS DOUBLE) END), 0) AS amount FROM a GROUP BY ALL"""
