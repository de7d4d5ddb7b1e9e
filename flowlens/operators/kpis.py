"""Daily web KPIs over the stored event table.

Shared grains, always per ``event_date``:

* platform: ``pl``, 'unknown' when NULL or blank, plus the total 'all';
* browser: ``browser`` ('unknown' when NULL or blank; never 'all') with ``browser_version``
  (its version, 'unknown', plus the total 'all').

Totals come from grouping sets in one aggregation (Spark's ``Expand``) and are labelled with
``grouping()``; events that themselves carry the label 'all' in a totalled column count only in the total. Distinct counts over a
total count each visitor once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.time import millis_to_utc_hour
from flowlens.operators.weblog import BLANK, referrer_host

ALL = "all"
UNKNOWN = "unknown"
DAY = "event_date"
MEMBER_PATTERN = r"^[A-Za-z0-9]{1,32}\z"
HOURS = tuple(range(24))
HOUR_COLUMNS = tuple(f"hour_{h:02d}" for h in HOURS)


def _label(c: Column) -> Column:
    return F.when(c.isNull() | c.rlike(BLANK), F.lit(UNKNOWN)).otherwise(c)


def with_dimensions(events: DataFrame) -> DataFrame:
    """Adds ``platform``, ``browser_name`` and ``browser_version`` labels."""
    browser = _label(F.col("browser"))
    version = F.when(browser == UNKNOWN, F.lit(UNKNOWN)).otherwise(_label(F.col("browser_v")))
    return events.withColumns({"platform": _label(F.col("pl")), "browser_name": browser, "browser_version": version})


def grouped_totals(df: DataFrame, sets: Sequence[Sequence[str]], aggs: Sequence[Column]) -> DataFrame:
    """Aggregate over grouping ``sets``; a column absent from a set is labelled 'all'.

    Only such columns have a total, so in all others 'all' is a value like any other.
    """
    cols = list(dict.fromkeys(c for s in sets for c in s))
    labelled = [c for c in cols if any(c not in s for s in sets)]
    out = df.groupingSets([list(s) for s in sets], *cols).agg(*aggs, *[F.grouping(c).alias(f"_g_{c}") for c in labelled])
    for c in labelled:
        out = out.where((F.col(f"_g_{c}") == 1) | ~F.col(c).cast("string").eqNullSafe(ALL))
        out = out.withColumn(c, F.when(F.col(f"_g_{c}") == 1, F.lit(ALL)).otherwise(F.col(c)))
    return out.drop(*[f"_g_{c}" for c in labelled])


def distinct_totals(df: DataFrame, sets: Sequence[Sequence[str]], columns: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """``grouped_totals`` for distinct counts of ``columns``: rows are first reduced to distinct
    (grouping keys, counted columns), so the per-set expansion runs on one row per visitor
    or session instead of one per event. NULLs stay, keeping groups with nothing to count."""
    keys = list(dict.fromkeys(c for s in sets for c in s))
    return grouped_totals(df.select(*keys, *columns).distinct(), sets, aggs)


PLATFORM_SETS = ((DAY, "platform"), (DAY,))
BROWSER_SETS = (
    (DAY, "platform", "browser_name", "browser_version"),
    (DAY, "platform", "browser_name"),
    (DAY, "browser_name", "browser_version"),
    (DAY, "browser_name"),
)
PLATFORM_COLUMNS = (DAY, "platform")
BROWSER_COLUMNS = (DAY, "platform", "browser_name", "browser_version")


def _by_platform(df: DataFrame, aggs: Sequence[Column], distinct_of: Sequence[str] = ()) -> DataFrame:
    if distinct_of:
        return distinct_totals(with_dimensions(df), PLATFORM_SETS, distinct_of, aggs)
    return grouped_totals(with_dimensions(df), PLATFORM_SETS, aggs)


def _by_browser(df: DataFrame, aggs: Sequence[Column], distinct_of: Sequence[str] = ()) -> DataFrame:
    if distinct_of:
        return distinct_totals(with_dimensions(df), BROWSER_SETS, distinct_of, aggs)
    return grouped_totals(with_dimensions(df), BROWSER_SETS, aggs)


def _select(df: DataFrame, by_browser: bool, *measures: str) -> DataFrame:
    keys = BROWSER_COLUMNS if by_browser else PLATFORM_COLUMNS
    return df.select(*keys, *measures).withColumnRenamed("browser_name", "browser")


def new_users(events: DataFrame, by_browser: bool = False) -> DataFrame:
    """Distinct visitors with a launch event; history is not consulted."""
    launches = events.where(F.col("en") == "e_l")
    agg = [F.count_distinct("u_ud").alias("new_install_users")]
    out = _by_browser(launches, agg, ["u_ud"]) if by_browser else _by_platform(launches, agg, ["u_ud"])
    return _select(out, by_browser, "new_install_users")


def active_users(events: DataFrame, by_browser: bool = False) -> DataFrame:
    """Distinct visitors over all events."""
    agg = [F.count_distinct("u_ud").alias("active_users")]
    out = _by_browser(events, agg, ["u_ud"]) if by_browser else _by_platform(events, agg, ["u_ud"])
    return _select(out, by_browser, "active_users")


def valid_member(u_mid: Column) -> Column:
    """Trimmed member id when it is 1-32 ASCII letters or digits, else NULL."""
    t = F.trim(u_mid)
    return F.when(t.rlike(MEMBER_PATTERN), t)


def active_members(events: DataFrame, by_browser: bool = False) -> DataFrame:
    """Distinct valid member ids."""
    members = events.withColumn("_mid", valid_member(F.col("u_mid"))).where(F.col("_mid").isNotNull())
    agg = [F.count_distinct("_mid").alias("active_members")]
    out = _by_browser(members, agg, ["_mid"]) if by_browser else _by_platform(members, agg, ["_mid"])
    return _select(out, by_browser, "active_members")


def first_day_new_members(events: DataFrame, known: DataFrame) -> DataFrame:
    """Events of valid members absent from the register, on each member's first event day."""
    members = events.withColumn("_mid", valid_member(F.col("u_mid"))).where(F.col("_mid").isNotNull())
    register = known.select(F.col("member_id").alias("_mid")).distinct()
    fresh = members.join(register, "_mid", "left_anti")
    first = fresh.groupBy("_mid").agg(F.min(DAY).alias("_first"))
    return fresh.join(first, "_mid").where(F.col(DAY) == F.col("_first")).drop("_first")


def new_members(events: DataFrame, known: DataFrame, by_browser: bool = False) -> DataFrame:
    """Valid members absent from ``known``, counted on their first day."""
    fresh = first_day_new_members(events, known)
    agg = [F.count_distinct("_mid").alias("new_members")]
    out = _by_browser(fresh, agg, ["_mid"]) if by_browser else _by_platform(fresh, agg, ["_mid"])
    return _select(out, by_browser, "new_members")


def member_register_update(events: DataFrame, known: DataFrame) -> DataFrame:
    """The register after the run: known members keep ``created`` and advance
    ``last_visit_date``; new valid members get their first and last event day."""
    seen = (
        events.withColumn("_mid", valid_member(F.col("u_mid"))).where(F.col("_mid").isNotNull())
        .groupBy(F.col("_mid").alias("member_id")).agg(F.min(DAY).alias("_first"), F.max(DAY).alias("_last"))
    )
    merged = known.select("member_id", "created", "last_visit_date").join(seen, "member_id", "full")
    return merged.select(
        "member_id",
        F.coalesce("created", "_first").alias("created"),
        F.when(F.col("_last").isNull(), F.col("last_visit_date"))
        .otherwise(F.greatest(F.col("last_visit_date"), F.col("_last"))).alias("last_visit_date"),
    )


def _session_spans(df: DataFrame, sets: Sequence[Sequence[str]]) -> DataFrame:
    """Per grouping set and session: span in whole seconds (max - min s_time, rounded down)."""
    with_sd = [list(s) + ["u_sd"] for s in sets]
    spans = grouped_totals(df, with_sd, [F.min("s_time").alias("_lo"), F.max("s_time").alias("_hi")])
    return spans.withColumn("_len", F.floor((F.col("_hi") - F.col("_lo")) / 1000).cast("long"))


def sessions(events: DataFrame, by_browser: bool = False) -> DataFrame:
    """Distinct sessions and summed session length; a session's length within a group is its
    span over its events in that group."""
    df = with_dimensions(events.where(F.col("u_sd").isNotNull()))
    sets = BROWSER_SETS if by_browser else PLATFORM_SETS
    spans = _session_spans(df, sets)
    keys = [c for c in dict.fromkeys(c for s in sets for c in s)]
    out = spans.groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions"), F.sum("_len").cast("long").alias("sessions_length"))
    return _select(out, by_browser, "sessions", "sessions_length")


def page_views(events: DataFrame) -> DataFrame:
    """Page-view events with a URL, counted as rows."""
    pv = events.where((F.col("en") == "e_pv") & F.col("p_url").isNotNull())
    return _select(_by_browser(pv, [F.count(F.lit(1)).alias("pv")]), True, "pv")


def _hour_pivot(per_hour: DataFrame, kpi: str, measure: str) -> DataFrame:
    """(day, platform, hour, measure) rows as 24 hour columns, 0 when absent."""
    wide = per_hour.groupBy(DAY, "platform").pivot("_hour", list(HOURS)).agg(F.first(measure))
    return wide.select(
        DAY, "platform", F.lit(kpi).alias("kpi"),
        *[F.coalesce(F.col(str(h)), F.lit(0)).cast("long").alias(name) for h, name in zip(HOURS, HOUR_COLUMNS, strict=True)],
    )


def _with_hour(events: DataFrame) -> DataFrame:
    return with_dimensions(events).withColumn("_hour", millis_to_utc_hour(F.col("s_time")))


HOUR_SETS = ((DAY, "platform", "_hour"), (DAY, "_hour"))


def hourly_active_users(events: DataFrame) -> DataFrame:
    per_hour = distinct_totals(_with_hour(events), HOUR_SETS, ["u_ud"], [F.count_distinct("u_ud").alias("_n")])
    return _hour_pivot(per_hour.withColumn("_hour", F.col("_hour").cast("int")), "hourly_active_user", "_n")


def hourly_sessions(events: DataFrame) -> DataFrame:
    per_hour = distinct_totals(_with_hour(events), HOUR_SETS, ["u_sd"], [F.count_distinct("u_sd").alias("_n")])
    return _hour_pivot(per_hour.withColumn("_hour", F.col("_hour").cast("int")), "hourly_sessions", "_n")


def hourly_session_length(events: DataFrame) -> DataFrame:
    df = _with_hour(events.where(F.col("u_sd").isNotNull()))
    spans = _session_spans(df, HOUR_SETS)
    per_hour = spans.groupBy(DAY, "platform", "_hour").agg(F.sum("_len").alias("_n"))
    return _hour_pivot(per_hour.withColumn("_hour", F.col("_hour").cast("int")), "hourly_sessions_length", "_n")


def _bounced_sessions(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys`` + session: whether it has exactly one page-view event."""
    return events.where(F.col("u_sd").isNotNull()).groupBy(*keys, "u_sd").agg(
        (F.count_if(F.col("en") == "e_pv") == 1).alias("_bounced"))


def location_levels(events: DataFrame) -> DataFrame:
    """Adds ``loc_country``, ``loc_province``, ``loc_city`` with unknown cascading downward."""
    country = _label(F.col("country"))
    province = F.when(country == UNKNOWN, F.lit(UNKNOWN)).otherwise(_label(F.col("province")))
    city = F.when(province == UNKNOWN, F.lit(UNKNOWN)).otherwise(_label(F.col("city")))
    return events.withColumns({"loc_country": country, "loc_province": province, "loc_city": city})


def location_stats(events: DataFrame) -> DataFrame:
    """Visitors, sessions and bounced sessions per platform and location level.

    A session's bounce flag is computed once per day over all its events (a small
    aggregate joined back), then counted within every location group.
    """
    df = location_levels(with_dimensions(events))
    bounced = _bounced_sessions(df, [DAY])
    # One row per (day, platform, location, visitor, session) before the flags are joined, so
    # the join and the grouping-set expansion see units rather than events.
    units = df.select(DAY, "platform", "loc_country", "loc_province", "loc_city", "u_ud", "u_sd").distinct()
    flagged = units.join(bounced, [DAY, "u_sd"], "left")
    sets = []
    for plat in (("platform",), ()):
        for level in (("loc_country",), ("loc_country", "loc_province"), ("loc_country", "loc_province", "loc_city")):
            sets.append((DAY, *plat, *level))
    out = grouped_totals(flagged, sets, [
        F.count_distinct("u_ud").alias("active_users"),
        F.count_distinct("u_sd").alias("sessions"),
        F.count_distinct(F.when(F.col("_bounced"), F.col("u_sd"))).alias("bounce_sessions"),
    ])
    return out.select(DAY, "platform", F.col("loc_country").alias("country"), F.col("loc_province").alias("province"),
                      F.col("loc_city").alias("city"), "active_users", "sessions", "bounce_sessions")


OTHER_SOURCE = 2
ALL_SOURCE = 1


def source_hosts(sources: DataFrame) -> DataFrame:
    """Referrer sources that have a URL, keyed by lower-cased host."""
    return sources.where(F.col("url").isNotNull()).select(
        referrer_host(F.col("url")).alias("_host"), F.col("id").alias("_source")).where(F.col("_host").isNotNull()).groupBy(
        "_host").agg(F.min("_source").alias("_source"))


def external_page_views(events: DataFrame, sources: DataFrame, own_hosts: Sequence[str]) -> DataFrame:
    """Page views from external referrers with their ``source_id`` (a known source, else 'other')."""
    host = referrer_host(F.col("p_ref"))
    pv = with_dimensions(events.where(F.col("en") == "e_pv")).withColumn("_host", host)
    external = pv.where(F.col("_host").isNotNull() & ~F.col("_host").isin(list(own_hosts)))
    hosts = source_hosts(sources)
    return external.join(hosts, "_host", "left").withColumn(
        "source_id", F.coalesce(F.col("_source"), F.lit(OTHER_SOURCE)).cast("int")).drop("_source")


def inbound_stats(events: DataFrame, sources: DataFrame, own_hosts: Sequence[str]) -> DataFrame:
    """Visitors and sessions per external referrer source (plus source 1, all external)."""
    ext = external_page_views(events, sources, own_hosts)
    both = ext.withColumn("source_id", F.explode(F.array_distinct(F.array(F.col("source_id"), F.lit(ALL_SOURCE)))))
    out = grouped_totals(both, ((DAY, "platform", "source_id"), (DAY, "source_id")), [
        F.count_distinct("u_ud").alias("active_users"), F.count_distinct("u_sd").alias("sessions")])
    return out.select(DAY, "platform", F.col("source_id").cast("int"), "active_users", "sessions")


def inbound_bounces(events: DataFrame, sources: DataFrame, own_hosts: Sequence[str]) -> DataFrame:
    """One-page sessions credited to the source of their earliest external page view."""
    df = with_dimensions(events.where(F.col("u_sd").isNotNull()))
    bounced = _bounced_sessions(df, [DAY, "platform"]).where(F.col("_bounced"))
    ext = external_page_views(events.where(F.col("u_sd").isNotNull()), sources, own_hosts)
    first = ext.groupBy(DAY, "platform", "u_sd").agg(F.min(F.struct("s_time", "source_id"))["source_id"].alias("source_id"))
    credited = bounced.join(first, [DAY, "platform", "u_sd"])
    both = credited.withColumn("source_id", F.explode(F.array_distinct(F.array(F.col("source_id"), F.lit(ALL_SOURCE)))))
    out = grouped_totals(both, ((DAY, "platform", "source_id"), (DAY, "source_id")),
                         [F.count_distinct("u_sd").alias("bounce_sessions")])
    return out.select(DAY, "platform", F.col("source_id").cast("int"), "bounce_sessions")


# View depth: pages viewed per visitor or session, in eight buckets.
DEPTH_BUCKETS = (("pv1", 1, 2), ("pv2", 2, 3), ("pv3", 3, 4), ("pv4", 4, 5), ("pv5_10", 5, 10),
                 ("pv10_30", 10, 30), ("pv30_60", 30, 60), ("pv60_plus", 60, None))
DEPTH_COLUMNS = tuple(b[0] for b in DEPTH_BUCKETS)
KPI_VIEW_DEPTH_USERS = 5
KPI_VIEW_DEPTH_SESSIONS = 6


def view_depth(events: DataFrame, unit: str, kpi_id: int) -> DataFrame:
    """Units (visitors or sessions) per day and platform by page views; the 'all' row sums the
    platform rows, so a unit on two platforms counts twice there."""
    pv = events.where((F.col("en") == "e_pv") & F.col("p_url").isNotNull() & F.col("pl").isNotNull() & F.col(unit).isNotNull())
    per_unit = pv.groupBy(DAY, F.col("pl").alias("platform"), unit).agg(F.count(F.lit(1)).alias("_views"))
    v = F.col("_views")
    buckets = []
    for name, lo, hi in DEPTH_BUCKETS:
        pred = (v >= lo) & (v < hi) if hi is not None else v >= lo
        buckets.append(F.count_if(pred).alias(name))
    out = grouped_totals(per_unit, PLATFORM_SETS, buckets)
    return out.select(DAY, "platform", F.lit(kpi_id).alias("kpi_id"), *[F.col(c).cast("long") for c in DEPTH_COLUMNS])


ORDER_CODES = {"e_crt": "orders", "e_cs": "paid_orders", "e_cr": "refunded_orders"}


def order_flow(events: DataFrame) -> DataFrame:
    """Daily orders, payments and refunds per platform (and 'all') and currency: distinct order
    ids per event code and the summed amount of order requests.

    A request repeated for one order counts once, with its largest amount; requests without
    an order id count one by one in the amount.
    """
    orders = with_dimensions(events.where(F.col("en").isin(list(ORDER_CODES)))).withColumns({
        "currency": _label(F.col("cut")), "_amount": F.col("cua").try_cast("decimal(18,2)"), "_order": F.coalesce("oid", "row_key")})
    sets = ((DAY, "platform", "currency"), (DAY, "currency"))
    each = grouped_totals(orders, [(*s, "en", "_order") for s in sets], [F.max("oid").alias("oid"), F.max("_amount").alias("_amount")])
    aggs = [F.count(F.when(F.col("en") == code, F.col("oid"))).alias(name) for code, name in ORDER_CODES.items()]
    aggs.append(F.coalesce(F.sum(F.when(F.col("en") == "e_crt", F.col("_amount"))), F.lit(0)).cast("decimal(20,2)").alias("order_amount"))
    return each.groupBy(DAY, "platform", "currency").agg(*aggs)


def custom_event_counts(events: DataFrame) -> DataFrame:
    """Daily custom events per platform (and 'all'), category and action: event count and
    summed duration (non-integer durations count as 0)."""
    custom = with_dimensions(events.where(F.col("en") == "e_e")).withColumns({
        "category": _label(F.col("ca")), "action": _label(F.col("ac")), "_du": F.col("du").try_cast("long")})
    out = grouped_totals(custom, ((DAY, "platform", "category", "action"), (DAY, "category", "action")), [
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("_du"), F.lit(0)).cast("long").alias("duration")])
    return out.select(DAY, "platform", "category", "action", "events", "duration")


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Sessions per day and platform (and 'all') that viewed a page, then requested an order, then paid.

    A later step counts from the first earlier one on; each day is judged by its own events.
    """
    steps = with_dimensions(events.where(F.col("u_sd").isNotNull() & F.col("en").isin("e_pv", "e_crt", "e_cs")))
    when = F.struct("s_time", "en")
    own = grouped_totals(steps, [(*s, "u_sd") for s in PLATFORM_SETS], [
        F.min(F.when(F.col("en") == "e_pv", F.col("s_time"))).alias("_viewed"),
        F.collect_set(F.when(F.col("en") != "e_pv", when)).alias("_later")])

    def first(code: str, after: str) -> Column:
        return F.array_min(F.transform(F.filter("_later", lambda x: (x["en"] == code) & (x["s_time"] >= F.col(after))), lambda x: x["s_time"]))

    timed = own.withColumn("_ordered", first("e_crt", "_viewed")).withColumn("_paid", first("e_cs", "_ordered"))
    return timed.where("_viewed is not null").groupBy(DAY, "platform").agg(
        F.count("_viewed").alias("viewed"), F.count("_ordered").alias("ordered"), F.count("_paid").alias("paid"))


def visitor_retention(events: DataFrame) -> DataFrame:
    """How many of each day's new visitors (first launch event) are active on each later day."""
    days = events.where(F.col("u_ud").isNotNull()).groupBy("u_ud", DAY).agg(F.bool_or(F.col("en") == "e_l").alias("_launch"))
    cohorts = days.where("_launch").groupBy("u_ud").agg(F.min(DAY).alias("cohort_date"))
    active = days.join(cohorts, "u_ud").where(F.col(DAY) >= F.col("cohort_date"))
    counts = active.groupBy("cohort_date", F.datediff(DAY, "cohort_date").alias("day_number")).agg(F.count("*").alias("active_users"))
    size = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_date", "day_number", "cohort_size", "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention"))
