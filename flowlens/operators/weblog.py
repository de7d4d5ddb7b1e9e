"""Web collector log ETL: raw lines -> decoded pairs -> typed, keyed, enriched events.

Lines look like ``ip^Aseconds.millis^Ahost^A/log.gif?k=v&k=v`` where ``^A`` is the two
characters caret and capital A. Every step is a column expression or a DataFrame
operation; the only shuffle is the merge of events that share a store key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.ip import ip_to_number
from flowlens.functions.time import millis_to_date
from flowlens.operators.relational import evaluate_once

SECONDS_PATTERN = r"^(\d+)(?:\.(\d+))?\z"
# The last whole second whose milliseconds fit a long.
LAST_SECOND = (2**63 - 1) // 1000 - 1
BLANK = r"^\s*$"

# The six known event codes: launch, page view, order request, payment, refund, custom event.
BAD_EVENT = "bad_event"
EVENT_CODES = ("e_l", "e_pv", "e_crt", "e_cs", "e_cr", "e_e")

# Client fields carried through as text, in output order.
TEXT_FIELDS = ("en", "ver", "pl", "u_ud", "u_mid", "u_sd")
PAGE_FIELDS = ("l", "b_rst", "p_url", "p_ref", "tt", "oid", "on", "cua", "cut", "pt", "ca", "ac", "du")
USER_AGENT_FIELD = "b_iev"
CUSTOM_PREFIX = "kv_"

# White space removed around a line: space, tab, carriage return, line feed, form feed, vertical tab.
LINE_BLANKS = " \t\r\n\f\u000b"
# Field separator of collector lines: the two characters caret and capital A.
SEPARATOR_TEXT = "^A"


def _classify_lines(lines: DataFrame, value: str) -> DataFrame:
    """Every line with ``reason`` (NULL when accepted) and its ``ip``, ``s_time`` and ``query``.

    Fields are cut with ``substring_index`` and the separator count with ``replace``: plain
    string scans that stay cheap when the optimizer copies the acceptance test into the
    scan's filter.
    """
    t = F.btrim(F.col(value), F.lit(LINE_BLANKS))
    separators = (F.length(t) - F.length(F.replace(t, F.lit(SEPARATOR_TEXT), F.lit("")))) / len(SEPARATOR_TEXT)
    ip = F.substring_index(t, SEPARATOR_TEXT, 1)
    seconds = F.substring_index(F.substring_index(t, SEPARATOR_TEXT, 2), SEPARATOR_TEXT, -1)
    request = F.substring_index(t, SEPARATOR_TEXT, -1)
    whole = F.regexp_extract(seconds, SECONDS_PATTERN, 1).try_cast("long")
    frac = F.rpad(F.substring(F.regexp_extract(seconds, SECONDS_PATTERN, 2), 1, 3), 3, "0").cast("long")
    time_ok = seconds.rlike(SECONDS_PATTERN) & F.coalesce(whole <= LAST_SECOND, F.lit(False))
    reason = (
        F.when(F.col(value).isNull() | (separators != 3), F.lit("field_count"))
        .when(F.instr(request, "?") == 0, F.lit("no_query"))
        .when(~time_ok, F.lit("bad_time"))
    )
    return lines.select(
        F.col(value).alias("line"), reason.alias("reason"), ip.alias("ip"),
        F.when(time_ok, whole * 1000 + frac).alias("s_time"),
        F.substr(request, F.instr(request, "?") + 1).alias("query"),
    )


def split_access_log(lines: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split raw lines into accepted ``(ip, s_time, query)`` rows and rejected lines with a reason.

    A line is accepted when, trimmed of surrounding white space, it splits on ``^A`` into
    exactly four fields, the fourth contains ``?`` and the second is a decimal number of
    seconds. ``s_time`` is the seconds times 1000 rounded down (exact digit arithmetic).
    """
    staged = _classify_lines(lines, value)
    accepted = staged.where(F.col("reason").isNull()).select("ip", "s_time", "query")
    rejected = staged.where(F.col("reason").isNotNull()).select("line", "reason")
    return accepted, rejected


def parse_access_log(lines: DataFrame, value: str = "value") -> DataFrame:
    return split_access_log(lines, value)[0]


def _not_blank(c: Column) -> Column:
    return F.length(F.btrim(c, F.lit(LINE_BLANKS))) > 0


def with_query_pairs(df: DataFrame, query: str = "query", out: str = "pairs") -> DataFrame:
    """Adds ``out``: the surviving ``struct(key, value)`` pairs of a query string, keys distinct.

    Split on ``&``, then at the first ``=``; the value is URL-decoded (``+`` is a space).
    Pieces without ``=``, with a blank key or value, or with a bad escape are skipped; of
    repeated keys the last surviving piece wins. Each intermediate array is its own column,
    so every lambda works on values computed once per line.
    """
    decoded = F.transform(F.split(F.col(query), "&", -1), lambda p: F.struct(
        F.substring_index(p, "=", 1).alias("key"),
        F.when(F.instr(p, "=") > 0, F.try_url_decode(F.substr(p, F.instr(p, "=") + 1))).alias("value"),
    ))
    staged = df.withColumn("_pieces", F.filter(decoded, lambda s: s["value"].isNotNull() & _not_blank(s["key"]) & _not_blank(s["value"])))
    staged = staged.withColumn("_keys", F.col("_pieces.key"))
    staged = staged.withColumn("_rkeys", F.reverse("_keys"))
    last = F.transform(F.array_distinct("_keys"), lambda k: F.struct(
        k.alias("key"),
        F.element_at(F.col("_pieces"), F.size("_keys") - F.array_position(F.col("_rkeys"), k).cast("int") + 1)["value"].alias("value"),
    ))
    repeats = F.size(F.array_distinct("_keys")) < F.size("_keys")
    return staged.withColumn(out, F.when(repeats, last).otherwise(F.col("_pieces"))).drop("_pieces", "_keys", "_rkeys")


def decode_query_params(parsed: DataFrame) -> DataFrame:
    """One row per accepted line and surviving key: ``ip, s_time, key, value``."""
    return with_query_pairs(parsed).select("ip", "s_time", F.inline("pairs"))


def _field(params: Column, name: str) -> Column:
    v = F.try_element_at(params, F.lit(name))
    return F.when(_not_blank(v), v)


def _typed(staged: DataFrame, *more: str) -> DataFrame:
    """Event columns of lines with ``ip``, ``s_time`` and ``query``, and columns ``more`` unchanged.

    Server fields (``ip``, ``s_time``) come from the line, never from query pairs.
    """
    staged = with_query_pairs(staged).withColumn("_params", F.map_from_entries("pairs"))
    cols = [F.col("ip"), F.col("s_time")]
    cols += [_field(F.col("_params"), f).alias(f) for f in TEXT_FIELDS]
    cols += [_field(F.col("_params"), "c_time").try_cast("long").alias("c_time")]
    cols += [_field(F.col("_params"), f).alias(f) for f in PAGE_FIELDS]
    cols += [F.map_filter("_params", lambda k, v: k.startswith(CUSTOM_PREFIX)).alias("kv")]
    cols += [_field(F.col("_params"), USER_AGENT_FIELD).alias(USER_AGENT_FIELD)]
    return evaluate_once(staged.select(*cols, *more))


def typed_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every line with its event columns and ``reason``, which is NULL for events of the six known codes."""
    typed = _typed(_classify_lines(lines, value), "line", "reason")
    unknown = F.when(~F.coalesce(F.col("en").isin(list(EVENT_CODES)), F.lit(False)), BAD_EVENT)
    return typed.withColumn("reason", F.coalesce("reason", unknown))


def accepted_events(typed: DataFrame) -> DataFrame:
    return typed.where("reason is null").drop("line", "reason")


def clean_events(parsed: DataFrame, keep_user_agent: bool = False) -> DataFrame:
    """Typed events of the six known codes from parsed lines."""
    events = _typed(parsed).where(F.col("en").isin(list(EVENT_CODES)))
    return events if keep_user_agent else events.drop(USER_AGENT_FIELD)


def row_key(s_time: Column, u_ud: Column, u_mid: Column, en: Column) -> Column:
    """``<s_time>—<crc>``: an em dash, then CRC-32 of u_ud + u_mid + en (NULL or empty skipped)
    modulo 10^8."""
    crc = F.crc32(F.concat_ws("", u_ud, u_mid, en).cast("binary")) % 100000000
    return F.concat(s_time.cast("string"), F.lit("—"), crc.cast("string"))


MERGE_KEY = ("s_time", "u_ud", "u_mid", "en")


def key_and_merge_events(events: DataFrame) -> DataFrame:
    """One row per distinct (s_time, u_ud, u_mid, en), NULLs equal, with its row key.

    Other columns keep their greatest non-null value among the merged rows (the map keeps
    the one with the greatest JSON text), so reruns give identical rows. ``n_merged`` counts
    the merged rows.
    """
    others = [c for c in events.columns if c not in MERGE_KEY]
    aggs = []
    for c in others:
        if c == "kv":
            aggs.append(F.max_by("kv", F.to_json("kv")).alias("kv"))
        else:
            aggs.append(F.max(c).alias(c))
    merged = events.repartition(*MERGE_KEY).groupBy(*MERGE_KEY).agg(F.count(F.lit(1)).alias("n_merged"), *aggs)
    return merged.withColumn("row_key", row_key(F.col("s_time"), F.col("u_ud"), F.col("u_mid"), F.col("en")))


# ---------------------------------------------------------------------------------------
# User agents: an ordered rule table of (label, regex whose group 1 is the version).
# The first matching rule wins. These are our own rules, not a third-party parser.
BROWSER_RULES = (
    ("Edge", r"Edg(?:e|A|iOS)?/([\d.]+)"),
    ("Opera", r"(?:OPR|Opera)/([\d.]+)"),
    ("Firefox", r"(?:Firefox|FxiOS)/([\d.]+)"),
    ("Chrome", r"(?:Chrome|CriOS)/([\d.]+)"),
    ("IE", r"(?:MSIE |Trident/.*rv:)([\d.]+)"),
    ("Safari", r"Version/([\d.]+).*Safari/"),
    ("Mobile Safari", r"AppleWebKit/.*Mobile/()"),
    ("Crawler", r"(?i)(?:bot|crawl|spider)\w*/([\d.]+)"),
)

# Windows NT kernel versions and their product names.
WINDOWS_NAMES = (("10.0", "Windows 10"), ("6.3", "Windows 8.1"), ("6.2", "Windows 8"), ("6.1", "Windows 7"),
                 ("6.0", "Windows Vista"), ("5.1", "Windows XP"))

OS_RULES = (
    ("iOS", r"(?:iPhone|iPad|iPod).* OS (\d+(?:_\d+)*)"),
    ("Android", r"Android (\d+(?:\.\d+)*)"),
    ("Windows", r"Windows NT (\d+\.\d+)"),
    ("Mac OS X", r"Mac OS X (\d+(?:[._]\d+)*)"),
    ("Linux", r"(Ubuntu|Linux)"),
)


def _first_match(ua: Column, rules) -> tuple[Column, Column]:
    label = None
    version = None
    for name, pattern in rules:
        hit = ua.rlike(pattern)
        ver = F.regexp_extract(ua, pattern, 1)
        label = F.when(hit, F.lit(name)) if label is None else label.when(hit, F.lit(name))
        version = F.when(hit, ver) if version is None else version.when(hit, ver)
    return label, version


def user_agent_columns(ua: Column) -> dict[str, Column]:
    """browser, browser_v, os (family) and os_v (full OS name) of an agent text; NULL when
    undetectable."""
    browser, browser_v = _first_match(ua, BROWSER_RULES)
    os_family, os_ver = _first_match(ua, OS_RULES)
    windows = None
    for nt, name in WINDOWS_NAMES:
        windows = F.when(os_ver == nt, F.lit(name)) if windows is None else windows.when(os_ver == nt, F.lit(name))
    windows = windows.otherwise(F.concat(F.lit("Windows NT "), os_ver))
    os_name = (
        F.when(os_family == "Windows", windows)
        .when(os_family == "iOS", F.concat(F.lit("iOS "), F.regexp_replace(os_ver, "_", ".")))
        .when(os_family == "Mac OS X", F.concat(F.lit("Mac OS X "), F.regexp_replace(os_ver, "_", ".")))
        .when(os_family == "Android", F.concat(F.lit("Android "), os_ver))
        .when(os_family == "Linux", os_ver)
    )
    return {
        "browser": browser,
        "browser_v": F.when(browser_v != "", browser_v),
        "os": os_family,
        "os_v": os_name,
    }


def enrich_user_agent(df: DataFrame, ua: str = USER_AGENT_FIELD) -> DataFrame:
    return df.withColumns(user_agent_columns(F.col(ua)))


# ---------------------------------------------------------------------------------------
# Place text of address ranges -> country, province, city.
UNKNOWN = "unknown"
COUNTRY = "中国"          # country of every recognised place text
LAN_TEXT = "局域网"       # place text of private (LAN) ranges
LAN_PROVINCE = "上海市"   # region reported for LAN addresses
PROVINCE_MARK = "省"
AUTONOMOUS_MARK = "自治区"
SPECIAL_MARK = "特别行政区"
CITY_MARK = "市"
DISTRICT_MARK = "区"
COUNTY_MARK = "县"


def _through(text: Column, mark: str) -> Column:
    """Prefix of ``text`` through the first ``mark``, or '' when absent."""
    return F.regexp_extract(text, f"^(.*?{mark})", 1)


def _after(text: Column, prefix: Column) -> Column:
    return F.substr(text, F.length(prefix) + 1)


def _or_unknown(c: Column) -> Column:
    return F.when(c != "", c).otherwise(F.lit(UNKNOWN))


def region_columns(location: Column, lan_province: str = LAN_PROVINCE) -> dict[str, Column]:
    """country, province and city of a place text; 'unknown' where not recognised."""
    t = F.trim(location)
    prov_p = F.regexp_extract(t, f"^(.+?{PROVINCE_MARK})", 1)
    prov_a = _through(t, AUTONOMOUS_MARK)
    prov_s = _through(t, SPECIAL_MARK)
    prov_m = F.regexp_extract(t, f"^(.+?{CITY_MARK})", 1)
    rest_m = _after(t, prov_m)
    city_m = F.when(_through(rest_m, DISTRICT_MARK) != "", _through(rest_m, DISTRICT_MARK)).otherwise(_through(rest_m, COUNTY_MARK))
    is_lan = t == LAN_TEXT
    is_p = prov_p != ""
    is_a = t.contains(AUTONOMOUS_MARK)
    is_s = t.contains(SPECIAL_MARK)
    is_m = prov_m != ""
    known = is_lan | is_p | is_a | is_s | is_m
    province = (
        F.when(is_lan, F.lit(lan_province)).when(is_p, prov_p).when(is_a, prov_a).when(is_s, prov_s)
        .when(is_m, prov_m).otherwise(F.lit(UNKNOWN))
    )
    city = (
        F.when(is_lan, F.lit(UNKNOWN))
        .when(is_p, _or_unknown(_through(_after(t, prov_p), CITY_MARK)))
        .when(is_a, _or_unknown(_through(_after(t, prov_a), CITY_MARK)))
        .when(is_s, F.lit(UNKNOWN))
        .when(is_m, _or_unknown(city_m))
        .otherwise(F.lit(UNKNOWN))
    )
    return {"country": F.when(known, F.lit(COUNTRY)).otherwise(F.lit(UNKNOWN)), "province": province, "city": city}


def enrich_region(ranges: DataFrame) -> DataFrame:
    """Per address range: country, province, city of its place text; never NULL."""
    return ranges.select("begin_ip", "end_ip", *[c.alias(n) for n, c in region_columns(F.col("location")).items()])


# ---------------------------------------------------------------------------------------
# Address-range lookup.
CARRIER_FILLER = " IPDB.EXAMPLE"
BUCKET_BITS = 16


def validate_ranges(buckets: DataFrame) -> None:
    """Raise when ranges, given by the blocks they touch, overlap or are reversed: an address would match twice."""
    before = F.lag("end_ip").over(Window.partitionBy("_bucket").orderBy("begin_ip", "end_ip"))
    wrong = buckets.withColumn("_before", before).where("end_ip < begin_ip or begin_ip <= _before")
    if wrong.limit(1).count():
        raise ValueError("address ranges overlap or are reversed; lookup would duplicate events")


def range_buckets(ranges: DataFrame) -> DataFrame:
    """Ranges exploded into the /16 blocks they touch, with cleaned carrier and region columns.

    Reversed ranges are kept under the blocks between their ends.
    """
    region = region_columns(F.col("location"))
    carrier = F.trim(F.regexp_replace(F.col("area"), CARRIER_FILLER.replace(".", r"\.") + "$", ""))
    return ranges.select(
        F.explode(F.sequence(F.shiftright("begin_ip", BUCKET_BITS), F.shiftright("end_ip", BUCKET_BITS))).alias("_bucket"),
        "begin_ip", "end_ip", "location", carrier.alias("carrier"),
        *[c.alias(n) for n, c in region.items()],
    )


def ip_range_lookup(events: DataFrame, ranges: DataFrame, ip: str = "ip", validate: bool = True) -> DataFrame:
    """Left join every event to the range holding its address (begin <= n <= end).

    Adds ip_number, location, area (carrier, filler removed) and country/province/city;
    all 'unknown' without a match. The equi-join on the /16 block keeps this a hash
    lookup instead of a nested-loop range join.
    """
    buckets = range_buckets(ranges)
    if validate:
        validate_ranges(buckets)
    keyed = events.withColumn("ip_number", ip_to_number(F.col(ip))).withColumn(
        "_bucket", F.shiftright("ip_number", BUCKET_BITS))
    cond = (keyed["_bucket"] == buckets["_bucket"]) & keyed["ip_number"].between(buckets["begin_ip"], buckets["end_ip"])
    joined = keyed.join(buckets, cond, "left")
    unknown = F.lit(UNKNOWN)
    return joined.select(
        *[keyed[c] for c in keyed.columns if c != "_bucket"],
        F.coalesce(buckets["location"], unknown).alias("location"),
        F.coalesce(buckets["carrier"], unknown).alias("area"),
        F.coalesce(buckets["country"], unknown).alias("country"),
        F.coalesce(buckets["province"], unknown).alias("province"),
        F.coalesce(buckets["city"], unknown).alias("city"),
    )


# ---------------------------------------------------------------------------------------
# Whole ETL.
EVENT_COLUMNS = ("row_key", "s_time", "event_date", "ip", "en", "u_ud", "u_mid", "u_sd", "pl", "c_time", "p_url",
                 "p_ref", "tt", "country", "province", "city", "browser", "browser_v", "os", "os_v", "kv")
LOCATION_COLUMNS = ("country", "province", "city")
# Order and custom-event fields kept in the stored event table for the order and event reports.
DETAIL_COLUMNS = ("oid", "on", "cua", "cut", "pt", "ca", "ac", "du")


def finish_events(events: DataFrame, ranges: DataFrame | None, validate: bool = True, details: bool = False) -> DataFrame:
    """Typed events merged, keyed, located and labelled by user agent.

    With ``details`` the order and custom-event fields are kept as well. Without ``ranges``
    the location columns are left out.
    """
    merged = key_and_merge_events(events)
    located = merged if ranges is None else ip_range_lookup(merged, ranges, validate=validate)
    enriched = enrich_user_agent(located).withColumn("event_date", millis_to_date(F.col("s_time")))
    columns = [c for c in EVENT_COLUMNS if ranges is not None or c not in LOCATION_COLUMNS]
    return enriched.select(*columns, *(DETAIL_COLUMNS if details else ()))


def ingest_events(lines: DataFrame, ranges: DataFrame | None, validate: bool = True, details: bool = False) -> DataFrame:
    """Raw lines to cleaned, merged, keyed and enriched events, as ``finish_events`` gives them."""
    return finish_events(clean_events(parse_access_log(lines), keep_user_agent=True), ranges, validate, details)


def audit_counts(typed: DataFrame) -> DataFrame:
    """Input, unparsed, bad-event, accepted and output (merged) record counts of one run over ``typed_lines``."""
    accepted = F.col("reason").isNull()
    groups = typed.groupBy("reason", *[F.when(accepted, F.col(c)).alias(c) for c in MERGE_KEY]).agg(F.count("*").alias("n"))

    def lines(condition) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return groups.agg(
        lines(F.lit(True)).alias("input_lines"), lines(F.col("reason") != BAD_EVENT).alias("unparsed"),
        lines(F.col("reason") == BAD_EVENT).alias("bad_event"), lines(accepted).alias("accepted"),
        F.count_if(accepted).alias("output_events"))


def referrer_host(url: Column) -> Column:
    """Lower-cased host of a URL with an optional ``scheme://``; NULL when empty."""
    host = F.lower(F.regexp_extract(url, r"^(?:[^:/?#]*://)?([^/?#:]*)", 1))
    return F.when(url.isNotNull() & (host != ""), host)


def referrer_hosts(events: DataFrame, own_hosts: Sequence[str]) -> DataFrame:
    """Page-view events with their referrer host and whether it is one of the site's own."""
    pv = events.where(F.col("en") == "e_pv")
    host = referrer_host(F.col("p_ref"))
    return pv.select("s_time", "u_sd", "p_ref", host.alias("host"),
                     F.coalesce(host.isin(list(own_hosts)), F.lit(False)).alias("is_own"))


def custom_attributes(events: DataFrame) -> DataFrame:
    """One row per event and ``kv_`` entry."""
    return events.select("s_time", "u_ud", "en", F.explode("kv").alias("attr_key", "attr_value"))


CELL_COLUMNS = ("ip", "s_time", "en", "u_ud", "u_mid", "u_sd", "pl", "c_time", "p_url", "p_ref", "tt", "country",
                "province", "city", "browser", "browser_v", "os", "os_v")


def rows_to_cells(events: DataFrame, family: str = "info") -> DataFrame:
    """Store cells: one per event and non-blank column (numbers in decimal) or kv entry."""
    entries = F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value")) for c in CELL_COLUMNS])
    kv_entries = F.transform(F.map_entries("kv"), lambda e: F.struct(e["key"].alias("qualifier"), e["value"].alias("value")))
    no_entries = F.array().cast("array<struct<qualifier:string,value:string>>")
    cells = events.select("row_key", F.inline(F.concat(entries, F.coalesce(kv_entries, no_entries))))
    return cells.where(F.col("value").isNotNull() & ~F.col("value").rlike(BLANK)).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value")
