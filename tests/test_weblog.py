"""Web-log ETL and KPI operators on lines built here, and KPI laws on the sf0.01 tables."""

import zlib

from pyspark.sql import functions as F

from flowlens.operators import kpis
from flowlens.operators import weblog as etl
from flowlens.plans import weblog

SEP = "^A"


def line(ip="1.2.3.4", t="1772411374.307", query="en=e_pv&u_ud=u1&pl=website"):
    return f"{ip}{SEP}{t}{SEP}host{SEP}/log.gif?{query}"


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_parse_access_log_edge_cases(spark):
    # Made-up collector lines, including deliberately malformed ones.
    values = [
        line(), "  \t" + line() + "\r",
        f"1.2.3.4{SEP}1772411374.307{SEP}host",                      # three fields
        line() + f"{SEP}extra",                                      # five fields
        f"1.2.3.4{SEP}1772411374.307{SEP}host{SEP}/log.gif",         # no '?'
        line(t="17724x"),                                            # bad time
        line(t="1772411374."), line(t="9" * 30),                     # no digit after the point; too large
        line(t="1772411374"), line(t="1772411374.9999"), line(t="0" * 20 + "1772411374"),
    ]
    accepted, rejected = etl.split_access_log(lines_df(spark, values))
    got = sorted((r.s_time, r.query) for r in accepted.collect())
    assert got == sorted([(1772411374307, "en=e_pv&u_ud=u1&pl=website")] * 2
                         + [(1772411374000, "en=e_pv&u_ud=u1&pl=website")] * 2 + [(1772411374999, "en=e_pv&u_ud=u1&pl=website")])
    assert sorted(r.reason for r in rejected.collect()) == ["bad_time"] * 3 + ["field_count", "field_count", "no_query"]


def test_query_decoding_rules(spark):
    q = "a=1&b=%zz&a=2&c=&=x&d&e=x%3Dy%26z&f=A+B&a=%zz&g=%E4%B8%AD"
    parsed = spark.createDataFrame([("1.2.3.4", 1, q)], "ip string, s_time long, query string")
    got = {r.key: r.value for r in etl.decode_query_params(parsed).collect()}
    assert got == {"a": "2", "e": "x=y&z", "f": "A B", "g": "中"}


def test_clean_events_codes_and_server_fields(spark):
    values = [line(query="en=e_l&ip=9.9.9.9&s_time=1&kv_color=red&c_time=12x"),
              line(query="en=e_zz"), line(query="u_ud=u1"), line(query="en=e_pv&en=")]
    typed = etl.typed_lines(lines_df(spark, values))
    rows = etl.accepted_events(typed).collect()
    assert len(rows) == 2 and typed.where("reason = 'bad_event'").count() == 2
    first = [r for r in rows if r.en == "e_l"][0]
    assert (first.ip, first.s_time, first.kv, first.c_time) == ("1.2.3.4", 1772411374307, {"kv_color": "red"}, None)


def test_row_key_crc(spark):
    df = spark.createDataFrame([(1, "123", None, None), (1, "123", "", "e_l")], "s_time long, u_ud string, u_mid string, en string")
    keys = [r.k for r in df.select(etl.row_key(F.col("s_time"), F.col("u_ud"), F.col("u_mid"), F.col("en")).alias("k")).collect()]
    assert keys[0] == "1—86445522"
    assert zlib.crc32(b"123") == 2286445522
    assert keys[1] == f"1—{zlib.crc32(b'123e_l') % 100000000}"


def test_merge_equal_keys(spark):
    values = [line(query="en=e_pv&u_ud=u1&p_url=a"), line(query="en=e_pv&u_ud=u1&p_url=b"), line(query="en=e_pv&u_ud=u2")]
    merged = etl.key_and_merge_events(etl.clean_events(etl.parse_access_log(lines_df(spark, values))))
    rows = {r.u_ud: r for r in merged.collect()}
    assert rows["u1"].n_merged == 2 and rows["u1"].p_url == "b" and rows["u2"].n_merged == 1


def test_ip_range_lookup_edges(spark):
    ranges = spark.createDataFrame([
        (0x0A000000, 0x0A0000FF, "局域网", "LAN IPDB.EXAMPLE"),
        (0x01000000, 0x0103FFFF, "Quenby省Ashport市", "Carrier IPDB.EXAMPLE"),     # spans four /16 blocks
        (0xC8000000, 0xC80000FF, "Norland自治区Tarn市", "Other"),
        (0xF0000000, 0xF00000FF, "Penrose市Fallow区", "Big"),                     # above 2^31
    ], "begin_ip long, end_ip long, location string, area string")
    events = spark.createDataFrame([(ip,) for ip in
                                    ["10.0.0.0", "10.0.0.255", "1.2.200.7", "1.4.0.0", "200.0.0.9", "240.0.0.1", "300.1.1.1", "x", None]],
                                   "ip string")
    out = {r.ip: r for r in etl.ip_range_lookup(events, ranges).collect()}
    assert (out["10.0.0.0"].country, out["10.0.0.0"].province, out["10.0.0.255"].area) == ("中国", "上海市", "LAN")
    assert (out["1.2.200.7"].province, out["1.2.200.7"].city) == ("Quenby省", "Ashport市")
    assert out["1.4.0.0"].location == "unknown"
    assert (out["200.0.0.9"].province, out["200.0.0.9"].city) == ("Norland自治区", "Tarn市")
    assert (out["240.0.0.1"].ip_number, out["240.0.0.1"].city) == (0xF0000001, "Fallow区")
    assert out["300.1.1.1"].ip_number is None and out["x"].country == "unknown"
    assert len(out) == 9


def test_overlapping_ranges_are_refused(spark):
    ranges = spark.createDataFrame([(1, 10, "a", "b"), (5, 20, "c", "d")], "begin_ip long, end_ip long, location string, area string")
    try:
        etl.validate_ranges(etl.range_buckets(ranges))
    except ValueError:
        return
    raise AssertionError("overlap not detected")


def test_region_cases(spark):
    texts = ["局域网", "Quenby省Ashport市", "Quenby省", "Morwick市Fallow区", "Morwick市Old县", "Morwick市", "Norland自治区Tarn市",
             "Kesh特别行政区", "Republic of Varne", " Quenby省Ashport市 "]
    df = spark.createDataFrame([(i, i, t, "") for i, t in enumerate(texts)], "begin_ip long, end_ip long, location string, area string")
    got = [(r.country, r.province, r.city) for r in etl.enrich_region(df).orderBy("begin_ip").collect()]
    assert got == [("中国", "上海市", "unknown"), ("中国", "Quenby省", "Ashport市"), ("中国", "Quenby省", "unknown"),
                   ("中国", "Morwick市", "Fallow区"), ("中国", "Morwick市", "Old县"), ("中国", "Morwick市", "unknown"),
                   ("中国", "Norland自治区", "Tarn市"), ("中国", "Kesh特别行政区", "unknown"),
                   ("unknown", "unknown", "unknown"), ("中国", "Quenby省", "Ashport市")]


def _day_platform(df, col):
    return {(r.event_date, r.platform): r[col] for r in df.collect()}


def test_kpi_laws(spark, data_root):
    d = f"{data_root}/sf0.01"
    events = weblog.events(spark, d).cache()
    new = _day_platform(kpis.new_users(events), "new_install_users")
    active = _day_platform(kpis.active_users(events), "active_users")
    for key, n in new.items():
        assert active[key] >= n
    for (day, plat), n in active.items():
        if plat == "all":
            parts = [v for (d2, p2), v in active.items() if d2 == day and p2 != "all"]
            assert max(parts) <= n <= sum(parts)
    by_browser = kpis.active_users(events, by_browser=True).where(F.col("browser_version") == "all")
    sums = {}
    for r in by_browser.collect():
        sums[(r.event_date, r.platform)] = sums.get((r.event_date, r.platform), 0) + r.active_users
    for key, n in active.items():
        assert sums[key] >= n
    pv = kpis.page_views(events).where(F.col("browser_version") == "all").groupBy("event_date", "platform").agg(F.sum("pv").alias("pv"))
    qualifying = events.where((F.col("en") == "e_pv") & F.col("p_url").isNotNull()).count()
    days = {r.event_date: 0 for r in pv.collect()}
    for r in pv.where(F.col("platform") == "all").collect():
        days[r.event_date] += r.pv
    assert sum(days.values()) == qualifying
    events.unpersist()
