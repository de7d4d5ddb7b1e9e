"""Jobs without reference SQL, checked by laws, round trips and brute force on the sf0.01 tables."""

import tempfile

from pyspark.sql import functions as F

from flowlens.operators import cells, kpis
from flowlens.operators import traffic as ops
from flowlens.operators import weblog as etl
from flowlens.plans import reports, tasks, traffic, weblog

CODES = {"e_l", "e_pv", "e_crt", "e_cs", "e_cr", "e_e"}


def test_distribute_sort_layout(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = traffic.distribute_sort(spark, d, partitions=5).select("partition", "monitor_id", "passage_id", "action_time").collect()
    where = {}
    for r in rows:
        where.setdefault(r.monitor_id, set()).add(r.partition)
    assert all(len(p) == 1 for p in where.values())
    timed = traffic.distribute_sort(spark, d, partitions=5).select(
        "partition", ops.passage_time(spark.read.parquet(f"{d}/passages.parquet")).alias("t")).collect()
    last = {}
    for r in timed:
        if r.t is not None:
            assert last.get(r.partition) is None or last[r.partition] <= r.t
            last[r.partition] = r.t
    assert len(rows) == spark.read.parquet(f"{d}/passages.parquet").count()


def test_cells_round_trip(spark, data_root):
    events = weblog.events(spark, f"{data_root}/sf0.01")
    stored = etl.rows_to_cells(events).withColumns({"ts": F.lit(1).cast("long"), "seq": F.monotonically_increasing_id(),
                                                    "op": F.lit("put")})
    back = cells.cells_to_rows(cells.current_cells(stored), "info", {"u_ud": "string", "en": "string", "s_time": "bigint"})
    got = sorted((r.row_key, r.u_ud, r.en, r.s_time) for r in back.collect())
    want = sorted((r.row_key, r.u_ud, r.en, r.s_time) for r in events.select("row_key", "u_ud", "en", "s_time").collect())
    assert got == want


def test_passage_lines_law(spark, data_root):
    d = f"{data_root}/odd"
    lines = spark.read.parquet(f"{d}/passage_feed.parquet").select("value")
    wh = tempfile.mkdtemp(prefix="wh-")
    accepted = tasks.load_passage_lines(spark, d, warehouse=wh)
    rejected = spark.read.parquet(f"{wh}/passage_rejects")
    assert accepted.count() + rejected.count() == lines.count()
    assert accepted.where(F.col("action_time").isNull() | F.col("speed").isNull() | F.col("date").isNull()).count() == 0
    assert spark.read.parquet(f"{wh}/passages").count() == accepted.count()


def test_task_runs(spark, data_root):
    d = f"{data_root}/sf0.01"
    p = ops.passages_between(spark.read.parquet(f"{d}/passages.parquet"), "2026-03-02", "2026-03-15")
    busiest = tasks.run_task(spark, d, 2).collect()
    assert busiest == ops.top_monitors(p, spark.read.parquet(f"{d}/cameras.parquet"), 3).collect()
    settings = {r.task_id: r for r in tasks.resolve_task_params(spark, d).collect()}
    assert settings[10].start_date is None and settings[9].cars == [] and settings[12].start_date > settings[12].end_date
    wh = tempfile.mkdtemp(prefix="wh-")
    report = tasks.monitor_health_report(spark, d, 1, warehouse=wh)
    health = ops.monitor_health(ops.passages_between(spark.read.parquet(f"{d}/passages.parquet"), "2026-03-02", "2026-03-08"),
                                spark.read.parquet(f"{d}/cameras.parquet"))
    assert sorted(report.drop("task_id").collect()) == sorted(health.collect())
    assert spark.read.parquet(f"{wh}/monitor_health_totals").count() == 1


def test_ingest_laws(spark, data_root):
    d = f"{data_root}/odd"
    events = weblog.events(spark, d)
    rows = events.collect()
    assert all(r.en in CODES and r.s_time is not None for r in rows)
    keys = [(r.s_time, r.u_ud, r.u_mid, r.en) for r in rows]
    assert len(keys) == len(set(keys))
    again = weblog.events(spark, d).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))
    audit = weblog.etl_audit(spark, d).collect()[0]
    assert audit.input_lines == audit.unparsed + audit.bad_event + audit.accepted
    assert audit.output_events == len(rows) <= audit.accepted


def test_user_agent_labels(spark):
    # Made-up agent strings of common shapes.
    agents = {
        "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/60.0.4412.91 Safari/537.36":
            ("Chrome", "60.0.4412.91", "Windows", "Windows 10"),
        "Mozilla/5.0 (Windows NT 6.1; WOW64; Trident/7.0; rv:11.0) like Gecko": ("IE", "11.0", "Windows", "Windows 7"),
        "Mozilla/5.0 (X11; Ubuntu; Linux x86_64; rv:92.0) Gecko/20100101 Firefox/92.0": ("Firefox", "92.0", "Linux", "Ubuntu"),
        "Mozilla/5.0 (iPhone; CPU iPhone OS 16_2 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) Mobile/15E148":
            ("Mobile Safari", None, "iOS", "iOS 16.2"),
        "shopcrawl/2.51 (+https://crawler.example/about)": ("Crawler", "2.51", None, None),
        "": (None, None, None, None),
    }
    df = spark.createDataFrame([(a,) for a in agents], "b_iev string")
    got = {r.b_iev: (r.browser, r.browser_v, r.os, r.os_v) for r in etl.enrich_user_agent(df).collect()}
    assert got == agents


def test_reports_agree_with_kpis(spark, data_root):
    d = f"{data_root}/sf0.01"
    wh = tempfile.mkdtemp(prefix="wh-")
    report = {(r.event_date, r.platform): r for r in reports.stats_user_report(spark, d, "2026-03-16", wh).collect()}
    events = weblog.events(spark, d)
    members = spark.read.parquet(f"{d}/members.parquet")
    for df, col in ((kpis.active_users(events), "active_users"), (kpis.new_members(events, members), "new_members"),
                    (kpis.sessions(events), "sessions_length")):
        for r in df.collect():
            assert report[(r.event_date, r.platform)][col] == r[col]
    again = {(r.event_date, r.platform): r for r in reports.stats_user_report(spark, d, "2026-03-20", wh).collect()}
    assert again == report
    browsers = reports.stats_browser_report(spark, d, "2026-03-16", wh)
    pv = {(r.event_date, r.platform, r.browser, r.browser_version): r.pv for r in kpis.page_views(events).collect()}
    for r in browsers.collect():
        assert r.pv == pv.get((r.event_date, r.platform, r.browser, r.browser_version), 0)


def test_daily_partitions_reload(spark, data_root):
    d = f"{data_root}/sf0.01"
    wh = tempfile.mkdtemp(prefix="wh-")
    first = reports.load_daily_partitions(spark, d, "2026-03-10", warehouse=wh).collect()
    second = reports.load_daily_partitions(spark, d, "2026-03-10", warehouse=wh).collect()
    assert first and sorted(first) == sorted(second)
    assert all((r.year, r.month, r.day) == (2026, 3, 10) for r in first)


def test_member_register_rerun_is_idempotent(spark, data_root):
    d = f"{data_root}/sf0.01"
    wh = tempfile.mkdtemp(prefix="wh-")
    first = sorted(reports.member_register(spark, d, warehouse=wh).collect())
    second = sorted(reports.member_register(spark, d, warehouse=wh).collect())
    assert first == second
    known = {r.member_id: r for r in spark.read.parquet(f"{d}/members.parquet").collect()}
    for r in first:
        if r.member_id in known:
            assert r.created == known[r.member_id].created
            old = known[r.member_id].last_visit_date
            assert old is None or r.last_visit_date >= old


def test_export_job_round_trip(spark, data_root):
    d = f"{data_root}/sf0.01"
    target = tempfile.mkdtemp(prefix="export-") + "/roads"
    once = sorted(r.value for r in reports.export_delimited(spark, d, target).collect())
    twice = sorted(r.value for r in reports.export_delimited(spark, d, target).collect())
    rows = traffic.area_top_roads(spark, d).collect()
    want = sorted("\t".join(str(v) for v in (r.area_name, r["rank"], r.road_id, r.car_count, r.monitor_infos, r.flow_level))
                  for r in rows)
    assert once == twice == want
