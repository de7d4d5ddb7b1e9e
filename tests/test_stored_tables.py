"""Jobs that keep tables between runs: nothing stored is lost, doubled or changed by another run."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from flowlens.operators import weblog as etl
from flowlens.operators.kpis import valid_member
from flowlens.plans import reports, tables, tasks, weblog
from flowlens.plans import traffic as traffic_jobs
from flowlens.sources import files
from flowlens.sources.regex_log import parse_regex_log

SEP = "^A"
RANGES = "begin_ip long, end_ip long, location string, area string"


def folder():
    return tempfile.mkdtemp(prefix="stored-")


def save(spark, data_dir, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{data_dir}/{name}.parquet")


def log_line(day, query):
    """A made-up collector line at noon (UTC) of a day in March 2026."""
    second = int(dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc).timestamp())
    return (f"10.0.0.1{SEP}{second}.5{SEP}host{SEP}/log.gif?{query}",)


def web_data(spark, lines):
    data_dir = folder()
    save(spark, data_dir, "access_log", lines, "value string")
    save(spark, data_dir, "ip_ranges", [(0x0A000000, 0x0A0000FF, "局域网", "LAN")], RANGES)
    save(spark, data_dir, "members", [("m1", dt.date(2026, 1, 1), None)], "member_id string, created date, last_visit_date date")
    return data_dir


def test_late_passages_add_to_a_stored_date(spark):
    def message(car):
        return (f"2026-03-05\t0001\t00001\t{car}\t2026-03-05 10:00:00\t50\t1\t01",)

    first, late, warehouse = folder(), folder(), folder()
    save(spark, first, "passage_feed", [message("A"), message("B"), ("broken",)], "value string")
    save(spark, late, "passage_feed", [message("C")], "value string")
    for data_dir, load in ((first, "one"), (late, "two"), (first, "one")):
        tasks.load_passage_lines(spark, data_dir, warehouse, load)
    assert sorted(r.car for r in spark.read.parquet(f"{warehouse}/passages").collect()) == ["A", "B", "C"]
    assert spark.read.parquet(f"{warehouse}/passage_rejects").count() == 1


def test_the_member_register_remembers_earlier_runs(spark):
    warehouse = folder()
    reports.member_register(spark, web_data(spark, [log_line(9, "en=e_pv&u_mid=m2")]), warehouse)
    later = reports.member_register(spark, web_data(spark, [log_line(10, "en=e_pv&u_mid=m3"), log_line(10, "en=e_pv&u_mid=m1")]), warehouse)
    assert {r.member_id: (r.created, r.last_visit_date) for r in later.collect()} == {
        "m1": (dt.date(2026, 1, 1), dt.date(2026, 3, 10)), "m2": (dt.date(2026, 3, 9),) * 2, "m3": (dt.date(2026, 3, 10),) * 2}


def test_a_crashed_version_blocks_nothing(spark):
    base = folder()
    files.publish(spark.range(3), base)
    spark.range(9).write.parquet(f"{base}/v2-unfinished")
    assert files.read_current(spark, base, "id bigint").count() == 3
    assert files.publish(spark.range(5), base) == 2
    assert files.read_current(spark, base, "id bigint").count() == 5


def test_the_later_of_two_runs_fails_and_loses_nothing(spark):
    base = folder()
    files.publish(spark.range(3), base)

    def meanwhile(current):
        files.update(spark, base, "id bigint", lambda now: now.union(spark.range(10, 12)))
        return current.union(spark.range(20, 22))

    with pytest.raises(files.VersionTaken):
        files.update(spark, base, "id bigint", meanwhile)
    assert sorted(r.id for r in files.read_current(spark, base, "id bigint").collect()) == [0, 1, 2, 10, 11]
    repeated = files.update(spark, base, "id bigint", lambda now: now.union(spark.range(20, 22)))
    assert repeated.count() == 7 and files.current_version(spark, base)[0] == 3


def test_ingesting_a_day_again_leaves_other_days_alone(spark):
    lines = [log_line(9, "en=e_pv&u_ud=a"), log_line(9, "en=e_pv&u_ud=a"), log_line(10, "en=e_pv&u_ud=b"), log_line(10, "en=e_x"), ("junk",)]
    warehouse = folder()
    assert weblog.ingest_access_log(spark, web_data(spark, lines), warehouse).count() == 2
    audit = spark.read.parquet(f"{warehouse}/etl_audit").first()
    assert (audit.input_lines, audit.unparsed, audit.bad_event, audit.accepted, audit.output_events) == (5, 1, 1, 3, 2)
    assert sorted(r.reason for r in spark.read.parquet(f"{warehouse}/rejected_lines").collect()) == ["bad_event", "field_count"]
    again = weblog.ingest_access_log(spark, web_data(spark, [log_line(10, "en=e_pv&u_ud=c"), log_line(9, "en=e_pv&u_ud=x")]), warehouse, "2026-03-10")
    assert [r.u_ud for r in again.collect()] == ["c"]
    assert sorted(r.u_ud for r in spark.read.parquet(f"{warehouse}/events").collect()) == ["a", "c"]


def test_a_platform_may_contain_a_bar(spark):
    data_dir = web_data(spark, [log_line(9, "en=e_l&u_ud=a&u_sd=s&pl=ios%7Cbeta"), log_line(9, "en=e_l&u_ud=b&u_sd=t&pl=ios")])
    rows = reports.stats_user_report(spark, data_dir, "2026-03-11", folder()).collect()
    assert sorted(r.platform for r in rows) == ["all", "ios", "ios|beta"]
    kpis = reports.resolve_dimension_ids(spark, web_data(spark, [log_line(9, "en=e_pv&u_ud=a&u_sd=s&p_url=x&pl=web")])).where("dimension = 'kpi'")
    assert sorted(r.natural_key for r in kpis.collect()) == ["5", "6"]


def test_results_do_not_depend_on_the_session_time_zone(spark, data_root):
    jobs = (weblog.events_between, traffic_jobs.passage_time_keys, traffic_jobs.cars_per_time_slot, tables.parse_readings)
    found = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows = [job(spark, f"{data_root}/sf0.001") for job in jobs]
            plain = [df.select(*[F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]) for df in rows]
            found.append([sorted(map(repr, df.collect())) for df in plain])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] and all(found[0])


def test_endings_and_json_are_read_strictly(spark):
    ids = spark.createDataFrame([("abc1",), ("abc1\n",), ("a" * 33,)], "u_mid string")
    assert [r[0] for r in ids.select(valid_member(F.col("u_mid"))).collect()] == ["abc1", None, None]
    texts = ['{"topNum":["3"]}', '{"topNum":["3"]} junk', '{"topNum":["3"]', "", None, ' {"topNum":["3"]} ']
    settings = tasks.task_settings(spark.createDataFrame([(i, "t", x) for i, x in enumerate(texts)], "task_id long, task_name string, task_param string"))
    assert [r.top_num for r in settings.orderBy("task_id").collect()] == [3, None, None, None, None, 3]


def test_a_log_line_is_split_only_as_a_whole(spark):
    fields = ["10.0.0.1", "-", "09/Mar/2026", 'GET /?q=\\"x\\"', "200", "43", None, "-", "agent one", "-", "host"]
    line = " ".join("body" if f is None else f'"{f}"' for f in fields)
    rows = parse_regex_log(spark.createDataFrame([(line,), ("x " + line,), (line + " x",), (line + "\n",), (None,)], "value string")).collect()
    assert list(rows[0]) == ["body" if f is None else f for f in fields]
    assert all(set(r) == {None} for r in rows[1:])


def test_long_log_fields_are_read(spark):
    agents = ["x" * 100_000, '\\"' * 50_000]
    start = " ".join(['"a"'] * 6 + ["-", '"b"'])
    rows = parse_regex_log(spark.createDataFrame([(f'{start} "{x}" "c" "d"',) for x in agents] + [(f'{start} "{agents[0]}',)], "value string")).collect()
    assert [r["http_user_agent"] for r in rows] == [*agents, None]


def test_a_task_with_unreadable_settings_fails(spark):
    data_dir = folder()
    save(spark, data_dir, "task_params", [(1, "busiest monitors", "{broken")], "task_id long, task_name string, task_param string")
    with pytest.raises(ValueError):
        tasks.run_task(spark, data_dir, 1)


def test_reports_decode_the_log_once_and_locate_only_when_asked(spark):
    lines = spark.createDataFrame([log_line(9, "en=e_pv&u_ud=a")], "value string")
    plan = etl.ingest_events(lines, None)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("hashpartitioning") == 1
    assert "country" not in etl.ingest_events(lines, None).columns
