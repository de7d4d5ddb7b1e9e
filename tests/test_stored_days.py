"""Reports added up from stored days: merging, loading a day again, and loading parts of a report."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from flowlens.operators import kpis, relational, traffic, visitors
from flowlens.plans import reports, tasks

from .oracle import spark_rows


def folder():
    return tempfile.mkdtemp(prefix="stored-days-")


def test_value_counts_add_up_in_any_grouping(spark):
    rows = [(d, "a|b" if i % 3 else "a=", "r", f"m|{i % 5}=") for d in range(4) for i in range(d * 7, 40)] + [(1, "x", None, None)]
    df = spark.createDataFrame(rows, "day int, area string, road string, monitor string")
    whole = spark_rows(relational.value_counts(df, ["area", "road"], "monitor"))
    days = relational.value_counts(df, ["day", "area", "road"], "monitor")
    assert sorted(spark_rows(relational.merge_value_counts(days, ["area", "road"])), key=repr) == sorted(whole, key=repr)
    half = relational.merge_value_counts(days.where("day < 2"), ["area", "road"]).unionByName(days.where("day >= 2").drop("day"))
    assert sorted(spark_rows(relational.merge_value_counts(half, ["area", "road"])), key=repr) == sorted(whole, key=repr)


def test_a_day_of_road_flow_loaded_again_replaces_only_itself(spark, data_root):
    base, small = folder(), folder()
    tasks.load_road_flow_days(spark, f"{data_root}/sf0.001", base)
    before = {r["date"]: r["n"] for r in spark.read.parquet(f"{base}/road_flow_days").groupBy(F.col("date").cast("string")).agg(F.sum("car_count").alias("n")).collect()}
    spark.read.parquet(f"{data_root}/sf0.001/passages.parquet").where("date = '2026-03-09'").limit(5).write.parquet(f"{small}/passages.parquet")
    spark.createDataFrame([(f"{i:02d}", f"area {i}") for i in range(30)], "area_id string, area_name string").write.parquet(f"{small}/areas.parquet")
    tasks.load_road_flow_days(spark, small, base)
    after = spark.read.schema(traffic.DAY_FLOW_SCHEMA).parquet(f"{base}/road_flow_days").groupBy("date").agg(F.sum("car_count").alias("n")).collect()
    assert {r["date"]: r["n"] for r in after} == before | {"2026-03-09": 5}


def test_visitors_of_days_loaded_one_by_one(spark):
    base, schema = folder(), "event_date date, pl string, u_ud string"
    day = lambda n: dt.date(2026, 3, n)
    first = [(day(1), "web", "a"), (day(1), "app", "a"), (day(1), "web", "b"), (day(1), None, None), (day(1), "all", "z")]
    reports.load_visitor_days(spark.createDataFrame(first, schema), base)
    reports.load_visitor_days(spark.createDataFrame([(day(2), "web", "c"), (day(2), "web", "x")], schema), base)
    reports.load_visitor_days(spark.createDataFrame([(day(2), "web", "c"), (day(2), "web", "a"), (day(8), "web", "d")], schema), base)
    numbers = spark.read.parquet(f"{base}/visitor_numbers")
    assert numbers.count() == numbers.select("number").distinct().count() == 6
    found = visitors.period_active_users(spark.read.schema(visitors.DAYS_SCHEMA).parquet(f"{base}/visitor_days"))
    counts = {(r["type"], r["calendar"].day, r["platform"]): (r["active_users"], r["user_days"]) for r in found.where("type in ('week', 'month')").collect()}
    assert counts == {("week", 1, "all"): (4, 5), ("week", 1, "web"): (3, 4), ("week", 1, "app"): (1, 1), ("week", 1, "unknown"): (0, 0),
                      ("week", 8, "all"): (1, 1), ("week", 8, "web"): (1, 1),
                      ("month", 1, "all"): (5, 6), ("month", 1, "web"): (4, 5), ("month", 1, "app"): (1, 1), ("month", 1, "unknown"): (0, 0)}


def test_referrer_measures_load_apart(spark):
    base, keys = folder(), "event_date date, platform string, source_id int"
    stats = spark.createDataFrame([(dt.date(2026, 3, 1), "web", 3, 5, 6)], f"{keys}, active_users long, sessions long")
    bounces = spark.createDataFrame([(dt.date(2026, 3, 1), "web", 3, 2), (dt.date(2026, 3, 1), "web", 4, 1)], f"{keys}, bounce_sessions long")
    reports.load_inbound(stats, base, "2026-03-16")
    once = sorted(reports.load_inbound(bounces, base, "2026-03-17").collect())
    assert [tuple(r)[2:6] for r in once] == [(3, 5, 6, 2), (4, 0, 0, 1)] and [r["created"].day for r in once] == [16, 17]
    assert sorted(reports.load_inbound(stats, base, "2026-03-20").collect()) == once


def test_values_named_all_count_where_there_is_no_total(spark):
    events = spark.createDataFrame([(dt.date(2026, 3, 1), "web", s, t) for s, t in (("all", 1000), ("all", 3000), ("s", 5000))],
                                   "event_date date, pl string, u_sd string, s_time long").withColumns({"browser": F.lit("x"), "browser_v": F.lit("1"), "en": F.lit("e_pv")})
    assert {r["platform"]: r["sessions"] for r in kpis.sessions(events).collect()} == {"web": 2, "all": 2}
