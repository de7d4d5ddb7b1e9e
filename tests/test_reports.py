"""Report tables: upserts, surrogate ids, snapshots and partitioned storage."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from flowlens.operators import reports as ops
from flowlens.plans import reports
from flowlens.sources import files


def test_upsert_changes_only_its_columns(spark):
    schema = "event_date date, platform string, active_users long, new_install_users long, created date"
    target = spark.createDataFrame([
        (dt.date(2026, 3, 1), "web", 10, None, dt.date(2026, 3, 9)),
        (dt.date(2026, 3, 5), "web", 20, None, dt.date(2026, 3, 9)),
    ], schema)
    updates = spark.createDataFrame([(dt.date(2026, 3, 5), "web", 3), (dt.date(2026, 3, 6), "web", 4)],
                                    "event_date date, platform string, new_install_users long")
    once = ops.upsert_columns(target, updates, ["event_date", "platform"], ["new_install_users"], "2026-03-16")
    got = {r.event_date.day: (r.active_users, r.new_install_users, r.created.day) for r in once.collect()}
    assert got == {1: (10, None, 9), 5: (20, 3, 9), 6: (None, 4, 16)}
    twice = ops.upsert_columns(once, updates, ["event_date", "platform"], ["new_install_users"], "2026-03-16")
    assert sorted(twice.collect()) == sorted(once.collect())


def test_snapshots_and_stable_ids(spark):
    base = tempfile.mkdtemp(prefix="dims-")
    keys = spark.createDataFrame([("platform", "web"), ("platform", "ios"), ("date", "2026-03-01")], "dimension string, natural_key string")
    first = {(r.dimension, r.natural_key): r.id for r in reports.resolve_ids(keys, f"{base}/d").collect()}
    more = keys.unionByName(spark.createDataFrame([("platform", "android")], "dimension string, natural_key string"))
    second = {(r.dimension, r.natural_key): r.id for r in reports.resolve_ids(more, f"{base}/d").collect()}
    assert all(second[k] == v for k, v in first.items())
    assert second[("platform", "android")] == 3 and len(set(v for (d, _), v in second.items() if d == "platform")) == 3
    third = {(r.dimension, r.natural_key): r.id for r in reports.resolve_ids(more, f"{base}/d").collect()}
    assert third == second
    assert files.current_version(spark, f"{base}/d")[0] == 3


def test_combine_measures_fills_zero(spark):
    a = spark.createDataFrame([("d1", "web", 5)], "event_date string, platform string, x long")
    b = spark.createDataFrame([("d2", "web", 7)], "event_date string, platform string, y long")
    out = {(r.event_date, r.platform): (r.x, r.y) for r in ops.combine_measures([a, b], ["event_date", "platform"], ["x", "y"]).collect()}
    assert out == {("d1", "web"): (5, 0), ("d2", "web"): (0, 7)}


def test_view_depth_report_rerun_is_idempotent(spark, data_root):
    d = f"{data_root}/sf0.01"
    wh = tempfile.mkdtemp(prefix="wh-")
    first = reports.view_depth_report(spark, d, run_date="2026-03-16", warehouse=wh)
    second = reports.view_depth_report(spark, d, run_date="2026-03-17", warehouse=wh)
    assert sorted(first.collect()) == sorted(second.collect())
    assert first.where(F.col("created") != F.lit("2026-03-16").cast("date")).count() == 0
    counts = first.groupBy("kpi_id").count().collect()
    assert {r.kpi_id for r in counts} == {5, 6}


def test_partition_reload_replaces_only_that_day(spark):
    path = tempfile.mkdtemp(prefix="events-") + "/t"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, day int")
    files.write_partitioned(rows, path, ["day"])
    files.write_partitioned(spark.createDataFrame([("c", 2)], "k string, day int"), path, ["day"])
    got = sorted((r.k, r.day) for r in spark.read.parquet(path).collect())
    assert got == [("a", 1), ("c", 2)]


def test_delimited_export_replaces_folder(spark):
    path = tempfile.mkdtemp(prefix="export-") + "/out"
    df = spark.createDataFrame([("A", 1, None)], "a string, b int, c string")
    files.write_delimited(df, path)
    files.write_delimited(df, path)
    assert [r.value for r in spark.read.text(path).collect()] == ["A\t1\t"]
