"""Physical-plan checks: what Spark will run for the jobs, read through ``explain``."""

import contextlib
import io

import pytest

from flowlens.plans import cells, tables, traffic, weblog


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = [traffic.area_top_roads, traffic.monitor_health, traffic.route_prefix_counts, traffic.car_trajectories,
        traffic.cars_per_time_slot, traffic.stratified_car_sample, weblog.ingest_access_log, weblog.location_stats,
        weblog.active_users_by_browser, weblog.inbound_stats, cells.get_cells, tables.word_count]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_address_lookup_is_a_hash_join(spark, data_root):
    text = plan_text(weblog.ip_range_lookup(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_top_roads_limit_before_shuffle(spark, data_root):
    text = plan_text(traffic.area_top_roads(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan_text(traffic.monitor_summary(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<monitor_id:string,camera_id:string,area_id:string>" in text


def test_route_windows_are_partitioned_by_car_and_chunk(spark, data_root):
    text = plan_text(traffic.route_prefix_counts(spark, f"{data_root}/sf0.001"))
    assert "hashpartitioning(car#" in text and "_chunk#" in text
