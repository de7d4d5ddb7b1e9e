"""Work and memory of jobs must follow the size of their tables."""

from pyspark.sql import functions as F

from flowlens.operators import traffic
from flowlens.operators.relational import partitions_for
from flowlens.plans import reports
from flowlens.sources import catalog


def plan_of(df):
    return df._jdf.queryExecution().toString()


def test_following_cars_takes_one_shuffle_that_grows_with_the_table(spark, monkeypatch):
    assert partitions_for(spark.range(1000), rows=10) == 100
    monkeypatch.setattr(traffic, "partitions_for", lambda df: 77)
    schema = "passage_id long, date string, monitor_id string, camera_id string, car string, action_time string, speed int, road_id string, area_id string"
    cleaned = traffic.clean_passages(spark.createDataFrame([], schema).repartition(2))
    along = plan_of(traffic.link_travel_times(cleaned)).split("== Physical Plan ==")[1]
    assert along.count("hashpartitioning(car") == 1 and ", 77)" in along


def test_column_values_are_counted_in_parts_that_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(catalog, "partitions_for", lambda df: 77)
    rows = spark.createDataFrame([(1, "a"), (2, "A"), (2, ""), (None, None)], "n long, t string")
    profile = catalog.column_profile(rows)
    assert ", 77)" in plan_of(profile)
    assert {tuple(r) for r in profile.collect()} == {("n", "bigint", 4, 1, 2), ("t", "string", 4, 1, 3)}


def test_keys_of_all_dimensions_come_from_one_pass(spark):
    rows = spark.range(3).selectExpr("cast(id as string) as a", "'x' as b")
    keys = reports._natural_keys(rows, {"first": ["a"], "second": ["b"], "both": ["a", "b"]})
    assert plan_of(keys).split("== Physical Plan ==")[1].count("Range (") == 1
    assert {tuple(r) for r in keys.collect()} == {*(("first", str(i)) for i in range(3)), ("second", "x"), *(("both", f"{i}|x") for i in range(3))}


def test_a_stored_report_is_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def seen(value: int) -> int:
        computed.add(1)
        return value

    days = spark.range(5).selectExpr("date'2026-03-01' + cast(id as int) as event_date", "'web' as platform", "id")
    report = days.select("event_date", "platform", F.udf(seen, "long")("id").alias("views")).where("views >= 0")
    stored = reports.store_report(report, str(tmp_path), "views", {"date": reports.REPORT_DATE, "platform": ["platform"]}, reports.USER_KEYS, ["views"], "2026-03-16")
    assert sorted(r["views"] for r in stored.collect()) == [0, 1, 2, 3, 4] and computed.value <= 10
