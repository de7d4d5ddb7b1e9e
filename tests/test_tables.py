"""General table operators on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from flowlens.operators import relational as rel
from flowlens.operators.reports import date_dimension
from flowlens.plans.tables import monthly_extremes, parse_readings_lines


def test_secondary_sorts_are_numeric(spark):
    df = spark.createDataFrame([("a", 22), ("a", 221), ("a", 20), ("b", 3), ("b", 77), ("b", 54), ("c", 9), ("c", 10)],
                               "key string, value int")
    asc = {r.key: r["values"] for r in rel.secondary_sort(df, "key", "value", ",", False).collect()}
    assert asc == {"a": "20,22,221", "b": "3,54,77", "c": "9,10"}
    desc = {r.key: r["values"] for r in rel.secondary_sort(df, "key", "value", "-", True).collect()}
    assert desc["c"] == "10-9"


def test_two_level_aggregate(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (2, 4.0), (2, 5.0), (2, 6.0), (3, None)],
                               "k int, v double")
    r = rel.two_level_aggregate(df, "k", "v").collect()[0]
    assert (r.total, r.groups) == (9.0, 2)
    empty = rel.two_level_aggregate(df.limit(0), "k", "v").collect()[0]
    assert (empty.total, empty.groups) == (0.0, 0)


def test_joins_count_like_key_value_pairs(spark):
    left = spark.createDataFrame([(3, "a")] * 5 + [(8, "b")], "k int, l string")
    right = spark.createDataFrame([(3, "x"), (3, "y"), (4, "z"), (6, "w")], "k int, r string")
    assert left.join(right, "k", "inner").count() == 10
    assert left.join(right, "k", "left").count() == 11
    assert left.join(right, "k", "right").count() == 12


def test_zip_rows_matches_sorted_pairing(spark):
    left = spark.createDataFrame([(k,) for k in (50, 3, 17, 8, 99, 1)], "a long")
    right = spark.createDataFrame([(k,) for k in (7, 2, 5)], "b long")
    got = [(r.position, r.a, r.b) for r in rel.zip_rows(left, right, "a", "b").orderBy("position").collect()]
    assert got == [(1, 1, 2), (2, 3, 5), (3, 8, 7)]


def test_row_index_is_dense_over_many_buckets(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    idx = rel.with_row_index(df, "k", buckets=13).orderBy("position").collect()
    assert [r.position for r in idx] == list(range(1, 1001))
    assert [r.k for r in idx] == list(range(1000))


def test_subtract_drops_every_match_and_keeps_other_repeats(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v int")
    right = spark.createDataFrame([(1,), (None,)], "v int")
    assert sorted(r.v for r in rel.subtract_rows(left, right, ["v"]).collect()) == [2, 2]


def test_cogroup_empty_side(spark):
    left = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "k int, v string")
    right = spark.createDataFrame([(1, 10), (3, 30)], "k int, w int")
    out = {r.key: (r.left, r.right) for r in rel.cogroup(left, right, "k", "k", "v", "w").collect()}
    assert out == {1: (["a", "b"], [10]), 2: (["c"], []), 3: ([], [30])}


def test_samples_are_reproducible(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "pid")
    a = rel.sample_fraction(df, 0.01, 5, "pid")
    assert sorted(a.collect()) == sorted(rel.sample_fraction(df.repartition(7), 0.01, 5, "pid").collect())
    n = a.count()
    assert abs(n - 200) <= 5 * (20000 * 0.01 * 0.99) ** 0.5
    e = rel.sample_exact(df, 1000, 5, "pid")
    rows = e.collect()
    assert len(rows) == len({r.pid for r in rows}) == 1000
    assert sorted(rows) == sorted(rel.sample_exact(df.repartition(3), 1000, 5, "pid").collect())
    assert rel.sample_exact(df.limit(10), 1000, 5, "pid").count() == 10


def test_word_count_modes(spark):
    df = spark.createDataFrame([("hello world　Hello  world",), (None,), ("",)], "text string")
    got = {r.word: r["count"] for r in rel.word_count(df, "text").collect()}
    assert got == {"hello": 1, "Hello": 1, "world": 2}
    spaced = {r.word: r["count"] for r in rel.word_count(df, "text", "space").collect()}
    assert spaced[""] == 2


def test_readings_and_monthly_extremes(spark):
    # Made-up readings: two months with several days, then one malformed line of each kind.
    good = {"2001-03-04 00:00:00": 7, "2001-03-04 23:59:59": 12, "2001-03-09 08:30:00": 12, "2001-03-20 10:00:00": -3,
            "2002-11-30 06:15:00": -8, "2002-11-01 06:15:00": 0}
    bad = ["2001-02-29 10:00:00\t5c", "2001-03-04 24:00:00\t5c", "2001-03-04 10:00:00\t5", "2001-03-04 10:00:00 5c",
           "2001-03-04 10:00:00\tabc", "", "2001-03-04 10:00:00\t5c\r", "2001-03-04 10:00:00\t5c\n"]
    lines = spark.createDataFrame([(v,) for v in [f"{t}\t{c}c" for t, c in good.items()] + bad], "value string")
    readings = parse_readings_lines(lines)
    assert readings.count() == len(good)
    got = [(r.year, r.month, r.day.day, r.temp) for r in monthly_extremes(readings).orderBy("year", "month", "rank").collect()]
    assert got == [(2001, 3, 4, 12), (2001, 3, 9, 12), (2002, 11, 1, 0), (2002, 11, 30, -8)]


def test_date_dimension_weeks(spark):
    dates = spark.createDataFrame([(dt.date(2019, 12, 25),), (dt.date(2024, 1, 7),)], "event_date date")
    rows = {(r.type, r.calendar): r for r in date_dimension(dates).collect()}
    day = rows[("day", dt.date(2019, 12, 25))]
    assert (day.year, day.season, day.month, day.week, day.day) == (2019, 4, 12, 52, 25)
    assert rows[("day", dt.date(2024, 1, 7))].week == 2
    week = rows[("week", dt.date(2019, 12, 22))]
    assert (week.month, week.week, week.day) == (12, 52, 0)
    assert ("season", dt.date(2019, 10, 1)) in rows and ("year", dt.date(2019, 1, 1)) in rows
