"""Traffic operators on small rows built here, against hand-worked results and brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from flowlens.operators import traffic as ops

PASSAGE_SCHEMA = ("passage_id long, date string, monitor_id string, camera_id string, car string, "
                  "action_time string, speed int, road_id string, area_id string")


def passages(spark, rows):
    return spark.createDataFrame(rows, PASSAGE_SCHEMA)


def trip(car, monitors, start=dt.datetime(2026, 3, 2, 8, 0, 0), step_minutes=7, first_id=1):
    rows = []
    for i, m in enumerate(monitors):
        t = start + dt.timedelta(minutes=step_minutes * i)
        rows.append((first_id + i, t.strftime("%Y-%m-%d"), m, m + "0", car, t.strftime("%Y-%m-%d %H:%M:%S"), 80, "1", "01"))
    return rows


ROUTE = ["0001", "0002", "0003", "0004", "0005"]


def test_route_prefix_counts_worked_example(spark):
    # One car through 1, 2, 3, 4, 1, 2, 3, 1, 4: prefixes occur 3, 2, 2, 1 and 0 times.
    ms = ["0001", "0002", "0003", "0004", "0001", "0002", "0003", "0001", "0004"]
    counts = ops.route_prefix_counts(passages(spark, trip("A1", ms)), ROUTE)
    assert [r.occurrences for r in counts.orderBy("step").collect()] == [3, 2, 2, 1, 0]
    rates = ops.route_conversion(counts).orderBy("step").collect()
    assert [(r.step, r.rate) for r in rates] == [(2, 0.67), (3, 1.0), (4, 0.5)]


def test_route_prefix_overlapping_repeats(spark):
    counts = ops.route_prefix_counts(passages(spark, trip("A1", ["0001", "0001", "0001"])), ["0001", "0001"])
    assert [r.occurrences for r in counts.orderBy("step").collect()] == [3, 2]


def brute_force_prefixes(rows, route):
    by_car = {}
    for r in rows:
        by_car.setdefault(r[4], []).append((r[5], r[0], r[2]))
    counts = [0] * len(route)
    for seq in by_car.values():
        ms = [m for _, _, m in sorted(seq)]
        for i in range(len(ms)):
            for k in range(1, len(route) + 1):
                if ms[i:i + k] == route[:k]:
                    counts[k - 1] += 1
    return counts


def test_route_prefix_counts_across_hour_chunks(spark):
    rng = random.Random(7)
    rows = []
    pid = 1
    for car in ("C1", "C2", "C3"):
        t = dt.datetime(2026, 3, 2, 22, 0, 0)
        for _ in range(120):
            # Gaps of 1-90 minutes put anywhere from one to many passages in an hour.
            t += dt.timedelta(minutes=rng.choice([1, 2, 5, 30, 61, 90]))
            m = rng.choice(ROUTE[:3] + ["0009"])
            rows.append((pid, t.strftime("%Y-%m-%d"), m, m + "0", car, t.strftime("%Y-%m-%d %H:%M:%S"), 50, "1", "01"))
            pid += 1
    got = ops.route_prefix_counts(passages(spark, rows), ROUTE).orderBy("step").collect()
    assert [r.occurrences for r in got] == brute_force_prefixes(rows, ROUTE)


def test_clock_overflow_orders_trajectory(spark):
    rows = [
        (1, "2026-03-05", "0002", "00020", "X1", "2026-03-05 25:10:00", 50, "1", "01"),
        (2, "2026-03-06", "0001", "00010", "X1", "2026-03-06 00:30:00", 50, "1", "01"),
        (3, "2026-03-06", "0003", "00030", "X1", "2026-03-06 01:10:00", 50, "1", "01"),
    ]
    out = ops.car_trajectories(passages(spark, rows), "0001").collect()
    # 25:10 on the 5th is 01:10 on the 6th; equal times fall back to passage_id.
    assert out[0].trajectory == "0001->0002->0003"
    keys = ops.passage_time_keys(passages(spark, rows)).orderBy("passage_id").collect()
    assert keys[0].event_time == dt.datetime(2026, 3, 6, 1, 10)
    assert keys[0].hour_key == "2026-03-06_01" and keys[0].date_matches is False


def test_speed_bands(spark):
    speeds = [-1, 59, 60, 89, 90, 119, 120, None]
    rows = [(i, "2026-03-02", "0001", "00010", f"C{i}", "2026-03-02 10:00:00", s, "1", "01") for i, s in enumerate(speeds)]
    r = ops.top_speeding_monitors(passages(spark, rows), 3).collect()[0]
    assert (r.high, r.medium, r.normal, r.low) == (1, 2, 2, 1)


def test_flow_levels(spark):
    flows = spark.createDataFrame([("A", str(i), c, "") for i, c in enumerate([150, 151, 160, 161, 170, 171])],
                                  "area_name string, road_id string, car_count long, monitor_infos string")
    out = {r.car_count: r.flow_level for r in ops.area_top_roads(flows, n=6).collect()}
    assert out == {150: "D LEVEL", 151: "C LEVEL", 160: "C LEVEL", 161: "B LEVEL", 170: "B LEVEL", 171: "A LEVEL"}


def test_monitor_health_cases(spark):
    register = spark.createDataFrame([
        ("0001", "a"), ("0001", "b"),   # all seen
        ("0002", "a"), ("0002", "b"),   # one silent
        ("0003", "a"),                  # no traffic
        ("0004", "a"),                  # only a stray seen
        ("0005", "a"), ("0005", "b"),   # a stray with a silent one
        ("0005", "a"),                  # listed twice
    ], "monitor_id string, camera_id string")
    seen = [("0001", "a"), ("0001", "b"), ("0002", "a"), ("0004", "z"), ("0005", "a"), ("0005", "z"), ("0099", "a")]
    rows = [(i, "2026-03-02", m, c, f"C{i}", "2026-03-02 10:00:00", 50, "1", "01") for i, (m, c) in enumerate(seen)]
    h = {r.monitor_id: r for r in ops.monitor_health(passages(spark, rows), register).collect()}
    assert set(h) == {"0001", "0002", "0003", "0004", "0005"}
    assert (h["0001"].working, h["0001"].silent, h["0001"].is_normal) == (2, 0, True)
    assert (h["0002"].silent_camera_ids, h["0002"].is_normal) == ("b", False)
    assert (h["0003"].registered, h["0003"].silent) == (1, 1)
    assert (h["0004"].silent, h["0004"].strays) == (1, 1)
    assert (h["0005"].registered, h["0005"].silent_camera_ids, h["0005"].strays) == (2, "b", 1)
    totals = ops.health_totals(ops.monitor_health(passages(spark, rows), register)).collect()[0]
    assert (totals.normal_monitors, totals.abnormal_monitors) == (1, 4)
    assert totals.abnormal_infos == "0002:b~0003:a~0004:a~0005:b"


def test_salted_counts_equal_plain_counts(spark):
    rows = [(i, "2026-03-02", "0003" if i % 3 else f"{i % 7:04d}", "x", f"C{i}", "2026-03-02 10:00:00", 50, str(i % 4), "01")
            for i in range(500)]
    enriched = passages(spark, rows).withColumn("area_name", F.lit("A"))
    plain = {(r.area_name, r.road_id): r.car_count for r in ops.area_road_flow(enriched).collect()}
    for salts in (1, 3, 10):
        salted = {(r.area_name, r.road_id): r.car_count for r in ops.salted_area_road_counts(enriched, salts).collect()}
        assert salted == plain


def test_stratified_sample_quotas(spark):
    rows = []
    pid = 1
    for day, hours in (("2026-03-02", {"08": 30, "09": 10}), ("2026-03-03", {"10": 5, "11": 5, "12": 1})):
        for hour, cars in hours.items():
            for c in range(cars):
                for _ in range(2):  # each unit seen twice still counts once
                    rows.append((pid, day, "0001", "x", f"car{c}", f"{day} {hour}:15:00", 50, "1", "01"))
                    pid += 1
    p = passages(spark, rows)
    sample = ops.stratified_car_sample(p, 20, seed=3)
    per_hour = {(r.date, r.hour): r["count"] for r in sample.groupBy("date", "hour").count().collect()}
    # day quota 10: 30*10//40=7, 10*10//40=2; 5*10//11=4, 4, 1*10//11=0
    assert per_hour == {("2026-03-02", "08"): 7, ("2026-03-02", "09"): 2, ("2026-03-03", "10"): 4, ("2026-03-03", "11"): 4}
    again = ops.stratified_car_sample(p, 20, seed=3)
    assert sorted(sample.collect()) == sorted(again.collect())
    cars = {r.car for r in ops.sampled_car_passages(p, sample).select("car").distinct().collect()}
    assert cars == {r.car for r in sample.select("car").distinct().collect()}
    assert ops.stratified_car_sample(p.limit(0), 20, seed=3).count() == 0


def test_cars_in_both_is_symmetric(spark):
    rows = trip("A", ["0001", "0040"]) + trip("B", ["0002"], first_id=10) + trip("C", ["0041", "0003"], first_id=20)
    p = passages(spark, rows)
    ab = sorted(r.car for r in ops.cars_in_both(p, ["0001", "0002", "0003"], ["0040", "0041"]).collect())
    ba = sorted(r.car for r in ops.cars_in_both(p, ["0040", "0041"], ["0001", "0002", "0003"]).collect())
    assert ab == ba == ["A", "C"]


def test_cars_per_time_slot_day_end(spark):
    rows = [(1, "2026-03-02", "0001", "x", "B", "2026-03-02 23:58:00", 50, "1", "01"),
            (2, "2026-03-02", "0001", "x", "A", "2026-03-02 23:56:00", 50, "1", "01")]
    r = ops.cars_per_time_slot(passages(spark, rows)).collect()[0]
    assert (r.slot, r.cars, r.car_count) == ("2026-03-02 23:55~2026-03-02 24:00", "A,B", 2)


def test_passages_between_lists(spark):
    p = passages(spark, trip("A", ["0001", "0002"]))
    assert ops.passages_between(p, "2026-03-02", "2026-03-02", monitors=[]).count() == 0
    assert ops.passages_between(p, "2026-03-02", "2026-03-02", monitors=None).count() == 2
    assert ops.passages_between(p, "2026-03-03", "2026-03-04").count() == 0
