"""Trips, companions, cleaned passages, funnels and retention on small made-up rows."""

import datetime as dt

from flowlens.operators import kpis, traffic
from flowlens.operators.passages import normalized_fields

PASSAGES = "passage_id long, date string, monitor_id string, camera_id string, car string, action_time string, speed int, road_id string, area_id string"


def passages(spark, rows):
    return spark.createDataFrame([(i, "2026-03-05", m, "1", car, f"2026-03-05 {t}", speed, "1", "01") for i, (m, car, t, speed) in enumerate(rows)], PASSAGES)


def test_trips_ignore_repeated_captures(spark):
    rows = [("A", "x", "10:00:00", 5), ("A", "x", "10:00:00", 5), ("B", "x", "10:01:00", -1), ("A", "x", "25:00:00", 5), ("B", "x", "25:03:00", 5), ("B", "y", "bad", 5)]
    cleaned = traffic.clean_passages(passages(spark, rows))
    assert sorted((r.passage_id, r.captures, r.event_date.day, r.speed) for r in cleaned.collect()) == [(0, 2, 5, 5), (2, 1, 5, None), (3, 1, 6, 5), (4, 1, 6, 5)]
    links = {(r.from_monitor, r.to_monitor): (r.trips, r.cars, r.min_seconds, r.median_seconds) for r in traffic.link_travel_times(cleaned).collect()}
    assert links == {("A", "B"): (2, 1, 60, 120.0), ("B", "A"): (1, 1, 14 * 3600 + 59 * 60, 53940.0)}


def test_companions_and_daily_flow(spark):
    rows = [("A", "x", "10:00:00", 10), ("A", "y", "10:04:59", 20), ("A", "y", "10:04:59", None), ("A", "z", "10:05:00", -1), ("B", "x", "11:00:00", 1), ("B", "y", "11:00:01", 1)]
    table = passages(spark, rows)
    (met,) = traffic.companion_cars(table, "x").collect()
    assert (met.car, met.meetings, met.monitors) == ("y", 2, 2) and met.last_slot - met.first_slot == dt.timedelta(hours=1)
    flow = {r.monitor_id: (r.passages, r.cars, r.avg_speed) for r in traffic.monitor_daily_flow(table).collect()}
    assert flow == {"A": (4, 3, 15.0), "B": (2, 2, 1.0)}


def test_funnel_and_retention(spark):
    day = dt.date(2026, 3, 5)
    rows = [(day, "web", "s1", "u1", "e_pv", 1), (day, "web", "s1", "u1", "e_crt", 2), (day, "web", "s1", "u1", "e_cs", 2),
            (day, "all", "s2", "u2", "e_crt", 1), (day, "all", "s2", "u2", "e_pv", 2), (day, None, "s3", "u3", "e_cs", 3),
            (day, "web", "s1", "u1", "e_l", 1), (day + dt.timedelta(2), "ios", "s4", "u1", "e_pv", 9), (day, "web", "s5", "u5", "e_l", 1)]
    events = spark.createDataFrame([(*r, None, None) for r in rows], "event_date date, pl string, u_sd string, u_ud string, en string, s_time long, browser string, browser_v string")
    funnel = {(r.event_date.day, r.platform): (r.viewed, r.ordered, r.paid) for r in kpis.purchase_funnel(events).collect()}
    assert funnel == {(5, "web"): (1, 1, 1), (5, "all"): (2, 1, 1), (7, "ios"): (1, 0, 0), (7, "all"): (1, 0, 0)}
    kept = {(r.cohort_date.day, r.day_number): (r.cohort_size, r.active_users, r.retention) for r in kpis.visitor_retention(events).collect()}
    assert kept == {(5, 0): (2, 2, 1.0), (5, 2): (2, 1, 0.5)}


def test_malformed_messages_keep_what_is_readable(spark):
    values = ["2026-03-05\t,7,\t123456\tx\t\t+5\t1", "", "a\tb\tc\td\te\tn/a\tf\tg\th"]
    got = [tuple(r)[1:] for r in normalized_fields(spark.createDataFrame(list(enumerate(values)), "feed_offset long, value string")).collect()]
    assert got == [("2026-03-05", "0007", "123456", "x", None, 5, "1", None), (None,) * 8, ("a", "000b", "0000c", "d", "e", None, "f", "0g")]
