"""Visits, attributed orders and persons on small made-up events, against plain Python."""

import random

from flowlens.operators import visits
from flowlens.plans import weblog

HOUR = 3_600_000
DAY = 24 * HOUR
EVENT = ("en string, s_time long, u_ud string, u_mid string, u_sd string, pl string, p_url string, p_ref string, oid string, cua string, "
         "cut string, browser string, browser_v string")
FIELDS = [f.split()[0] for f in EVENT.split(", ")]


def events(spark, *rows):
    return spark.createDataFrame([tuple(r.get(f) for f in FIELDS) for r in rows], EVENT)


def persons(pairs):
    """Visitor -> (smallest visitor, visitors, members) by repeated merging of sets."""
    groups = []
    for visitor, member in pairs:
        nodes = {("v", visitor)} | ({("m", member)} if member else set())
        touching = [g for g in groups if g & nodes]
        groups = [g for g in groups if not g & nodes] + [nodes.union(*touching)]
    found = {}
    for group in groups:
        ids = sorted(name for kind, name in group if kind == "v")
        found |= {v: (ids[0], len(ids), len(group) - len(ids)) for v in ids}
    return found


def test_a_view_lasts_over_the_full_hour_but_not_over_midnight(spark):
    def view(time, url, session="s"):
        return {"en": "e_pv", "s_time": time, "u_sd": session, "p_url": url}

    rows = [view(HOUR - 1500, "a"), view(HOUR - 1500, "a"), view(HOUR + 400, "b"), view(HOUR + 400, "c"), view(5 * HOUR, "a"),
            view(DAY, "a"), view(7, "b", "t"), view(9, None), view(9, "a", None)]
    report = visits.page_report(visits.page_views_of_visits(events(spark, *rows)))
    assert {(r.event_date.day, r.p_url): tuple(r)[2:] for r in report.collect()} == {
        (1, "a"): (2, 1, 1, 1, 1), (1, "b"): (2, 2, 1, 1, 0), (1, "c"): (1, 1, 0, 0, 4 * HOUR // 1000 - 1), (2, "a"): (1, 1, 1, 1, 0)}


def test_orders_go_to_the_last_referrer_before_the_payment(spark):
    sources = spark.createDataFrame([(1, None), (3, "https://find.example/"), (4, "https://ads.example/")], "id int, url string")

    def view(time, host):
        return {"en": "e_pv", "s_time": time, "u_ud": "u", "p_ref": f"https://{host}/x"}

    def payment(time, order, amount, buyer="u"):
        return {"en": "e_cs", "s_time": time, "u_ud": buyer, "oid": order, "cua": amount, "cut": "EUR"}

    rows = [view(5, "ads.example"), view(5, "find.example"), view(6, "own.example"), payment(5, "1", "2.5"), payment(9, "1", "7"),
            payment(4, "2", "1"), view(DAY + 9, "else.example"), payment(3 * DAY, "3", "1e3"), payment(DAY + 8, "4", "4"), payment(1, "5", "1", None)]
    got = visits.order_attribution(events(spark, *rows), sources, ["own.example"])
    assert {(r.event_date.day, r.source_id): (r.orders, r.amount) for r in got.collect()} == {
        (1, 3): (1, 2.5), (1, None): (2, 2.0), (2, 3): (1, 4.0), (4, 2): (1, 0.0)}


def test_persons_follow_chains_to_their_end(spark):
    chain = [(f"v{i:02d}", f"m{i + step}") for i in range(40) for step in (0, 1)]
    draw = random.Random(5)
    pairs = chain + [(f"w{draw.randrange(60)}", f"n{draw.randrange(60)}") for _ in range(50)] + [("n1", None), ("alone", "not valid"), ("é", "m3")]
    draw.shuffle(pairs)
    got = visits.visitor_persons(spark.createDataFrame(pairs * 2, "u_ud string, u_mid string"))
    want = persons([(v, m if m != "not valid" else None) for v, m in pairs])
    rows = got.collect()
    assert len(rows) == len(want) and {r.u_ud: tuple(r)[1:] for r in rows} == want


def test_persons_of_the_log(spark, data_root):
    for folder in ("sf0.001", "odd"):
        seen = weblog.clean_events(spark, f"{data_root}/{folder}").selectExpr("u_ud", "regexp_extract(trim(u_mid), '^[A-Za-z0-9]{1,32}$', 0) as m")
        want = persons({(r.u_ud, r.m or None) for r in seen.where("u_ud is not null").distinct().collect()})
        assert {r.u_ud: tuple(r)[1:] for r in weblog.visitor_persons(spark, f"{data_root}/{folder}").collect()} == want
