"""The figures of a nightly web run and the profile of the loaded traffic database."""

import datetime as dt
import tempfile

import duckdb

from flowlens.plans import reports, traffic

from .test_stored_tables import RANGES, log_line, save

def made_up_data(spark):
    """A log of two days made up for the test, on which one registered and two new members visit."""
    visits = [(9, "en=e_l&u_ud=a&u_sd=s&u_mid=m1&pl=web"), (9, "en=e_pv&u_ud=a&u_sd=s&u_mid=m2&pl=web&p_url=x&p_ref=https%3A%2F%2Fads.example%2F"),
              (10, "en=e_pv&u_ud=a&u_sd=t&u_mid=m2&pl=web&p_url=x"), (10, "en=e_pv&u_ud=b&u_sd=u&u_mid=m3&pl=ios&p_url=x")]
    data_dir = tempfile.mkdtemp(prefix="nightly-data-")
    save(spark, data_dir, "access_log", [log_line(*v) for v in visits], "value string")
    save(spark, data_dir, "ip_ranges", [(0x0A000000, 0x0A0000FF, "局域网", "LAN")], RANGES)
    save(spark, data_dir, "members", [("m1", dt.date(2026, 3, 9), None)], "member_id string, created date, last_visit_date date")
    save(spark, data_dir, "inbound_sources", [(1, "all", None, "all"), (3, "ads", "https://ads.example/", "ad")], "id int, name string, url string, type string")
    return data_dir


def test_figures_of_a_run(spark):
    figures = reports.nightly_web_run(spark, made_up_data(spark), "2026-03-16").collect()
    assert {r.event_date.day: tuple(r)[1:] for r in figures} == {9: (1, 1, 1, 2, 1, 0, 1, 1, 1, 1), 10: (0, 2, 1, 2, 2, 0, 2, 0, 2, 2)}


def test_every_stored_column_is_profiled(spark, data_root):
    for folder in ("odd", "sf0.001", "sf0.001"):
        got = {(r.table_name, r.column_name): tuple(r)[3:] for r in traffic.load_traffic_database(spark, f"{data_root}/{folder}", "traffic_test").collect()}
        want = {}
        for table, source in traffic.TRAFFIC_TABLES.items():
            rows = duckdb.read_parquet(f"{data_root}/{folder}/{source}.parquet")
            for column in rows.columns:
                want[table, column] = rows.aggregate(f'count(*), count(*) - count("{column}"), count(DISTINCT "{column}")').fetchall()[0]
        assert got == want
