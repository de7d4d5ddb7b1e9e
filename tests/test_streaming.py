"""Streams over feed files written here: stream equals batch, restarts resume, list changes apply."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from flowlens.streaming import passages as st

from .oracle import spark_rows


def _feed_parts(data_root, parts):
    table = pq.read_table(f"{data_root}/sf0.01/passage_feed.parquet").sort_by("feed_offset")
    n = table.num_rows
    return [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]


def _write(folder, i, part):
    pq.write_table(part, os.path.join(folder, f"passage_feed_{i:03d}.parquet"))


def test_congestion_stream_equals_batch_across_restart(spark, data_root):
    parts = _feed_parts(data_root, 3)
    src = tempfile.mkdtemp(prefix="feed-")
    work = tempfile.mkdtemp(prefix="congestion-")
    _write(src, 0, parts[0])
    _write(src, 1, parts[1])
    st.run_congestion(spark, src, f"{work}/out", f"{work}/ck", {"availableNow": True}, max_files_per_trigger=1).awaitTermination()
    _write(src, 2, parts[2])  # arrives after the stop
    st.run_congestion(spark, src, f"{work}/out", f"{work}/ck", {"availableNow": True}, max_files_per_trigger=1).awaitTermination()
    streamed = st.latest_rows(spark, f"{work}/out", ("window_start", "monitor_id"), st.CONGESTION_COLUMNS)
    batch = st.congestion(spark.read.parquet(src))
    assert sorted(spark_rows(streamed)) == sorted(spark_rows(batch.select(*st.CONGESTION_COLUMNS)))


def test_window_edges(spark):
    # Made-up messages: one exactly on a 5-second edge, one with an overflowing hour.
    feed = spark.createDataFrame([
        (1, 0, None, "2026-03-02\t0001\t00010\tA\t2026-03-02 10:00:05\t60\t1\t01"),
        (2, 0, None, "2026-03-01\t0001\t00010\tB\t2026-03-01 34:00:00\t40\t1\t01"),
        (3, 0, None, "2026-03-02\t0001\t00010\tC\t2026-03-02 10:00:00\tn/a\t1\t01"),
        (4, 0, None, "2026-03-02\t0001\t00010\tC\t2026-03-02 10:00:00\t60\t1"),
    ], st.FEED_SCHEMA)
    rows = st.congestion(feed).where(F.col("monitor_id") == "0001").collect()
    starts = {r.window_start.strftime("%H:%M:%S") for r in rows if r.window_start.day == 2 and r.window_start.hour == 10}
    assert "10:00:05" in starts and "10:00:10" not in starts
    assert len([r for r in rows if r.window_end.strftime("%d %H:%M:%S") == "02 10:00:10"]) == 1
    flow = {r.window_start.strftime("%d %H:%M"): (r.passages, r.cars) for r in st.monitor_flow(feed).collect()}
    assert flow == {"02 10:00": (2, 2)}  # A at 10:00:05 and B, whose 34:00 rolls to 10:00


def test_table_load_is_exactly_once(spark, data_root):
    parts = _feed_parts(data_root, 2)
    src = tempfile.mkdtemp(prefix="feed-")
    work = tempfile.mkdtemp(prefix="load-")
    _write(src, 0, parts[0])
    for q in st.run_table_load(spark, src, f"{work}/t", f"{work}/r", f"{work}/ck", {"availableNow": True}):
        q.awaitTermination()
    _write(src, 1, parts[1])
    for _ in range(2):  # a second restart with nothing new writes nothing
        for q in st.run_table_load(spark, src, f"{work}/t", f"{work}/r", f"{work}/ck", {"availableNow": True}):
            q.awaitTermination()
    table = spark.read.parquet(f"{work}/t")
    rejects = spark.read.parquet(f"{work}/r")
    total = spark.read.parquet(src).count()
    assert table.count() == table.select("feed_offset").distinct().count()
    assert table.count() + rejects.count() == total


def test_watchlist_changes_between_batches(spark):
    src = tempfile.mkdtemp(prefix="feed-")
    work = tempfile.mkdtemp(prefix="watch-")
    lists = tempfile.mkdtemp(prefix="list-")
    # Made-up plates and listings.
    msg = "2026-03-02\t0001\t00010\t{car}\t2026-03-02 10:00:00\t60\t1\t01"
    feed1 = spark.createDataFrame([(1, 0, None, msg.format(car="P1")), (2, 0, None, msg.format(car="P2"))], st.FEED_SCHEMA)
    feed2 = spark.createDataFrame([(3, 0, None, msg.format(car="P1")), (4, 0, None, msg.format(car="P2"))], st.FEED_SCHEMA)
    wl = "car string, added_at timestamp, removed_at timestamp, reason string"
    listed = spark.createDataFrame([("P1", None, None, " Stolen ")], wl).withColumn("added_at", F.lit("2026-03-01 00:00:00").cast("timestamp"))
    listed.write.mode("overwrite").parquet(f"{lists}/watchlist.parquet")
    feed1.coalesce(1).write.parquet(f"{src}/b1")

    def run():
        return st.run_watchlist(spark, src, f"{lists}/watchlist.parquet", f"{work}/out", f"{work}/ck", {"availableNow": True})

    _copy_parts(f"{src}/b1", src, "passage_feed_1")
    run().awaitTermination()
    both = listed.unionByName(spark.createDataFrame([("P2", None, None, "")], wl).withColumn(
        "added_at", F.lit("2026-03-01 00:00:00").cast("timestamp")))
    both.write.mode("overwrite").parquet(f"{lists}/watchlist.parquet")
    feed2.coalesce(1).write.parquet(f"{src}/b2")
    _copy_parts(f"{src}/b2", src, "passage_feed_2")
    run().awaitTermination()
    got = sorted((r.feed_offset, r.car, r.reason) for r in spark.read.parquet(f"{work}/out").collect())
    assert got == [(1, "P1", "stolen"), (3, "P1", "stolen"), (4, "P2", None)]


def _copy_parts(folder, dest, prefix):
    for i, name in enumerate(sorted(n for n in os.listdir(folder) if n.endswith(".parquet"))):
        with open(os.path.join(folder, name), "rb") as f, open(os.path.join(dest, f"{prefix}_{i}.parquet"), "wb") as g:
            g.write(f.read())


def test_pane_windows_equal_direct_windows(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.01/passage_feed.parquet")
    direct = st.congestion(feed)
    panes = st.congestion(feed, watermark="1 day")
    assert sorted(spark_rows(direct)) == sorted(spark_rows(panes))


def test_watermarked_stream_emits_finished_windows(spark, data_root):
    parts = _feed_parts(data_root, 2)
    src = tempfile.mkdtemp(prefix="feed-")
    work = tempfile.mkdtemp(prefix="panes-")
    _write(src, 0, parts[0])
    _write(src, 1, parts[1])
    st.run_congestion(spark, src, f"{work}/out", f"{work}/ck", {"availableNow": True}, max_files_per_trigger=1,
                      watermark="2 hours").awaitTermination()
    streamed = st.latest_rows(spark, f"{work}/out", ("window_start", "monitor_id"), st.CONGESTION_COLUMNS)
    batch = {(r[0], r[2]): r for r in spark_rows(st.congestion(spark.read.parquet(src)))}
    rows = spark_rows(streamed)
    assert rows
    for r in rows:
        # A finished window was closed by the watermark; late messages after that are dropped,
        # so its counts never exceed the batch counts.
        b = batch[(r[0], r[2])]
        assert r[3] <= b[3] and r[1] == b[1]
