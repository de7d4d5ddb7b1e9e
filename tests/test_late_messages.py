"""The congestion stream with a delay: what it keeps, what it drops as late, and what its state lets go."""

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowlens.streaming import passages

from .oracle import spark_rows

START = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def messages():
    """Made-up feed: one message every 20 seconds; some late, one exactly on the watermark, one with a clock two days ahead."""
    late = {7: 59, 20: 60, 31: 61, 44: 600, 50: -172_800, 61: 60.5, 62: 61.000001}
    rows = []
    for i in range(120):
        arrival = START + dt.timedelta(seconds=20 * i + (0.000001 if i == 62 else 0.5 if i == 61 else 0))
        event = (arrival - dt.timedelta(seconds=late.get(i, 1))).replace(microsecond=0)
        rows.append((i, 0, arrival, f"{event:%Y-%m-%d}\t000{i % 2}\t1\tcar{i}\t{event:%Y-%m-%d %H:%M:%S}\t{i}\t1\t01"))
    return [*rows, (120, 0, START + dt.timedelta(hours=1), "broken")]


def write_feed(folder, i, messages):
    columns = dict(zip(["feed_offset", "partition", "arrival_time", "value"], zip(*messages, strict=True), strict=True))
    types = [pa.int64(), pa.int32(), pa.timestamp("us", "UTC"), pa.string()]
    pq.write_table(pa.table({name: pa.array(values, kind) for (name, values), kind in zip(columns.items(), types, strict=True)}), f"{folder}/passage_feed_{i}.parquet")


def drain(spark, messages, parts, delay):
    """The dropped messages and final windows of a feed that arrives in parts, with a restart before each."""
    feed, out = tempfile.mkdtemp(prefix="late-feed-"), tempfile.mkdtemp(prefix="late-out-")
    for i in range(parts):
        write_feed(feed, i, messages[i * len(messages) // parts:(i + 1) * len(messages) // parts])
        late = passages.congestion_late_drops(spark, feed, delay, out, f"{out}/checkpoint")
    windows = passages.latest_rows(spark, f"{out}/windows", ("window_start", "monitor_id"), passages.CONGESTION_COLUMNS)
    return sorted(spark_rows(late)), sorted(spark_rows(windows))


def test_late_messages_are_dropped_alike_for_any_batches(spark, messages):
    late, windows = drain(spark, messages, 1, 60)
    assert {row[0]: row[4] for row in late} == {31: 61, 44: 600, 61: 60, 62: 61}
    kept = [m for m in messages if m[0] not in {row[0] for row in late}]
    assert windows == sorted(spark_rows(passages.congestion(spark.createDataFrame(kept, passages.FEED_SCHEMA))))
    assert drain(spark, messages, 4, 60) == (late, windows)
    assert {row[0] for row in drain(spark, messages, 1, 120)[0]} == {44}


def test_state_is_let_go(spark, messages):
    feed, out = tempfile.mkdtemp(prefix="state-feed-"), tempfile.mkdtemp(prefix="state-out-")
    for i in range(4):
        write_feed(feed, i, messages[i * 30:(i + 1) * 30])
    rows = {}
    for delay in (None, 60):
        query = passages.run_congestion(spark, feed, f"{out}/{delay}", f"{out}/checkpoint-{delay}", {"availableNow": True}, 1, delay=delay)
        query.awaitTermination()
        rows[delay] = query.lastProgress["stateOperators"][0]["numRowsTotal"]
    assert rows[60] < rows[None] / 2


def test_a_feed_without_accepted_messages_gives_an_empty_table(spark):
    feed = tempfile.mkdtemp(prefix="broken-feed-")
    write_feed(feed, 0, [(1, 0, START, "broken")])
    assert passages.stream_passages_to_table(spark, feed).count() == 0


def test_the_typed_table_holds_what_the_feed_says(spark, messages):
    feed = tempfile.mkdtemp(prefix="typed-feed-")
    write_feed(feed, 0, messages)
    rows = {r["feed_offset"]: r for r in passages.stream_passages_to_table(spark, feed).collect()}
    assert len(rows) == 120 and rows[3]["date"] == dt.date(2026, 3, 2) and (rows[3]["car"], rows[3]["speed"]) == ("car3", 3)
