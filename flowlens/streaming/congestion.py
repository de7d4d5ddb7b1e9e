"""Sliding congestion windows over the passage feed, kept as five-second panes in keyed state.

Five-minute windows that start every five seconds overlap sixty times. The state holds each
pane (a monitor's passages of five seconds) once and adds up the windows from it. A state row
covers the windows that start within one window length at a monitor, so a message reaches two
state rows at most, however often windows start, and old rows can be let go one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from flowlens.operators.passages import counted_messages

PANE = 5
PANES = 60
SPAN = PANE * PANES

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
UPDATED = "monitor_id string, span long, passages array<long>, speed_sum array<long>"


class SpanWindows(StatefulProcessor):
    """The panes below the windows that start in one span of a monitor's time; gives the windows that new messages change."""

    def init(self, handle) -> None:
        self.handle = handle
        self.panes = handle.getValueState("panes", "passages array<long>, speed_sum array<long>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if self.panes.exists():
            passages, speeds = map(list, self.panes.get())
        else:
            passages, speeds = [0] * (2 * PANES), [0] * (2 * PANES)
            self.expire(key)
        changed = set()
        for row in rows:
            passages[row.pane] += 1
            speeds[row.pane] += row.speed
            changed.add(row.pane)
        self.panes.update((passages, speeds))
        touched = {start for pane in changed for start in range(max(0, pane - PANES + 1), min(pane, PANES - 1) + 1)}
        sums = [list(accumulate(values, initial=0)) for values in (passages, speeds)]
        windows = [[total[i + PANES] - total[i] if i in touched else None for i in range(PANES)] for total in sums]
        yield Row(monitor_id=key[0], span=key[1], passages=windows[0], speed_sum=windows[1])

    def expire(self, key) -> None:
        """Without a delay every message counts, however late, so the panes stay."""

    def close(self) -> None:
        pass


class ExpiringSpanWindows(SpanWindows):
    """The same, but panes go once the watermark has passed the span's last window."""

    def expire(self, key) -> None:
        self.handle.registerTimer((key[1] + 2) * SPAN * 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.panes.clear()
        return iter(())


def is_late(delay: int) -> Column:
    """Whether a message's event time is before its own watermark: its arrival less ``delay`` seconds.

    A message without an arrival time is not late.
    """
    return F.coalesce(F.col("event_time") < F.col("arrival_time") - F.make_dt_interval(secs=F.lit(delay)), F.lit(False))


def live_windows(feed: DataFrame, delay: int | None = None) -> DataFrame:
    """Every congestion window that a batch of the streamed ``feed`` changes, with its new totals.

    With ``delay``, messages later than that many seconds enter no window, and panes are let
    go when no message in time can reach them any more. The watermark follows the arrival
    times, so a checkpoint's clock that runs ahead doesn't move it; it waits another
    ``delay`` for messages that arrive out of order.
    """
    messages = counted_messages(feed)
    if delay is not None:
        messages = messages.where(~is_late(delay)).withWatermark("arrival_time", f"{2 * delay} seconds")
    pane = F.floor(F.unix_seconds("event_time") / PANE)
    spans = F.explode(F.array(F.lit(0), F.lit(1))).alias("back")
    placed = messages.select("monitor_id", F.col("speed").cast("long").alias("speed"), pane.alias("at"), spans, *(["arrival_time"] if delay is not None else []))
    placed = placed.withColumn("span", F.floor(F.col("at") / PANES) - F.col("back")).withColumn("pane", (F.col("at") - F.col("span") * PANES).cast("int"))
    # the last pane of a span is in no window that starts in the span before
    grouped = placed.where(F.col("pane") < 2 * PANES - 1).groupBy("monitor_id", "span")
    processor, time = (SpanWindows(), "None") if delay is None else (ExpiringSpanWindows(), "EventTime")
    updated = grouped.transformWithState(processor, UPDATED, "Update", time)
    windows = updated.select("monitor_id", "span", F.posexplode(F.arrays_zip("passages", "speed_sum"))).where("col.passages > 0")
    start = F.col("span") * SPAN + F.col("pos") * PANE
    return windows.select(F.timestamp_seconds(start).alias("window_start"), F.timestamp_seconds(start + SPAN).alias("window_end"), "monitor_id",
                          "col.passages", "col.speed_sum", (F.col("col.speed_sum") / F.col("col.passages")).alias("avg_speed"))


def late_messages(feed: DataFrame, delay: int) -> DataFrame:
    """The counted messages that ``live_windows`` leaves out for this ``delay``, and by how many whole seconds each was late."""
    late = F.floor((F.unix_micros("arrival_time") - F.unix_micros("event_time")) / 1_000_000)
    return counted_messages(feed).where(is_late(delay)).select("feed_offset", "monitor_id", "event_time", "arrival_time", late.alias("late_seconds"))


@contextmanager
def keyed_state_store(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, which keyed state needs."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def start_late_drops(feed: DataFrame, out_dir: str, checkpoint: str, delay: int, trigger: dict) -> StreamingQuery:
    """Append every late message to the Parquet table ``out_dir``, once each across restarts."""
    return (late_messages(feed, delay).writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(**trigger).start(out_dir))
