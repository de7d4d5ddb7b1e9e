"""Streaming traffic statistics over the passage message feed.

The feed arrives as files (or any source with the columns ``feed_offset, partition,
arrival_time, value``). Each job is a transformation that also runs on a static
DataFrame, so a stream's final result can be checked against the batch result.

State and progress live in a checkpoint folder; restarting a job with the same
checkpoint resumes where it stopped. Update-mode aggregates are written by
``foreachBatch`` into one folder per micro-batch id: a replayed batch overwrites its own
folder, and the final table keeps, per key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators import passages as pl
from flowlens.session import scratch_path
from flowlens.sources.files import read_if_exists
from flowlens.sources.tables import table_path
from flowlens.streaming.congestion import keyed_state_store, live_windows, start_late_drops

FEED_SCHEMA = "feed_offset bigint, partition int, arrival_time timestamp, value string"
FEED_FILES = "passage_feed*.parquet"


def feed_stream(spark: SparkSession, source_dir: str, pattern: str = FEED_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """The passage feed as a stream of the Parquet files in ``source_dir`` matching ``pattern``
    (for a landing folder of part files pass ``pattern="*.parquet"``)."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def kafka_feed_stream(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "latest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The passage feed from Kafka topics, with the same columns as the file feed.

    Needs Spark's Kafka connector (``spark-sql-kafka``) on the classpath. Offsets are
    tracked in the query's checkpoint, so a restart resumes without loss or repeats.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("offset").alias("feed_offset"), F.col("partition").cast("int").alias("partition"),
        F.col("timestamp").alias("arrival_time"), F.col("value").cast("string").alias("value"))


# ---- Transformations (batch or stream) ---------------------------------------------------

def congestion(messages: DataFrame, window: str = "300 seconds", slide: str = "5 seconds",
               watermark: str | None = None) -> DataFrame:
    """Per sliding window and monitor: passages, speed sum and mean speed.

    Windows start at every multiple of ``slide`` since the epoch. Without ``watermark`` every
    message counts however late it arrives, so window state is never dropped. With one,
    messages are first summed into ``slide``-long panes and the sliding windows are built
    from panes: each message is expanded once instead of window/slide times, and state
    older than the watermark is dropped (the stream must then run in append mode).
    """
    m = counted(messages)
    if watermark:
        panes = m.withWatermark("event_time", watermark).groupBy(F.window("event_time", slide).alias("p"), "monitor_id").agg(
            F.count(F.lit(1)).alias("_n"), F.sum("speed").alias("_s"))
        agg = panes.groupBy(F.window(F.window_time("p"), window, slide).alias("w"), "monitor_id").agg(
            F.sum("_n").cast("long").alias("passages"), F.sum("_s").cast("long").alias("speed_sum"))
    else:
        agg = m.groupBy(F.window("event_time", window, slide).alias("w"), "monitor_id").agg(
            F.count(F.lit(1)).alias("passages"), F.sum("speed").cast("long").alias("speed_sum"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "monitor_id", "passages",
                      "speed_sum", (F.col("speed_sum") / F.col("passages")).cast("double").alias("avg_speed"))


def monitor_flow(messages: DataFrame, window: str = "5 minutes", watermark: str | None = None) -> DataFrame:
    """Per tumbling window and monitor: passages and distinct cars."""
    m = counted(messages)
    if watermark:
        m = m.withWatermark("event_time", watermark)
    agg = m.groupBy(F.window("event_time", window).alias("w"), "monitor_id").agg(
        F.count(F.lit(1)).alias("passages"), F.size(F.collect_set("car")).cast("long").alias("cars"))
    return agg.select(F.col("w.start").alias("window_start"), "monitor_id", "passages", "cars")


def counted(feed: DataFrame) -> DataFrame:
    """Messages that count: eight fields, an integer speed, a readable action time."""
    return pl.counted_messages(feed).select("feed_offset", "event_time", "monitor_id", "car", "speed")


def watchlist_hits(messages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Counted messages of listed cars: a listing covers a message when the car matches and
    added_at <= event time < removed_at (open when NULL). The reason is that of the covering
    listing added last (ties: smaller text), trimmed and lower-cased; NULL when empty."""
    m = counted(messages)
    w = watchlist.select(F.col("car").alias("_car"), "added_at", "removed_at", "reason")
    cover = (m["car"] == w["_car"]) & (w["added_at"] <= m["event_time"]) & (
        w["removed_at"].isNull() | (m["event_time"] < w["removed_at"]))
    hits = m.join(w, cover)
    best = hits.groupBy("feed_offset", "car", "monitor_id", "event_time").agg(
        F.min_by("reason", F.struct((-F.unix_micros("added_at")).alias("a"), F.col("reason").alias("r"))).alias("_reason"))
    reason = F.nullif(F.lower(F.trim("_reason")), F.lit(""))
    return best.select("feed_offset", "car", "monitor_id", "event_time", reason.alias("reason"))


# ---- Sinks -------------------------------------------------------------------------------

def _batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def start_update_stream(result: DataFrame, out_dir: str, checkpoint: str, trigger: dict, mode: str = "update") -> StreamingQuery:
    """Write a streaming aggregate's updated (or, in append mode, finished) rows per
    micro-batch into ``out_dir``."""
    return (result.writeStream.outputMode(mode).foreachBatch(_batch_writer(out_dir))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def latest_rows(spark: SparkSession, out_dir: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Final table of an update stream: per key, the row written by the latest batch."""
    log = read_if_exists(spark, out_dir)
    if log is None:
        return None
    packed = F.struct(*[F.col(c) for c in columns if c not in keys])
    latest = log.groupBy(*keys).agg(F.max_by(packed, "batch_id").alias("_row"))
    return latest.select(*keys, "_row.*").select(*columns)


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_congestion(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, trigger: dict | None = None,
                   max_files_per_trigger: int | None = None, watermark: str | None = None, delay: int | None = None) -> StreamingQuery:
    """Start the sliding-window congestion report (every 5 s by default).

    Each batch writes the windows it changes. ``delay`` drops messages that arrive more than
    so many seconds late, each judged by its own arrival. ``watermark`` follows the latest
    event time instead and writes only finished windows.
    """
    feed = feed_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    trigger = trigger or {"processingTime": "5 seconds"}
    if watermark:
        return start_update_stream(congestion(feed, watermark=watermark), out_dir, checkpoint, trigger, "append")
    with keyed_state_store(spark):
        return start_update_stream(live_windows(feed, delay), out_dir, checkpoint, trigger)


CONGESTION_COLUMNS = ("window_start", "window_end", "monitor_id", "passages", "speed_sum", "avg_speed")
FLOW_COLUMNS = ("window_start", "monitor_id", "passages", "cars")


def stream_congestion(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Drain the feed through the congestion stream and return the final windows."""
    base = scratch_path(spark, "congestion")
    out, ck = out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"
    _drain(run_congestion(spark, data_dir, out, ck, {"availableNow": True}))
    return _final(spark, out, ("window_start", "monitor_id"), CONGESTION_COLUMNS, congestion)


LATE_COLUMNS = "feed_offset bigint, monitor_id string, event_time timestamp, arrival_time timestamp, late_seconds bigint"


def congestion_late_drops(spark: SparkSession, data_dir: str, delay: int = 600, out_dir: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Drain the feed through the congestion stream with a ``delay`` in seconds and return the messages it drops as late.

    Below ``out_dir``, ``windows`` gets the congestion windows of all other messages
    (``latest_rows`` gives their final state) and ``late`` the dropped ones. Both resume from ``checkpoint``.
    """
    base = scratch_path(spark, "late_drops")
    out, ck = out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"
    once = {"availableNow": True}
    running = [run_congestion(spark, data_dir, f"{out}/windows", f"{ck}/windows", once, delay=delay),
               start_late_drops(feed_stream(spark, data_dir), f"{out}/late", f"{ck}/late", delay, once)]
    for query in running:
        _drain(query)
    return spark.read.schema(LATE_COLUMNS).parquet(f"{out}/late")


def stream_monitor_flow(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Drain the feed through the tumbling flow stream and return the final windows."""
    base = scratch_path(spark, "flow")
    out, ck = out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"
    result = monitor_flow(feed_stream(spark, data_dir))
    _drain(start_update_stream(result, out, ck, {"availableNow": True}))
    return _final(spark, out, ("window_start", "monitor_id"), FLOW_COLUMNS, monitor_flow)


def _final(spark, out, keys, columns, transform) -> DataFrame:
    rows = latest_rows(spark, out, keys, columns)
    if rows is None:
        empty = spark.createDataFrame([], FEED_SCHEMA)
        return transform(empty)
    return rows


TABLE_COLUMNS = ("feed_offset", "arrival_time") + pl.PASSAGE_COLUMNS
TABLE_SCHEMA = ("feed_offset bigint, arrival_time timestamp, date date, monitor_id string, camera_id string, car string, "
                "action_time timestamp, speed int, road_id string, area_id string")


def run_table_load(spark: SparkSession, source_dir: str, table: str, rejects: str, checkpoint: str,
                   trigger: dict | None = None, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Append accepted messages to a passage table partitioned by date, and rejected ones
    with their reason to ``rejects``. The file sinks commit each batch once per checkpoint."""
    classified = pl.classify_lines(feed_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
    accepted = classified.where(F.col("reason").isNull()).select(*TABLE_COLUMNS)
    rejected = classified.where(F.col("reason").isNotNull()).select("feed_offset", "arrival_time", F.col("value").alias("line"), "reason")
    trig = trigger or {"processingTime": "5 seconds"}
    q1 = (accepted.writeStream.format("parquet").partitionBy("date").option("checkpointLocation", f"{checkpoint}/accepted")
          .trigger(**trig).start(table))
    q2 = (rejected.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/rejected")
          .trigger(**trig).start(rejects))
    return [q1, q2]


def stream_passages_to_table(spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None,
                             rejects: str | None = None) -> DataFrame:
    """Drain the feed into the typed passage table and return the table's rows; rejected
    messages go to ``rejects`` with a reason."""
    base = scratch_path(spark, "passage_table")
    table = table or f"{base}/passages"
    for q in run_table_load(spark, data_dir, table, rejects or f"{base}/rejects", checkpoint or f"{base}/checkpoint", {"availableNow": True}):
        _drain(q)
    return spark.read.schema(TABLE_SCHEMA).parquet(table).select(*TABLE_COLUMNS)


def run_watchlist(spark: SparkSession, source_dir: str, watchlist_path: str, out_dir: str, checkpoint: str,
                  trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Flag listed cars; the watch list is re-read in every micro-batch, so list changes are
    seen by later batches without a restart."""
    def write(batch: DataFrame, batch_id: int) -> None:
        watchlist = batch.sparkSession.read.parquet(watchlist_path)
        watchlist_hits(batch, watchlist).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    feed = feed_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    return (feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


WATCH_COLUMNS = ("feed_offset", "car", "monitor_id", "event_time", "reason")


def stream_watchlist(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Drain the feed through the watch-list stream and return all flagged messages."""
    base = scratch_path(spark, "watchlist")
    out, ck = out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"
    watchlist = table_path(data_dir, "watchlist")
    _drain(run_watchlist(spark, data_dir, watchlist, out, ck, {"availableNow": True}))
    flagged = read_if_exists(spark, out)
    if flagged is None:
        return watchlist_hits(spark.createDataFrame([], FEED_SCHEMA), spark.read.parquet(watchlist))
    return flagged.select(*WATCH_COLUMNS)
