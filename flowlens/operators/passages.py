"""Parsing of tab-separated passage messages, shared by batch loads and streams.

A message holds eight fields: date, monitor_id, camera_id, car, action_time, speed,
road_id, area_id. Hours of 24-47 in action_time roll into the next day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import pad_left, trim_one_comma
from flowlens.functions.time import clock_timestamp

FIELDS = ("date", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id", "area_id")
SPEED_PATTERN = r"^[+-]?\d+\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
MAX_HOUR = 47


def passage_fields(value: Column) -> dict[str, Column]:
    """Raw text fields, typed fields and acceptance flags of one message."""
    f = F.split(value, "\t", -1)
    text = {name: F.get(f, i) for i, name in enumerate(FIELDS)}
    speed = F.when(text["speed"].rlike(SPEED_PATTERN), text["speed"].try_cast("int"))
    when = clock_timestamp(text["action_time"], MAX_HOUR)
    day = F.when(text["date"].rlike(DATE_PATTERN), F.try_to_date(text["date"], "yyyy-MM-dd"))
    all_filled = F.lit(True)
    for name in FIELDS:
        all_filled = all_filled & (F.length(text[name]) > 0)
    return {
        "text": text, "speed": speed, "time": when, "date": day,
        "eight": value.isNotNull() & (F.size(f) == len(FIELDS)), "filled": all_filled,
    }


def counted_messages(feed: DataFrame, value: str = "value") -> DataFrame:
    """Messages that count in traffic statistics: eight fields, an integer speed and a readable
    action time. Adds ``event_time``, ``monitor_id``, ``car`` and ``speed``."""
    pf = passage_fields(F.col(value))
    ok = pf["eight"] & pf["speed"].isNotNull() & pf["time"].isNotNull()
    return feed.withColumns({
        "_ok": ok, "event_time": pf["time"], "monitor_id": pf["text"]["monitor_id"], "car": pf["text"]["car"],
        "speed": pf["speed"]}).where(F.col("_ok")).drop("_ok")


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every line with its typed passage columns and ``reason`` (NULL when accepted).

    Accepted: exactly eight fields, none empty, a calendar date, an action time with hour
    0-47 and an optionally signed integer speed.
    """
    pf = passage_fields(F.col(value))
    reason = (
        F.when(~pf["eight"], F.lit("field_count"))
        .when(~pf["filled"], F.lit("empty_field"))
        .when(pf["date"].isNull(), F.lit("bad_date"))
        .when(pf["time"].isNull(), F.lit("bad_time"))
        .when(pf["speed"].isNull(), F.lit("bad_speed"))
    )
    t = pf["text"]
    return lines.withColumns({
        "reason": reason, "date": pf["date"], "monitor_id": t["monitor_id"], "camera_id": t["camera_id"], "car": t["car"],
        "action_time": pf["time"], "speed": pf["speed"], "road_id": t["road_id"], "area_id": t["area_id"],
    })


PASSAGE_COLUMNS = ("date", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id", "area_id")


def split_lines(lines: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """(accepted typed passages, rejected lines with reason). Accepted + rejected = lines."""
    c = classify_lines(lines, value)
    accepted = c.where(F.col("reason").isNull()).select(*PASSAGE_COLUMNS)
    rejected = c.where(F.col("reason").isNotNull()).select(F.col(value).alias("line"), "reason")
    return accepted, rejected


#: Widths to which short ids are filled up with zeros.
ID_WIDTHS = {"monitor_id": 4, "camera_id": 5, "area_id": 2}


def normalized_fields(messages: DataFrame, value: str = "value") -> DataFrame:
    """Every message with whatever fields can be read from it; see ``functions.text`` for the rules."""
    parts = F.split(value, "\t", -1)
    fields = {name: F.nullif(trim_one_comma(F.get(parts, i)), F.lit("")) for i, name in enumerate(FIELDS)}
    fields |= {name: pad_left(fields[name], width) for name, width in ID_WIDTHS.items()}
    fields["speed"] = F.when(fields["speed"].rlike(SPEED_PATTERN), fields["speed"].try_cast("int"))
    return messages.select("feed_offset", *[c.alias(name) for name, c in fields.items()])
