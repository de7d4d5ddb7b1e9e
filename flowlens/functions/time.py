"""Time parsing and time keys.

Passage clocks sometimes overflow: ``2026-03-05 25:10:00`` means 01:10 on the next
day. ``clock_timestamp`` reads such text by adding the clock fields to the date's
midnight instead of rejecting it. Results are instants (``timestamp``), computed from
epoch arithmetic, and so are dates and text derived from them: all of it is UTC, whatever
the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK_PATTERN = r"^(\d{4}-\d{2}-\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def clock_timestamp(text: Column, max_hour: int = 47) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp, hours up to ``max_hour`` rolling over.

    NULL when the text does not have exactly that shape, the date is not a calendar
    date, the hour exceeds ``max_hour`` or minutes or seconds exceed 59. One anchored
    pattern checks the shape; the fields are then cut at fixed positions.
    """
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    hour = F.substring(text, 12, 2).cast("int")
    minute = F.substring(text, 15, 2).cast("int")
    second = F.substring(text, 18, 2).cast("int")
    seconds = F.unix_date(day).cast("long") * 86400 + hour * 3600 + minute * 60 + second
    valid = text.rlike(CLOCK_PATTERN) & day.isNotNull() & (hour <= max_hour) & (minute <= 59) & (second <= 59)
    return F.when(valid, F.timestamp_seconds(seconds))


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def millis_to_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86400000)).try_cast("int"))


def millis_to_utc_hour(ms: Column) -> Column:
    """UTC hour (0-23) of an epoch-millisecond value."""
    return F.pmod(F.floor(ms / F.lit(3600000)), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_clock(ts: Column, separator: str = ":", minutes: bool = True) -> Column:
    """UTC time of day of a timestamp as ``HH``, the separator and ``mm``, or as ``HH`` alone."""
    second = F.pmod(F.unix_seconds(ts), F.lit(86400))
    hour = F.lpad(F.floor(second / 3600).cast("string"), 2, "0")
    if not minutes:
        return hour
    return F.concat(hour, F.lit(separator), F.lpad(F.floor(second % 3600 / 60).cast("string"), 2, "0"))


def sunday_week_number(d: Column) -> Column:
    """Week of year with Sunday as the first day and week 1 holding 1 January, capped at 53."""
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))
    return F.least(F.lit(53), F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7).cast("int") + 1)


def slot_label(start: Column, end: Column) -> Column:
    """``yyyy-MM-dd HH:mm~yyyy-MM-dd HH:mm``; a slot ending at midnight ends at ``24:00``
    of its start date."""
    start_day, end_day = utc_date(start).cast("string"), utc_date(end).cast("string")
    end_text = F.when(start_day != end_day, F.concat(start_day, F.lit(" 24:00"))).otherwise(F.concat_ws(" ", end_day, utc_clock(end)))
    return F.concat(start_day, F.lit(" "), utc_clock(start), F.lit("~"), end_text)
