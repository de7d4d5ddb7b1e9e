"""Text-field helpers: blank tests, trimming, padding, integers and packed key=value fields.

A *packed* field holds ``key=value`` pairs joined with ``|`` (for example
``count=3|start=2026-03-02``). Malformed pairs (no ``=`` or an empty key) are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR_SEPARATOR = "|"
KEY_VALUE_SEPARATOR = "="


def is_blank(c: Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return c.isNull() | (F.length(F.regexp_replace(c, r"\s", "")) == 0)


def trim_one_comma(c: Column) -> Column:
    """Remove at most one comma at each end."""
    return F.regexp_replace(F.regexp_replace(c, "^,", ""), r",\z", "")


def pad_left(c: Column, width: int, fill: str = "0") -> Column:
    """Left-pad to ``width``; longer values are kept whole (``lpad`` would truncate them)."""
    return F.when(F.length(c) < width, F.lpad(c, width, fill)).otherwise(c)


def int_or_null(c: Column) -> Column:
    """The text as an integer, or NULL when it is not one."""
    return F.when(c.rlike(r"^\s*[+-]?\d+\s*\z"), c.try_cast("int"))


def _pairs(packed: Column) -> Column:
    parts = F.split(packed, r"\|", -1)
    pairs = F.transform(parts, lambda p: F.struct(
        F.substring_index(p, KEY_VALUE_SEPARATOR, 1).alias("key"),
        F.when(F.instr(p, KEY_VALUE_SEPARATOR) > 0, F.substr(p, F.instr(p, KEY_VALUE_SEPARATOR) + 1)).alias("value")))
    return F.filter(pairs, lambda s: s["value"].isNotNull() & (F.length(s["key"]) > 0))


def packed_get(packed: Column, key: str) -> Column:
    """Value of the first pair with ``key``, or NULL."""
    return F.get(F.transform(F.filter(_pairs(packed), lambda s: s["key"] == key), lambda s: s["value"]), 0)


def packed_map(packed: Column) -> Column:
    """All well-formed pairs as a map; of repeated keys the last one wins."""
    pairs = _pairs(packed)
    keys = F.transform(pairs, lambda s: s["key"])
    last = F.transform(F.array_distinct(keys), lambda k: F.struct(
        k.alias("key"),
        F.element_at(pairs, F.size(keys) - F.array_position(F.reverse(keys), k).cast("int") + 1)["value"].alias("value")))
    return F.map_from_entries(last)


def unpack_rows(df: DataFrame, packed: str, keys: Sequence[str], name: str = "name", value: str = "value") -> DataFrame:
    """One row per ``keys`` and name in a packed field, with its text.

    Unlike ``packed_map`` this is strict: a piece counts only with exactly one ``=`` and text
    after it, and its name may be empty. Of repeated names the last one wins. ``keys``
    identify the rows of ``df``.
    """
    pieces = df.select(*keys, F.posexplode(F.split(packed, r"\|", -1)).alias("_place", "_piece")).where(F.col("_piece").rlike(r"(?s)\A[^=]*=[^=]+\z"))
    found = pieces.select(*keys, F.substring_index("_piece", KEY_VALUE_SEPARATOR, 1).alias(name), "_place", F.substring_index("_piece", KEY_VALUE_SEPARATOR, -1).alias("_text"))
    return found.groupBy(*keys, name).agg(F.max_by("_text", "_place").alias(value))


def packed_set(packed: Column, key: str, value: Column | str) -> Column:
    """Replace the value of every pair with ``key``; a missing key is not added."""
    v = F.lit(value) if isinstance(value, str) else value
    parts = F.split(packed, r"\|", -1)
    replaced = F.transform(parts, lambda p: F.when(
        (F.instr(p, KEY_VALUE_SEPARATOR) > 0) & (F.substring_index(p, KEY_VALUE_SEPARATOR, 1) == key),
        F.concat(F.lit(key + KEY_VALUE_SEPARATOR), v)).otherwise(p))
    return F.array_join(replaced, PAIR_SEPARATOR)
