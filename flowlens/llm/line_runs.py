"""Removal of repeated runs of lines, found by winnowing over line hashes.

A run is whole lines with at least ``min_words`` words. From every line the shortest such run
is taken forwards and backwards. Winnowing keeps one fingerprint for each: its smallest line
hash. Two equal runs have equal fingerprints, so only runs whose fingerprint occurs at a
second position are compared in full. Taken together, the forward and backward runs cover a
repeated stretch up to its first and last line, which extends each match both ways.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.stored import stored
from flowlens.llm.text_arrays import BLANKS, Texts, run_hashes, slices, span_hashes, spans

RUN = "struct<fingerprint: long, content: long, first: int, last: int>"

_NEWLINE = np.zeros(256, dtype=bool)
_NEWLINE[0x0A] = True


def _line_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the word at which each line begins (plus the total), and each text's first line (plus the total)."""
    starts, ends, first_word = spans(texts, BLANKS)
    breaks = np.flatnonzero(_NEWLINE[texts.data]) + 1
    first_line = np.searchsorted(breaks, texts.bounds, side="left") + np.arange(len(texts) + 1)
    line_starts = np.insert(np.searchsorted(starts, breaks), np.searchsorted(breaks, texts.bounds[:-1], side="left"),
                            first_word[:-1])
    return span_hashes(texts, starts, ends), np.append(line_starts, len(starts)), first_line


def line_runs(texts: Texts, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, content hash, first and last line (within the text) of every shortest run, and its text's number."""
    words, line_at, first_line = _line_words(texts)
    begins, ends = line_at[:-1], line_at[1:]
    lines = np.arange(len(begins))
    text_of = np.repeat(np.arange(len(texts)), np.diff(first_line))
    low, high = first_line[text_of], first_line[text_of + 1]
    filled = np.flatnonzero(ends > begins)
    last = np.searchsorted(ends, begins[filled] + min_words, side="left")
    forwards = np.stack([filled, last], axis=1)[last < high[filled]]
    first = np.searchsorted(begins, ends[filled] - min_words, side="right") - 1
    backwards = np.stack([first, filled], axis=1)[first >= low[filled]]
    runs = np.unique(np.concatenate([forwards, backwards]), axis=0)
    if not len(runs):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty, empty
    first, last = runs.T
    line_hash = np.append(np.where(ends > begins, run_hashes(words, begins, ends), np.uint64(2**64 - 1)), np.uint64(0))
    smallest = np.minimum.reduceat(line_hash, np.stack([first, last + 1], axis=1).ravel())[::2]
    content = run_hashes(words, begins[first], ends[last])
    own = text_of[first]
    return smallest.view(np.int64), content.view(np.int64), lines[first] - low[first], lines[last] - low[first], own


def _runs_column(min_words: int):
    @F.arrow_udf(f"array<{RUN}>")
    def runs(texts: pa.Array) -> pa.Array:
        parts, counts = [], [np.zeros(1, np.int64)]
        for part in slices(texts):
            *columns, own = line_runs(part, min_words)
            parts.append(columns)
            counts.append(np.bincount(own, minlength=len(part)))
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 4
        values = pa.StructArray.from_arrays(
            [pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2].astype(np.int32)), pa.array(columns[3].astype(np.int32))],
            ["fingerprint", "content", "first", "last"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), values)

    return runs


def repeated_runs(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of lines that repeat an earlier one: ``doc_id``, ``text_key`` (hash of the text), ``first`` and ``last`` line.

    Earlier means a smaller (``doc_id``, ``text_key``, line); a null id comes first. Within a
    text only a run that ends before the later one begins counts as its source. Lines are
    compared by their words, whatever the spacing and the case of A-Z. Rows equal in id and
    text are one document and don't repeat each other.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    runs = stored(texts.select("doc_id", "text_key", F.explode(_runs_column(min_words)("text")).alias("run"))
                  .select("doc_id", "text_key", "run.*"), "line_runs")
    place = F.struct("doc_id", "text_key", "first", "last")
    shared = (runs.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b"))
              .where("a != b").select("fingerprint"))
    compared = runs.join(shared, "fingerprint")
    sources = compared.groupBy("content").agg(F.min(place).alias("source"))
    elsewhere = "not (source.doc_id <=> doc_id and source.text_key = text_key)"
    return (compared.join(sources, "content").where(f"{elsewhere} or source.last < first")
            .select("doc_id", "text_key", "first", "last").distinct())


def drop_repeated_lines(documents: DataFrame, min_words: int = 50, column: str = "removed_lines") -> DataFrame:
    """``documents`` without the lines of later repeated runs, and the number removed in ``column``.

    The first occurrence of every run stays. All rows and other columns are kept, including
    rows whose text is null, empty or entirely removed (it is then empty); only a column
    that already has the new name is replaced.
    """
    ranges = (repeated_runs(documents, min_words).groupBy("doc_id", "text_key")
              .agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    rows = documents.select(F.struct("*").alias("row"))
    joined = rows.join(ranges, (F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
                       & (F.xxhash64("row.text") == F.col("text_key")), "left")
    lines = F.split("row.text", "\n", -1)
    left = F.filter(lines, lambda _, i: ~F.exists("ranges", lambda r: i.between(r["first"], r["last"])))
    changed = F.when(F.col("ranges").isNotNull(), left)
    kept = joined.select("row", changed.alias("left"), F.when(changed.isNotNull(), F.size(lines)).alias("n"))
    columns = [F.coalesce(F.array_join("left", "\n"), "row.text").alias("text") if c == "text" else F.col("row")[c].alias(c)
               for c in documents.columns if c != column]
    return kept.select(*columns, F.coalesce(F.col("n") - F.size("left"), F.lit(0)).alias(column))
