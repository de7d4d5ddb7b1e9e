"""Passages that repeat the same words over and over, found by string synchronising sets.

A run is a stretch of words with period p (words p apart are equal) that no neighbouring word
extends and that holds at least three periods. Periods below ``SMALLEST`` are tested one by
one. For longer ones, some positions are selected by the hashes of the words that follow
them, so equal passages have the same positions selected. Two selected positions followed by
equal words propose their distance as a period, and the run is extended from there as far as
it goes. This is done at scales that double. At each scale stretches of a much smaller period
are left out of the selection, which keeps it small; they are runs found at a lower scale.

For a scale t, a position is selected if the least hash of the t-word passages that begin in
the next t words is that of the first or the last of them. Every run with a period from 2t to
below 4t then holds a selected position whose next 2t words return one period later, and
fewer than ``REPEATS`` other selected positions with those words lie between. So no run is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.llm.text_arrays import BLANKS, RunHashes, Texts, mix, run_hashes, slices, spans

SMALLEST = 16
REPEATS = 12
PERIODS = 3
SLICE_BYTES = 1 << 20
UNSELECTED = np.uint64(2**64 - 1)

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _runs_of_period(words: np.ndarray, period: int) -> np.ndarray:
    """Rows (start, end, period) of all runs of one small period."""
    equal = np.flatnonzero(words[:-period] == words[period:])
    seams = np.flatnonzero(np.diff(equal) != 1) + 1
    first, last = np.insert(seams, 0, 0), np.append(seams, len(equal)) - 1
    long = last - first + 1 >= (PERIODS - 1) * period if len(equal) else np.zeros(len(first), bool)
    starts, ends = equal[first[long]], equal[last[long]] + 1 + period
    return np.stack([starts, ends, np.full(len(starts), period)], axis=1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def synchronising_positions(hashes: RunHashes, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions selected by the words after them; ``periodic`` holds runs (start, end) to leave out."""
    marks = hashes.of_length(scale)
    if len(periodic):
        depth = np.zeros(len(marks) + 1, np.int64)
        np.add.at(depth, periodic[:, 0], 1)
        np.add.at(depth, periodic[:, 1] - scale + 1, -1)
        marks[np.cumsum(depth[:-1]) > 0] = UNSELECTED
    least = _least(marks, scale + 1)
    return np.flatnonzero(((least == marks[:len(least)]) | (least == marks[scale:])) & (least != UNSELECTED))


def _proposals(hashes: RunHashes, positions: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances, from 2 to below 4 times ``scale``, at which the next ``2 * scale`` words return."""
    context = hashes.between(positions, positions + 2 * scale)
    order = np.argsort(context, kind="stable")
    context, positions = context[order], positions[order]
    found, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, REPEATS):
        same = np.flatnonzero(context[:-step] == context[step:])
        apart = positions[same + step] - positions[same]
        fit = (apart >= 2 * scale) & (apart < 4 * scale)
        found.append(positions[same[fit]])
        distances.append(apart[fit])
        if not len(same):
            break
    return np.concatenate(found), np.concatenate(distances)


def _extended(hashes: RunHashes, size: int, positions: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """The longest stretch (start, end, period) around each position in which words ``distance`` apart are equal."""
    left, right = np.zeros_like(positions), np.zeros_like(positions)
    other = positions + distances
    for bit in reversed(range(size.bit_length())):
        step = 1 << bit
        fits = np.flatnonzero(other + right + step <= size)
        a, b = (x[fits] + right[fits] for x in (positions, other))
        right[fits] += np.where(hashes.between(a, a + step) == hashes.between(b, b + step), step, 0)
        fits = np.flatnonzero(positions - left - step >= 0)
        a, b = (x[fits] - left[fits] for x in (positions, other))
        left[fits] += np.where(hashes.between(a - step, a) == hashes.between(b - step, b), step, 0)
    return np.stack([positions - left, other + right, distances], axis=1)


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (start, end, smallest period) of all runs, sorted; text i has the words from ``first[i]`` to ``first[i + 1]``.

    ``words`` are hashes. A value of its own between any two texts keeps runs within a text.
    """
    counts = np.diff(first)
    text_of = np.repeat(np.arange(len(counts)), counts)
    line = np.empty(len(words) + len(counts), np.uint64)
    line[np.arange(len(words)) + text_of] = words
    seams = first[1:] + np.arange(len(counts))
    line[seams] = mix(~np.arange(len(counts), dtype=np.uint64))
    length = np.repeat(counts, counts + 1)
    place = np.arange(len(line))
    runs = np.concatenate([np.zeros((0, 3), np.int64), *(_runs_of_period(line, p) for p in range(1, min(SMALLEST, len(line))))])
    scale = SMALLEST // 2
    while len(line):
        enough = length >= PERIODS * 2 * scale
        line, length, place = line[enough], length[enough], place[enough]
        if not len(line):
            break
        hashes = RunHashes(line)
        small = runs[(PERIODS * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
        at = np.searchsorted(place, small[:, 0])
        here = (at < len(place)) & (place[np.minimum(at, len(place) - 1)] == small[:, 0])
        periodic = np.stack([at, at + small[:, 1] - small[:, 0]], axis=1)[here]
        found = _extended(hashes, len(line), *_proposals(hashes, synchronising_positions(hashes, scale, periodic), scale))
        found = found[found[:, 1] - found[:, 0] >= PERIODS * found[:, 2]]
        found[:, :2] += (place[found[:, 0]] - found[:, 0])[:, None]
        runs = np.concatenate([runs, found])
        scale *= 2
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # a stretch with period p also has period 2p, 3p and so on: the smallest one counts
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    runs[:, :2] -= np.searchsorted(seams, runs[:, 0])[:, None]
    return runs


def _collapsed(texts: Texts, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    kept = np.flatnonzero(keep)
    text_of = np.searchsorted(first, kept, side="right")
    followed = np.append(text_of[1:] == text_of[:-1], False)[:len(kept)]
    data, change = texts.data.copy(), np.zeros(len(texts.data) + 1, np.int8)
    data[ends[kept[followed]]] = 0x20
    change[starts[kept]] += 1
    change[ends[kept] + followed] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    sizes = np.concatenate([np.zeros(1, np.int64), np.cumsum(inside)])
    bounds = sizes[texts.bounds]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(data[inside])).cast(pa.string())


RUNS = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def periodic_runs(text: Column | str, min_length: int = 24) -> Column:
    """The runs of a text of at least ``min_length`` words and three periods, and the text with each run cut to its first period.

    ``runs`` has each run's first word (from 0), length and smallest period in words, in the
    order of first word and period. ``collapsed`` joins the words that are left by single
    spaces. Words are what lies between blanks (space, tab, line ends) and are compared
    exactly. A null, empty or blank text has no runs and an empty collapsed text. Runs may
    overlap; a word goes if any run holds it after its first period. Long texts take memory in
    proportion to their length.
    """
    @F.arrow_udf(RUNS)
    def find(texts: pa.Array) -> pa.Array:
        found, counts, left = [np.zeros((0, 3), np.int64)], [np.zeros(1, np.int64)], [pa.array([], pa.string())]
        for part in slices(texts, SLICE_BYTES):
            starts, ends, first = spans(part, BLANKS)
            runs = find_runs(run_hashes(_BYTE_VALUES[part.data], starts, ends), first)
            runs = runs[runs[:, 1] - runs[:, 0] >= min_length]
            runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
            dropped = np.zeros(len(starts) + 1, np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 1], -1)
            left.append(_collapsed(part, starts, ends, first, np.cumsum(dropped[:-1]) == 0))
            own = np.searchsorted(first, runs[:, 0], side="right") - 1
            counts.append(np.bincount(own, minlength=len(part)))
            found.append(np.stack([runs[:, 0] - first[own], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1))
        columns = np.concatenate(found).T
        rows = pa.StructArray.from_arrays([pa.array(x) for x in columns], ["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), rows)
        return pa.StructArray.from_arrays([runs, pa.concat_arrays(left)], ["runs", "collapsed"])

    return find.asNondeterministic()(text)


def strongest_run(runs: Column) -> Column:
    """The run with the most repetitions for its period, compared exactly; the first of equal ones, null if there is none."""
    better = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    return F.aggregate(runs, F.try_element_at(runs, F.lit(1)), better)
