"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

Splitting and hashing run over one flat byte array per slice of a batch, so the cost per
document is small and memory follows the slice, not the partition. All separators used here
are ASCII, so UTF-8 bytes can be classed one by one without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_random = np.random.default_rng(20)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER] | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, grown as texts need them."""
    if len(_powers["up"]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection, so no two values meet)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(32))


@dataclass
class Texts:
    """A slice of a text column: its bytes, and where each text starts and ends in them."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of rows of about ``size`` bytes; null texts count as empty.

    A text longer than ``size`` makes a slice of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        yield Texts(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def spans(texts: Texts, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every run without separators, and the first run of each text (plus the total)."""
    inside = np.zeros(len(texts.data) + 2, dtype=bool)
    np.logical_not(separators[texts.data], out=inside[1:-1])
    starts_mask, ends_mask = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    seams = texts.bounds[1:-1]
    seams = seams[inside[seams] & inside[seams + 1]]
    starts_mask[seams] = True
    ends_mask[seams] = True
    starts, ends = np.flatnonzero(starts_mask), np.flatnonzero(ends_mask)
    return starts, ends, np.searchsorted(starts, texts.bounds)


def span_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, with the letters A-Z taken as lower case."""
    up, down = _power_table(len(texts.data))
    sums = np.zeros(len(texts.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[texts.data] * up[:len(texts.data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the blank-separated words of all texts in order, and each text's first word (plus the total)."""
    starts, ends, first = spans(texts, BLANKS)
    return span_hashes(texts, starts, ends), first


class RunHashes:
    """64-bit hashes of runs ``values[start:end]`` of one sequence of word hashes, each in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        up, self._down = _power_table(len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def of_length(self, size: int) -> np.ndarray:
        """The hash of the run of ``size`` words from every position on that has so many."""
        count = max(0, len(self._sums) - size)
        return mix((self._sums[size:] - self._sums[:count]) * self._down[:count] + np.uint64(size))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]`` of word hashes, in time independent of its length."""
    return RunHashes(values).between(starts, ends)
