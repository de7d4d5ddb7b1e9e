"""A hierarchical Pitman-Yor language model whose seating is sampled on the cluster.

Every word is drawn in the restaurant of the word before it. All restaurants share one parent:
opening a table in one draws the word from the parent, and the parent draws from the vocabulary
with one extra place for unknown words. What has to be sampled is how many tables serve each
word in each restaurant.

The corpus is counted once into pairs of neighbouring words. Each Gibbs sweep draws the
tables of every pair from their distribution given all other tables, as the sweep before left
them, so all pairs are drawn in parallel. A pair that occurs once has one table and needs no
draw. The discount is one half because the number of ways to seat n customers at t tables then
has a closed form, which makes each draw exact. Random numbers are hashes of the pair and the
sweep, so a task that is run again seats everybody as before.

There are nearly as many pairs as words of text, so they are kept and shuffled in parts, each a
row of packed columns. The words are dealt to parts as well. In each sweep, the parts of pairs
send their words' sums to the parts of words, which send back what a draw needs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.text_arrays import mix, slices, words
from flowlens.session import scratch_path

NUMBERED_WORDS = 1 << 19
PART_BYTES = 16 << 20
SWEEPS, BURN_IN = 4, 1
DISCOUNT, STRENGTH = 0.5, 10.0
COUNTED_TOKENS = 2 << 20
DRAWN_AT_ONCE = 1 << 16
TEXT_END = np.uint64(1)
ROWS = "part int, source int, kind string, data binary, tables long, opened long"


def packed(*columns: np.ndarray) -> bytes:
    """Equally long columns of 64-bit integers in few bytes; smallest if the first one ascends."""
    steps = np.diff(columns[0], prepend=np.int64(0))
    planes = b"".join(x.astype(np.int64, copy=False).view(np.uint8).reshape(-1, 8).T.tobytes() for x in (steps, *columns[1:]))
    return np.array([len(columns), len(steps)]).tobytes() + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> list[np.ndarray]:
    """The columns that ``packed`` was given."""
    count, size = (int(x) for x in np.frombuffer(data, np.int64, 2))
    planes = np.frombuffer(pa.decompress(data[16:], 8 * count * size, "zstd"), np.uint8).reshape(count, 8, size)
    steps, *others = (np.ascontiguousarray(x.T).view(np.int64).reshape(-1) for x in planes)
    return [np.cumsum(steps), *others]


class WordNumbers:
    """Small numbers for the most frequent words, which pack well. All other words keep their hash."""

    def __init__(self, frequent: np.ndarray) -> None:
        self._hashes, self._numbers = frequent, np.argsort(frequent)
        self._sorted = frequent[self._numbers]

    def number(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self._sorted):
            return hashes
        place = np.minimum(np.searchsorted(self._sorted, hashes), len(self._sorted) - 1)
        return np.where(self._sorted[place] == hashes, self._numbers[place], hashes)

    def hashes(self, numbers: np.ndarray) -> np.ndarray:
        found, own = (numbers >= 0) & (numbers < len(self._hashes)), numbers.copy()
        own[found] = self._hashes[numbers[found]]
        return own


def _uniform(sweep: int, *keys: np.ndarray) -> np.ndarray:
    """Random numbers from 0 to 1 that depend only on the keys and the sweep: their XXH64, as ``F.xxhash64`` gives it."""
    a, b, c, d, e = (np.uint64(x) for x in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turn(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    def end(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(33))) * b
        x = (x ^ (x >> np.uint64(29))) * c
        return x ^ (x >> np.uint64(32))

    value = np.full(len(keys[0]), 42, np.uint64)
    for key in keys:
        value = end(turn((value + e + np.uint64(8)) ^ (turn(key.view(np.uint64) * b, 31) * a), 27) * a + d)
    value = end(turn((value + e + np.uint64(4)) ^ (np.full(1, sweep, np.uint64) * a), 23) * b + c)
    return (value >> np.uint64(11)) / 2.0**53


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted keys begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([x[1:] != x[:-1] for x in keys], axis=0)
    return np.flatnonzero(new)


def _counted(contexts: np.ndarray, tokens: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every different pair once, in order, with the sum of its counts."""
    order = np.argsort(tokens)
    order = order[np.argsort(contexts[order], kind="stable")]
    contexts, tokens = contexts[order], tokens[order]
    at = _runs(contexts, tokens)
    return contexts[at], tokens[at], np.add.reduceat(n[order], at) if len(at) else n


def _pair_part(contexts: np.ndarray, tokens: np.ndarray, parts: int) -> np.ndarray:
    """The part of each pair. Pairs of one context go to up to 16 parts, so that no part has all of a very frequent one."""
    return mix(contexts.view(np.uint64) * np.uint64(16) + mix(tokens.view(np.uint64)) % np.uint64(16)) % np.uint64(parts)


def _split(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The columns of each part, in the order given."""
    order = np.argsort(part.astype(np.uint16) if part.size and part.max() < 1 << 16 else part, kind="stable")
    part, columns = part[order], tuple(x[order] for x in columns)
    bounds = np.append(_runs(part), len(part))
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        yield int(part[first]), [x[first:last] for x in columns]


def _dealt(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    return ((to, packed(*own)) for to, own in _split(part, *columns))


def _table(rows: list[tuple]) -> pa.Table:
    kinds = {"part": pa.int32(), "source": pa.int32(), "kind": pa.string(), "data": pa.binary(), "tables": pa.int64(), "opened": pa.int64()}
    columns = list(zip(*((*row, *(0,) * (6 - len(row))) for row in rows), strict=True)) or [()] * 6
    return pa.table([pa.array(x, kind) for x, kind in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def _read(rows: pa.Table, kind: str) -> list[tuple[int, list[np.ndarray]]]:
    """Source and columns of all rows of one kind."""
    return [(source, unpacked(data)) for source, found, data in zip(*(rows[x].to_pylist() for x in ("source", "kind", "data")), strict=True) if found == kind]


def _joined(found: list[tuple[int, list[np.ndarray]]], columns: int) -> list[np.ndarray]:
    return [np.concatenate(x) for x in zip(*(x for _, x in found), strict=True)] or [np.zeros(0, np.int64)] * columns


def _sums(part: int, parts: int, contexts: np.ndarray, tokens: np.ndarray, *amounts: np.ndarray, kind: str = "sums") -> list[tuple]:
    """For the parts of words: each word's sums over the pairs that end with it and over those that begin with it."""
    keys, place = np.unique(np.concatenate([tokens, contexts]), return_inverse=True)
    sums = [np.bincount(x, amount, len(keys)).astype(np.int64) for amount in amounts for x in (place[:len(tokens)], place[len(tokens):])]
    return [(to, part, kind, data) for to, data in _dealt(mix(keys.view(np.uint64)) % np.uint64(parts), keys, *sums)]


def _each_part(rows: DataFrame, step: Callable[[int, pa.Table], list[tuple]]) -> DataFrame:
    return rows.groupBy("part").applyInArrow(lambda table: _table(step(table["part"][0].as_py(), table)), ROWS)


def _token_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The tokens of some millions of words, each text's number of tokens, and the texts' keys if there is such a column."""
    waiting: list[tuple[np.ndarray, ...]] = []

    def together() -> tuple[np.ndarray, ...]:
        return tuple(np.concatenate(x) for x in zip(*waiting, strict=True))

    for batch in batches:
        keys = batch["key"].to_numpy() if "key" in batch.schema.names else np.zeros(len(batch), np.int64)
        for part in slices(batch["text"]):
            found, first = words(part)
            tokens = np.insert(found, first[1:], TEXT_END).view(np.int64)
            waiting.append((tokens, np.diff(first) + 1, keys[:len(part)]))
            keys = keys[len(part):]
            if sum(len(x[0]) for x in waiting) >= COUNTED_TOKENS:
                yield together()
                waiting.clear()
    if waiting:
        yield together()


def _word_numbers(texts: DataFrame) -> Broadcast:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, *_ in _token_slices(batches):
            found, n = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": found, "n": n})

    counts = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = counts.orderBy(F.desc("n"), "word").limit(NUMBERED_WORDS).select("word").toArrow()
    return texts.sparkSession.sparkContext.broadcast(WordNumbers(frequent["word"].to_numpy()))


def draw_tables(customers: np.ndarray, others: np.ndarray, chance: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Draw how many tables serve each dish, given its customers and all other tables.

    ``others`` are the restaurant's tables with other dishes, ``chance`` the parent's probability
    of the dish. ``uniform`` picks the number from its distribution, which has one peak; values
    more than twelve standard deviations from it are beyond double precision.
    """
    n, opening = np.maximum(customers, 2.0), STRENGTH + DISCOUNT * others

    def log_ratio(t: np.ndarray, n: np.ndarray, opening: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """How much likelier t + 1 tables are than t."""
        return np.log(4 * (n - t) / (t * (2 * n - t - 1)) * (opening + DISCOUNT * t) * chance)

    linear, constant = 2 * n * (1 - chance) + 4 * chance * opening - 1, 4 * chance * n * opening
    peak = np.clip(2 * constant / (linear + np.sqrt(linear**2 - 4 * (1 - 2 * chance) * constant)), 1, n - 0.5)
    slope = 1 / peak - DISCOUNT / (opening + DISCOUNT * peak) + 1 / (n - peak) - 1 / (2 * n - peak - 1)
    reach = 12 / np.sqrt(slope) + 12
    low, high = np.floor(np.maximum(peak - reach, 1)), np.ceil(np.minimum(peak + reach, n))
    sizes = (high - low).astype(np.int64) + 1
    first, row = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(n)), sizes)
    tables = low[row] + np.arange(len(row)) - first[row]
    steps = np.zeros(len(row))
    later = np.flatnonzero(tables > low[row])
    steps[later] = log_ratio(tables[later] - 1, *(x[row[later]] for x in (n, opening, chance)))
    logs = np.cumsum(steps)
    weights = np.exp(logs - np.maximum.reduceat(logs, first)[row])
    sums = np.cumsum(weights)
    before = sums[first] - weights[first]
    passed = sums < (before + uniform * np.add.reduceat(weights, first))[row]
    return np.where(customers > 1, np.minimum(low + np.add.reduceat(passed.astype(np.int64), first), high), customers).astype(np.int64)


def _draw(customers: np.ndarray, others: np.ndarray, chance: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """``draw_tables`` for any number of dishes; those with one customer have one table."""
    tables, several = customers.copy(), np.flatnonzero(customers > 1)
    for first in range(0, len(several), DRAWN_AT_ONCE):
        at = several[first:first + DRAWN_AT_ONCE]
        tables[at] = draw_tables(*(x[at].astype(float) for x in (customers, others, chance, uniform)))
    return tables


def _parts(texts: DataFrame) -> int:
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return size // PART_BYTES + 1


class _Steps:
    """Stored steps of one run, without the shuffle files they were made from: Spark drops those once the JVM has collected their query."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._made = spark, []

    def stored(self, frame: DataFrame, name: str) -> DataFrame:
        path = scratch_path(self._spark, name)
        frame.write.parquet(path)
        self._made.append(path)
        self._spark.sparkContext._jvm.System.gc()
        return self._spark.read.schema(frame.schema).parquet(path)

    def keep_last(self, count: int) -> None:
        """Remove the folders of all steps but the last ones."""
        context = self._spark.sparkContext
        for path in self._made[:-count]:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        self._made = self._made[-count:]


@dataclass(frozen=True)
class Parent:
    """What all restaurants share, from sums over ``seatings`` sampled seatings."""

    seatings: int
    new_word: float
    opened: float

    def own(self, n: np.ndarray, sampled: np.ndarray) -> np.ndarray:
        return n - DISCOUNT * sampled / self.seatings

    def opening(self, customers: np.ndarray, asked: np.ndarray) -> np.ndarray:
        return (STRENGTH + DISCOUNT * asked / self.seatings) / (STRENGTH + customers)

    def chance(self, served: np.ndarray) -> np.ndarray:
        return (served / 2 / self.seatings + self.new_word) / (STRENGTH + self.opened)


@dataclass(frozen=True)
class SeatingModel:
    """The model under the table counts averaged over the sampled seatings.

    ``rows`` has the pairs and what they need to know of their words, ``words`` the vocabulary, both in ``parts``
    packed parts with words as ``numbers`` gives them. ``pairs``, ``contexts`` and ``seats`` show them row by row.
    """

    rows: DataFrame
    words: DataFrame
    parts: int
    numbers: Broadcast
    parent: Parent
    tokens: int
    vocabulary: int

    @property
    def unknown(self) -> float:
        """The parent's chance of an unknown word."""
        return self.parent.new_word / (STRENGTH + self.parent.opened)

    def _shown(self, rows: DataFrame, kind: str, schema: str, columns: Callable[..., list[np.ndarray]]) -> DataFrame:
        def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for data in batch["data"].to_pylist():
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns(*unpacked(data))], names=[x.split()[0] for x in schema.split(", ")])

        return rows.where(F.col("kind") == kind).select("data").mapInArrow(show, schema)

    @property
    def pairs(self) -> DataFrame:
        """(context, word, n, own): each pair's count, and that less its discounts."""
        numbers, parent = self.numbers, self.parent
        return self._shown(self.rows, "pairs", "context long, word long, n long, own double", lambda contexts, tokens, n, sampled: [
            *(numbers.value.hashes(x) for x in (contexts, tokens)), n, parent.own(n, sampled)])

    @property
    def contexts(self) -> DataFrame:
        """(context, customers, opening): the restaurants with their chance of asking the parent."""
        numbers, parent = self.numbers, self.parent
        return self._shown(self.words, "words", "context long, customers long, opening double", lambda word, total, asked, served: [
            numbers.value.hashes(word), total, parent.opening(total, asked)])

    @property
    def seats(self) -> DataFrame:
        """(word, total, chance): the parent."""
        numbers, parent = self.numbers, self.parent
        return self._shown(self.words, "words", "word long, total long, chance double", lambda word, total, asked, served: [
            numbers.value.hashes(word), total, parent.chance(served)])


def _totals(rows: DataFrame) -> tuple[int, int]:
    return tuple(rows.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("tables", "opened"))).first())


def _of_kind(rows: DataFrame, kind: str) -> DataFrame:
    return rows.where(F.col("kind") == kind)


def _added(rows: pa.Table, word: np.ndarray, opened: np.ndarray, asked: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Add all pairs' sums to the words' own; gives who sent them, the words, and their places."""
    found = []
    for source, (keys, dish, context) in _read(rows, "sums"):
        place = np.searchsorted(word, keys)
        opened[place] += dish
        asked[place] += context
        found.append((source, keys, place))
    return found


def _values(rows: pa.Table, columns: int) -> list[np.ndarray]:
    values = _joined(_read(rows, "values"), columns)
    order = np.argsort(values[0])
    return [x[order] for x in values]


def fit_seating_model(documents: DataFrame, sweeps: int = SWEEPS) -> SeatingModel:
    """Count all texts of ``documents`` and sample ``sweeps`` seatings. Null texts count as empty."""
    texts, steps = documents.select("text"), _Steps(documents.sparkSession)
    numbers, parts, seatings = _word_numbers(texts), _parts(texts), max(sweeps - BURN_IN, 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, *_ in _token_slices(batches):
            tokens = numbers.value.number(tokens)
            contexts, tokens, n = _counted(np.append(tokens[-1:], tokens[:-1]), tokens, np.ones(len(tokens), np.int64))
            yield from _table([(to, -1, "pairs", data) for to, data in _dealt(_pair_part(contexts, tokens, parts), contexts, tokens, n)]).to_batches()

    def merge(part: int, rows: pa.Table) -> list[tuple]:
        contexts, tokens, n = _counted(*_joined(_read(rows, "pairs"), 3))
        several = n > 1
        seated, ones = [x[several] for x in (contexts, tokens, n)], np.ones(several.sum(), np.int64)
        return [(part, -1, "single", packed(contexts[~several], tokens[~several])), (part, -1, "seats", packed(*seated, ones, 0 * ones)),
                *_sums(part, parts, contexts, tokens, n, (~several).astype(np.int64), kind="words"), *_sums(part, parts, *seated[:2], ones)]

    def meet(part: int, rows: pa.Table) -> list[tuple]:
        keys, total, _, single, alone = _joined(_read(rows, "words"), 5)
        order = np.argsort(keys)
        at = _runs(keys[order])
        total, single, alone = (np.add.reduceat(x[order], at) for x in (total, single, alone))
        return [(part, -1, "words", packed(keys[order][at], total, single, alone, np.ones(len(at), np.int64), np.zeros(len(at), np.int64)), int(total.sum()), len(at))]

    pairs = steps.stored(_each_part(texts.mapInArrow(count, ROWS), merge), "pairs")
    served = steps.stored(_each_part(_of_kind(pairs, "words"), meet), "words")
    tokens, vocabulary = _totals(served)
    seats, parent_tables = pairs, vocabulary

    for sweep in range(sweeps):
        kept = int(sweep >= BURN_IN)

        def serve(part: int, rows: pa.Table, sweep: int = sweep, kept: int = kept, parent_tables: int = parent_tables) -> list[tuple]:
            ((_, (word, total, single, alone, tables, sampled)),) = _read(rows, "words")
            opened, asked = single.copy(), alone.copy()
            sent = _added(rows, word, opened, asked)
            tables = _draw(opened, parent_tables - tables, np.full(len(word), 1 / (vocabulary + 1)), _uniform(sweep, numbers.value.hashes(word)))
            state = packed(word, total, single, alone, tables, sampled + kept * tables)
            return [(part, -1, "words", state, int(tables.sum()), int(opened.sum())),
                    *((source, part, "values", packed(keys, asked[place], (2 * opened - tables)[place])) for source, keys, place in sent)]

        served = steps.stored(_each_part(_of_kind(served, "words").unionAll(_of_kind(seats, "sums")), serve), "words")
        parent_tables, opened = _totals(served)
        new_word = (STRENGTH + DISCOUNT * parent_tables) / (vocabulary + 1)

        def seat(part: int, rows: pa.Table, sweep: int = sweep, kept: int = kept, new_word: float = new_word, opened: int = opened) -> list[tuple]:
            ((_, (contexts, tokens, n, tables, sampled)),) = _read(rows, "seats")
            keys, asked, value = _values(rows, 3)
            chance = (value[np.searchsorted(keys, tokens)] / 2 + new_word) / (STRENGTH + opened)
            tables = _draw(n, asked[np.searchsorted(keys, contexts)] - tables, chance, _uniform(sweep, *(numbers.value.hashes(x) for x in (contexts, tokens))))
            return [(part, -1, "seats", packed(contexts, tokens, n, tables, sampled + kept * tables)), *_sums(part, parts, contexts, tokens, tables)]

        seats = steps.stored(_each_part(_of_kind(seats, "seats").unionAll(_of_kind(served, "values")), seat), "seats")

    def unite(part: int, rows: pa.Table) -> list[tuple]:
        ((_, (contexts, tokens, n, _, sampled)),), ((_, single),) = _read(rows, "seats"), _read(rows, "single")
        ones = np.ones(len(single[0]), np.int64)
        contexts, tokens, n, sampled = (np.concatenate(x) for x in ((contexts, single[0]), (tokens, single[1]), (n, ones), (sampled, seatings * ones)))
        order = np.lexsort((tokens, contexts))
        contexts, tokens, n, sampled = (x[order] for x in (contexts, tokens, n, sampled))
        return [(part, -1, "pairs", packed(contexts, tokens, n, sampled)), *_sums(part, parts, contexts, tokens, sampled)]

    def conclude(part: int, rows: pa.Table) -> list[tuple]:
        ((_, (word, total, _, _, _, sampled)),) = _read(rows, "words")
        opened, asked = np.zeros_like(word), np.zeros_like(word)
        sent = _added(rows, word, opened, asked)
        served = 2 * opened - sampled
        return [(part, -1, "words", packed(word, total, asked, served), int(sampled.sum()), int(opened.sum())),
                *((source, part, "values", packed(keys, *(x[place] for x in (total, asked, served)))) for source, keys, place in sent)]

    pairs = steps.stored(_each_part(_of_kind(seats, "seats").unionAll(_of_kind(pairs, "single")), unite), "pairs")
    served = steps.stored(_each_part(_of_kind(served, "words").unionAll(_of_kind(pairs, "sums")), conclude), "words")
    parent_tables, opened = (x / seatings for x in _totals(served))
    steps.keep_last(2)
    rows = _of_kind(pairs, "pairs").unionAll(_of_kind(served, "values"))
    return SeatingModel(rows, served, parts, numbers, Parent(seatings, (STRENGTH + DISCOUNT * parent_tables) / (vocabulary + 1), opened), tokens, vocabulary)


def _answers(parent: Parent, rows: pa.Table) -> list[tuple]:
    """For each slice of texts, every text's sums over the pairs asked for in one part, and the pairs with a word that the part doesn't know."""
    answers = []
    keys, total, asked, served = _values(rows, 4)
    contexts, tokens, n, sampled = _joined(_read(rows, "pairs"), 4)
    size = max(len(keys), 1)
    known = np.searchsorted(keys, contexts) * size + np.searchsorted(keys, tokens)
    own, opening, chance, base = parent.own(n, sampled), parent.opening(total, asked), parent.chance(served), np.log10(total + 1)
    for source, data, texts in zip(*(rows[x].to_pylist() for x in ("source", "data", "texts")), strict=True):
        if texts is None:
            continue
        (texts,), (contexts, tokens, text, ends) = unpacked(texts), unpacked(data)
        here = np.zeros(len(tokens), bool)
        if len(keys):
            context, word = (np.minimum(np.searchsorted(keys, x), size - 1) for x in (contexts, tokens))
            here = (keys[context] == contexts) & (keys[word] == tokens)
            context, word = context[here], word[here]
            pair = context * size + word
            place = np.minimum(np.searchsorted(known, pair), len(known) - 1)
            chances = np.where(known[place] == pair, own[place], 0) / (STRENGTH + total[context]) + opening[context] * chance[word]
            sums = [np.bincount(text[here], x, len(texts)) for x in (np.ones(len(word)), base[word], np.log10(chances))]
        else:
            sums = [np.zeros(len(texts))] * 3
        counts = [np.bincount(text, x, len(texts)).astype(np.int64) for x in (ends, np.ones(len(text)))]
        answers.append((source, 0, "sums", packed(texts, *counts, sums[0].astype(np.int64), *(x.astype(float).view(np.int64) for x in sums[1:]))))
        answers.append((source, 0, "new", packed(texts[text[~here]], contexts[~here], tokens[~here])))
    return answers


def _text_sums(numbers: WordNumbers, rows: pa.Table) -> pa.Table:
    """One row for each text of a slice: its sums over all parts, and its pairs that no part could answer."""
    texts, *sums = _joined(_read(rows, "sums"), 6)
    keys, place = np.unique(texts, return_inverse=True)
    sums = [np.bincount(place, x, len(keys)) for x in (*sums[:3], *(x.view(float) for x in sums[3:]))]
    texts, contexts, tokens = _joined(_read(rows, "new"), 3)
    order = np.argsort(texts)
    pairs = pa.StructArray.from_arrays([pa.array(numbers.hashes(x[order])) for x in (contexts, tokens)], ["context", "word"])
    new = pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(texts[order], keys), len(texts)).astype(np.int32)), pairs)
    return pa.table([pa.array(keys), *(pa.array(x.astype(np.int64)) for x in sums[:3]), *(pa.array(x) for x in sums[3:]), new],
                    names=["key", "copies", "n_tokens", "n_known", "base", "score", "new"])


def score_texts(documents: DataFrame, model: SeatingModel) -> DataFrame:
    """``documents`` with a struct ``likelihood``: n_tokens, n_known, base_score, score.

    A text's tokens are its blank-separated words, with A-Z in lower case, and one end.
    ``score`` is the log10 probability of all of them, each after the token before it;
    ``base_score`` that of add-one smoothed word counts over the same outcomes. Null and empty
    texts are just an end. All rows and columns are kept; a column ``likelihood`` is replaced.
    """
    # Equal rows have one key and equal scores, so their sums are divided by their number.
    key = F.xxhash64(*(F.col(f"`{name}`") for name, kind in documents.dtypes if "map<" not in kind)).alias("key")
    numbers, parent, parts = model.numbers, model.parent, model.parts

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, lengths, keys in _token_slices(batches):
            ends = np.zeros(len(tokens), np.int64)
            ends[np.cumsum(lengths) - 1] = 1
            tokens, text = numbers.value.number(tokens), np.repeat(np.arange(len(keys)), lengths)
            contexts = np.append(tokens[-1:], tokens[:-1])
            order = np.argsort(contexts)
            contexts, tokens, text, ends = (x[order] for x in (contexts, tokens, text, ends))
            rows = []
            for part, (*pairs, text_here, ends_here) in _split(_pair_part(contexts, tokens, parts), contexts, tokens, text, ends):
                here = np.bincount(text_here, minlength=len(keys)) > 0
                rows.append((part, int(keys[0]) & 0x7FFFFFFF, packed(*pairs, (np.cumsum(here) - 1)[text_here], ends_here), packed(keys[here])))
            found = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays(found, names=["part", "source", "data", "texts"])

    asked = documents.select("text", key).mapInArrow(ask, "part int, source int, data binary, texts binary").select("part", "source", F.lit("asked").alias("kind"), "data", "texts")
    rows = model.rows.select("part", "source", "kind", "data", F.lit(None).cast("binary").alias("texts")).unionAll(asked)
    schema = "key long, copies long, n_tokens long, n_known long, base double, score double, new array<struct<context: long, word: long>>"
    names = [x.split()[0] for x in schema.split(", ")[:6]]

    answers = rows.groupBy("part").applyInArrow(lambda rows: _table(_answers(parent, rows)), ROWS)
    seen = _Steps(documents.sparkSession).stored(answers.groupBy("part").applyInArrow(lambda rows: _text_sums(numbers.value, rows), schema), "answers")
    # A word never seen before another has an empty restaurant, which always asks the parent.
    chance = F.coalesce("opening", F.lit(1.0)) * F.coalesce("chance", F.lit(model.unknown))
    new = seen.select("key", F.inline("new")).join(model.contexts, "context", "left").join(model.seats, "word", "left").select(
        "key", F.lit(0).alias("copies"), F.lit(0).alias("n_tokens"), F.col("total").isNotNull().cast("long").alias("n_known"),
        F.log10(F.coalesce("total", F.lit(0)) + 1).alias("base"), F.log10(chance).alias("score"))
    sums = seen.select(*names).unionAll(new).groupBy("key").agg(*(F.sum(x).alias(x) for x in names[1:]))
    base_all = math.log10(model.tokens + model.vocabulary + 1)
    n_tokens, n_known = (F.expr(f"{x} div copies").alias(x) for x in ("n_tokens", "n_known"))
    likelihood = F.struct(n_tokens, n_known, (F.col("base") / F.col("copies") - n_tokens * base_all).alias("base_score"), (F.col("score") / F.col("copies")).alias("score"))
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c != "likelihood"]
    return documents.select(F.struct("*").alias("row"), key).join(sums.select("key", likelihood.alias("likelihood")), "key", "left").select(*kept, "likelihood")
