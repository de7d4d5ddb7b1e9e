"""Language identification: multinomial naive Bayes over hashed character trigrams.

Training counts run as a Spark aggregation; the model is a matrix of log probabilities with
one row per language and a fixed number of hash buckets, so its size is known before it is
broadcast. Scoring adds up the matrix entries of a text's trigrams, a slice of many texts at
a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
UNDETERMINED = "und"
SLICE_CHARS = 2 << 20

_letters: list[np.ndarray] = []


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, their log prior, and log P(trigram bucket | language)."""

    languages: tuple[str, ...]
    prior: np.ndarray
    weights: np.ndarray


def _letter_table() -> np.ndarray:
    """True for every code point that is a letter; built once per process."""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0]


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    values = texts.to_pylist()
    first, size = 0, 0
    for i, text in enumerate(values):
        values[i] = text = (text or "").lower()
        size += len(text)
        if size >= SLICE_CHARS:
            yield first, values[first:i + 1]
            first, size = i + 1, 0
    if first < len(values):
        yield first, values[first:]


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of the trigram around every letter, and each text's first one (plus the total).

    Anything but letters counts as one word boundary, so no trigram reaches into another word or text.
    """
    joined = "\n" + "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letter_table()[codes], codes, np.uint32(0))
    at = np.flatnonzero(codes)
    value = codes[at - 1] * np.uint32(0x9E3779B1) ^ codes[at] * np.uint32(0x85EBCA6B) ^ codes[at + 1] * np.uint32(0xC2B2AE35)
    value = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    bounds = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return (value >> np.uint32(16)).astype(np.int64), np.searchsorted(at, bounds)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for first, texts in _slices(batch.column("text")):
            buckets, starts = trigrams(texts)
            for i in range(len(texts)):
                if starts[i] < starts[i + 1]:
                    own = counts.setdefault(languages[first + i], np.zeros(BUCKETS, np.int64))
                    own += np.bincount(buckets[starts[i]:starts[i + 1]], minlength=BUCKETS)
    for language, own in counts.items():
        at = np.flatnonzero(own)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(at)), "bucket": at, "n": own[at]})


def train_language_model(documents: DataFrame, per_language: int = 4000, smoothing: float = 0.5,
                         seed: int = 11) -> LanguageModel:
    """Fit the model on the labelled rows of ``documents`` (columns ``text`` and ``lang``).

    About ``per_language`` texts of each language are drawn at random and used whole; that
    bound is all the training ever reads into counts. Rows without text or label are left
    out. Without any labelled text the model knows no language.
    """
    labelled = documents.select("text", "lang").where("text is not null and lang is not null")
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).toLocalIterator()}
    languages = tuple(sorted(sizes))
    drawn = labelled.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in sizes.items()}, seed)
    counts = (drawn.mapInArrow(_count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow() if languages else None)
    weights = np.full((len(languages), BUCKETS), smoothing)
    if counts is not None and counts.num_rows:
        rows = np.searchsorted(np.array(languages), np.array(counts["lang"].to_pylist()))
        weights[rows, counts["bucket"].to_numpy()] += counts["n"].to_numpy()
    weights = np.log(weights / weights.sum(axis=1, keepdims=True))
    total = sum(sizes.values())
    prior = np.log(np.array([sizes[k] / total for k in languages]))
    return LanguageModel(languages, prior, weights)


def score_texts(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    found, scores = [], []
    for _, part in _slices(texts):
        buckets, starts = trigrams(part)
        own = np.flatnonzero(starts[1:] > starts[:-1]) if model.languages else np.zeros(0, np.int64)
        best, score = np.full(len(part), -1), np.zeros(len(part))
        if len(own):
            logs = np.stack([np.add.reduceat(row[buckets], starts[own]) for row in model.weights], axis=1) + model.prior
            best[own] = logs.argmax(axis=1)
            score[own] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        found += [model.languages[i] if i >= 0 else UNDETERMINED for i in best]
        scores.append(score)
    return found, np.concatenate(scores) if scores else np.zeros(0)


def identify_language(documents: DataFrame, model: LanguageModel, column: str = "language") -> DataFrame:
    """Add ``column``, a struct of ``lang`` and ``score`` (0 to 1), judged from ``text`` alone.

    Texts that are null or hold no letter get ``und`` and score 0; so does every text if the
    model knows no language. Equal likelihoods go to the language first in alphabetical
    order. All other columns and all rows are kept as they are; a column that already has
    the new name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def judge(texts: pa.Array) -> pa.Array:
        found, scores = score_texts(shared.value, texts)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return documents.withColumn(column, judge.asNondeterministic()("text"))
