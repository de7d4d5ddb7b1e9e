"""Repeated passages against a brute-force search of all runs."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from flowlens.llm.periodic_runs import find_runs, periodic_runs, strongest_run


def all_runs(words, least=1):
    """Every run of three or more periods: start, end, smallest period."""
    found = {}
    ids = {w: i for i, w in enumerate(words)}
    line = np.array([ids[w] for w in words], np.int64)
    for period in range(1, len(words) // 3 + 1):
        seams = np.flatnonzero(np.concatenate([[True], line[period:] != line[:-period], [True]])) - 1
        for i in np.flatnonzero(np.diff(seams) - 1 + period >= max(least, 3 * period)):
            found.setdefault((int(seams[i]) + 1, int(seams[i + 1]) + period), period)
    return [(a, b, p) for (a, b), p in sorted(found.items())]


def sequences(rng):
    """Made-up word sequences with periods of all sizes, nested ones and changed words among them."""
    yield from ([], ["a"], ["a"] * 500, list("ab") * 300)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 1500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield list(fibonacci[-1])
    for _ in range(50):
        words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(1, 4)):
            root = words[-rng.randrange(1, 200):] or ["x"]
            words = words[-300:] + [root[i % len(root)] for i in range(rng.randrange(1, 5 * len(root) + 2))]
        if words and rng.random() < 0.5:
            words[rng.randrange(len(words))] = "changed"
        yield words


def test_all_runs_are_found():
    texts = list(sequences(random.Random(13)))
    values = {w: np.uint64(x) for x, w in zip(np.random.default_rng(1).integers(1, 1 << 63, 99), sorted({w for t in texts for w in t}), strict=False)}
    first = np.cumsum([0, *map(len, texts)])
    found = find_runs(np.array([values[w] for t in texts for w in t], np.uint64), first)
    wanted = [(first[i] + a, first[i] + b, p) for i, text in enumerate(texts) for a, b, p in all_runs(text)]
    assert [tuple(r) for r in found] == wanted
    assert sum(p >= 16 for _, _, p in wanted) > 30


def test_runs_of_documents_equal_brute_force(spark, odd_documents, no_documents):
    texts = ["\x0b ".join(words) + "\n" for words in sequences(random.Random(5))] + ["No no " * 12, "É é " * 12 + "É", "\x1c " * 24]
    documents = odd_documents.select("text").unionAll(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = documents.select("text", periodic_runs("text").alias("found")).select("text", "found", strongest_run(F.col("found.runs")).alias("best")).collect()
    assert len(rows) == len(texts) + odd_documents.count()
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        runs = sorted((a, b - a, p) for a, b, p in all_runs(words, 24))
        assert [tuple(r) for r in row["found"]["runs"]] == sorted(runs, key=lambda r: (r[0], r[2]))
        gone = {i for a, n, p in runs for i in range(a + p, a + n)}
        assert row["found"]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (tuple(row["best"]) if runs else None) == (min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else row["best"])
    assert no_documents.select(periodic_runs("text")).count() == 0
