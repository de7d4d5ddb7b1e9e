"""Operators on document tables against brute-force versions, on small odd inputs."""

import math
import os
import re
import string
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm.byte_pairs import decode_ids, encode_texts, load_byte_pairs
from flowlens.llm.language import identify_language, train_language_model
from flowlens.llm.line_runs import drop_repeated_lines
from flowlens.llm.near_duplicates import near_duplicates
from flowlens.llm.phrase_index import benchmark_overlap, build_phrase_index, proximity_matches
from flowlens.llm.piece_counts import PieceAutomaton, count_pieces, load_pieces
from flowlens.llm.seating_model import DISCOUNT, STRENGTH, draw_tables, fit_seating_model, packed, score_texts, unpacked
from flowlens.session import checkpoint_root

from .conftest import sentence

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def blank_words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]


@pytest.fixture(scope="module")
def vocabulary():
    return load_byte_pairs(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_near_duplicates_equal_brute_force(odd_documents, odd_rows):
    sets = []
    for row in odd_rows:
        words = blank_words(row[1])
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    expected = Counter()
    for i, row in enumerate(odd_rows):
        ids = [odd_rows[j][0] for j in range(len(sets)) if group[j] == group[i] and odd_rows[j][0] is not None]
        component = min(ids, default=None) if sets[i] else row[0]
        expected[row[0], len(sets[i]), component, row[0] == component] += 1
    assert Counter(map(tuple, near_duplicates(odd_documents).drop("text_key").collect())) == expected


def test_near_duplicates_of_a_crowd_stay_together(spark):
    words = sentence(9, 120).split()
    rows = [(i, " ".join(f"x{i}" if j == i % 120 else w for j, w in enumerate(words))) for i in range(300)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("kept").count() == 1 and found.select("component_id").distinct().collect()[0][0] == 0


def test_near_duplicates_are_found_among_pages_that_are_nearly_as_alike(spark):
    """All pages share 73 % of their shingles; only the pages i and i + 100 for i < 20 share 76 %."""
    template = sentence(10, 150)
    rows = [(i, f"{template} {sentence(1000 + i, 19, 'own')} {sentence(5000 + (i % 100 if i % 100 < 20 else i), 8, 'end')}") for i in range(200)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i - 100 if 100 <= i < 120 else i for i in range(200)}


def test_repeated_lines_go_and_first_ones_stay(odd_documents, odd_rows):
    cleaned = drop_repeated_lines(odd_documents, column="place")
    assert cleaned.columns == [*[c for c in odd_documents.columns if c != "place"], "place"]
    texts = {(row["doc_id"], row["source"]): row["text"] for row in cleaned.collect()}
    assert cleaned.count() == len(odd_rows)
    assert texts[None, None] == odd_rows[0][1] and texts[0, None] == "" and texts[3, None] == ""
    assert texts[11, None] == odd_rows[11][1]
    assert texts[12, None].split("\n") == [line for i, line in enumerate(odd_rows[12][1].split("\n")) if i != 1]
    assert texts[4, None] is None and texts[6, None] == odd_rows[6][1]


def test_short_repeats_stay(spark):
    rows = [(i, f"{sentence(i, 70)}\nSame short line.\n{sentence(i + 50, 70)}") for i in range(5)]
    assert drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("removed_lines > 0").count() == 0


def test_benchmark_overlap_equals_brute_force(spark, odd_documents, odd_rows):
    passage = odd_rows[11][1].split("\n")[1].split()
    items = [(1, " ".join(passage[5:30])), (2, "One"), (2, " ".join(passage[40:])), (3, None), (4, "!!"), (None, "two, words"), (5, "absent words here"), (1, " ".join(passage[5:30]))]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    expected = Counter()
    for row in odd_rows:
        own, hit, found = words(row[1]), set(), set()
        for item, text in items:
            wanted = words(text)
            n = min(10, len(wanted))
            for k in range(len(wanted) - n + 1) if n else ():
                for i in range(len(own) - n + 1):
                    if own[i:i + n] == wanted[k:k + n]:
                        hit |= set(range(i, i + n))
                        found.add(item)
        expected[row[0], len(own), len(hit), tuple(sorted(str(i) for i in found if i is not None))] += 1
    got = benchmark_overlap(odd_documents, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["document"]["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in got.collect()} == set(expected)
    assert got.count() == len(odd_rows)


def test_documents_that_open_inside_a_passage_overlap_it(spark):
    passage = sentence(6, 40).split()
    documents = spark.createDataFrame([(1, " ".join(passage[15:])), (2, " ".join(passage[15:25]) + " other"), (3, " ".join(passage[31:]) + " other")],
                                      "doc_id long, text string")
    found = benchmark_overlap(documents, spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string"))
    assert {r["document"]["doc_id"]: (r["n_hit"], r["items"]) for r in found.collect()} == {1: (25, ["7"]), 2: (10, ["7"]), 3: (0, [])}


def test_proximity_finds_reordered_passages(spark):
    documents = spark.createDataFrame([(1, "gamma then beta and alpha"), (2, "alpha " + "filler " * 50 + "beta gamma")], "doc_id long, text string")
    index = build_phrase_index(documents, spark.createDataFrame([(7, "Alpha beta gamma")], "item_id long, text string"))
    assert [(r["document"]["doc_id"], r["item"]["item_id"]) for r in proximity_matches(index, span=10).collect()] == [(1, 7)]


def test_byte_pairs_equal_the_tokenizers_library(odd_documents, vocabulary):
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in decode_ids(encode_texts(odd_documents, vocabulary), vocabulary).collect():
        assert row["token_ids"] == other.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")


def test_texts_are_encoded_and_decoded_in_one_worker(odd_documents, vocabulary, monkeypatch):
    monkeypatch.setattr("flowlens.llm.byte_pairs.SLICE_CHARS", 1000)
    both = encode_texts(odd_documents, vocabulary, decoded="place")
    apart = decode_ids(encode_texts(odd_documents, vocabulary), vocabulary, column="place")
    assert both.columns == apart.columns
    assert Counter(map(str, both.collect())) == Counter(map(str, apart.collect()))
    plans = [frame._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") for frame in (both, apart)]
    assert plans == [1, 2]


def test_piece_counts_equal_greedy_matching(spark, odd_documents):
    first, inside = {"a", "ab", "abc", "b", "x"}, {"a", "bc", "bcd", "c", "d", "dd"}

    def greedy(word):
        start = pieces = 0
        while start < len(word):
            ends = [end for end in range(len(word), start, -1) if word[start:end] in (inside if start else first)]
            if not ends:
                return 1
            start, pieces = ends[0], pieces + 1
        return pieces

    automaton = PieceAutomaton(first, inside)
    words = ["".join("abcdx"[(n // 5**k) % 5] for k in range(6)) for n in range(5**6)]
    assert [automaton.count(w) for w in words] == [greedy(w) for w in words]
    counted = count_pieces(odd_documents, automaton)
    assert counted.where("text is null").first()["n_pieces"] == 0


def test_words_beyond_ascii_are_spelled_byte_by_byte(vocabulary):
    tokens = set(vocabulary.tokens)
    automaton = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def greedy(word):
        rest, pieces = b" " + word.encode(), 0
        while rest:
            rest = rest[next(end for end in range(len(rest), 0, -1) if rest[:end] in tokens):]
            pieces += 1
        return pieces

    words = ["état", "über", "ñandú", "École", "naïve", "the", "\x01", "🙂🙂", "数据" * 100, "é" * 50, "Ωmega-µ"]
    assert [automaton.count(word) for word in words] == [greedy(word) for word in words]
    assert automaton.count_text("état " + "数据" * 100) == greedy("état") + greedy("数据" * 100) > 200


def test_language_is_recognised_on_held_out_texts(spark, odd_documents):
    rows = [(i, sentence(i, 12, "the" if i % 2 else "ßch"), "en" if i % 2 else "de") for i in range(200)]
    documents = spark.createDataFrame([(i, re.sub(r"\d", lambda m: "aeioubdgst"[int(m[0])], text), lang) for i, text, lang in rows], "doc_id long, text string, lang string")
    judged = identify_language(documents.where("doc_id >= 100"), train_language_model(documents.where("doc_id < 100")), "label")
    assert judged.where("label.lang = lang").count() == 100
    odd = identify_language(odd_documents, train_language_model(odd_documents), "label")
    assert odd.columns.count("label") == 1 and odd.count() == odd_documents.count()
    assert {r["text"] for r in odd.where("label.lang = 'und'").collect()} == {None, "", " \n\t ", "1234 !!"}


def test_likelihoods_are_probabilities_and_beat_word_counts(spark, odd_documents):
    lines = [(i, " ".join(f"{'ab'[i % 2]}{j}x{'ab'[i % 2]}" for j in range(i, i + 40))) for i in range(200)]
    documents = spark.createDataFrame(lines, "doc_id long, text string")
    model = fit_seating_model(documents.where("doc_id % 5 > 0"))
    total = score_texts(documents.where("doc_id % 5 = 0"), model).agg(F.sum("likelihood.score"), F.sum("likelihood.base_score")).first()
    assert total[1] < total[0] < 0
    vocabulary = model.seats.count() - 1
    words = [row[0] for row in documents.where("doc_id % 5 > 0").select(F.explode(F.split("text", " "))).distinct().collect()]
    assert len(words) == vocabulary
    single = score_texts(spark.createDataFrame([(i, w) for i, w in enumerate([*words, "unknown"])] + [(-1, None)], "doc_id long, text string"), model)
    scores = {row["doc_id"]: row["likelihood"] for row in single.collect()}
    assert scores[-1]["n_tokens"] == 1 and scores[len(words)]["n_known"] == 1
    odd = score_texts(odd_documents, fit_seating_model(odd_documents))
    assert odd.count() == odd_documents.count() and odd.where("likelihood.score > 0").count() == 0


def test_likelihoods_depend_on_the_whole_word_before(spark):
    texts = ["left one"] * 30 + ["theft two"] * 30 + ["one left", "two", "left theft"]
    model = fit_seating_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    asked = spark.createDataFrame([(t,) for t in ("one", "two", "left one", "left two")], "text string")
    score = {r["text"]: 10 ** r["likelihood"]["score"] for r in score_texts(asked, model).collect()}
    # Dividing by the last word's own text leaves out the chance of the end after it.
    assert score["left one"] / score["one"] > 5 * score["left two"] / score["two"]
    # In every restaurant, all words and an unknown one share a chance of one.
    pairs = {(r["context"], r["word"]): r["own"] for r in model.pairs.collect()}
    chances = {r["word"]: r["chance"] for r in model.seats.collect()}
    assert sum(chances.values()) + model.unknown == pytest.approx(1)
    for row in model.contexts.collect():
        own = sum(x for (context, _), x in pairs.items() if context == row["context"]) / (STRENGTH + row["customers"])
        assert own + row["opening"] == pytest.approx(1)


def test_fitting_stores_few_bytes_for_each_pair_of_words(spark):
    texts = spark.createDataFrame([(sentence(i, 2000),) for i in range(150)], "text string")
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.rglob("*.parquet"))
    model = fit_seating_model(texts)
    stored = sum(path.stat().st_size for path in set(root.rglob("*.parquet")) - before)
    assert stored < 16 * model.pairs.count()


def test_packed_columns_come_back_whole():
    rng = np.random.default_rng(1)
    for size in (0, 1, 1000):
        columns = [np.sort(rng.integers(-(1 << 63), (1 << 63) - 1, size)), rng.integers(0, 9, size)]
        assert all((x == y).all() and len(x) == size for x, y in zip(unpacked(packed(*columns)), columns, strict=True))


def test_tables_are_drawn_from_their_exact_distribution():
    customers, others, chance = 12, 7, 0.2
    ways = np.zeros(customers + 2)
    ways[1] = 1
    for n in range(1, customers):
        ways[1:] = ways[:-1] + (n - DISCOUNT * np.arange(1, customers + 2)) * ways[1:]
    weights = [ways[t] * chance**t * math.prod(STRENGTH + DISCOUNT * (others + i) for i in range(t)) for t in range(1, customers + 1)]
    uniform = (np.arange(100_000) + 0.5) / 100_000
    drawn = draw_tables(*(np.full(len(uniform), float(x)) for x in (customers, others, chance)), uniform)
    assert np.bincount(drawn, minlength=customers + 1)[1:] / len(drawn) == pytest.approx(np.array(weights) / sum(weights), abs=2e-5)
    odd = draw_tables(np.array([1.0, 2, 1e7, 1e7]), np.array([0.0, 0, 5e5, 5e5]), np.array([0.1, 1e-12, 0.3, 1e-9]), np.full(4, 0.5))
    assert odd[0] == odd[1] == odd[3] == 1 and 1000 < odd[2] < 1e7


@pytest.mark.parametrize("job", ["duplicates", "lines", "overlap", "language", "likelihood", "tokens"])
def test_empty_tables_give_empty_results(spark, no_documents, vocabulary, job):
    items = spark.createDataFrame([], "item_id long, text string")
    run = {"duplicates": lambda d: near_duplicates(d), "lines": lambda d: drop_repeated_lines(d), "overlap": lambda d: benchmark_overlap(d, items),
           "language": lambda d: identify_language(d, train_language_model(d)), "likelihood": lambda d: score_texts(d, fit_seating_model(d)),
           "tokens": lambda d: encode_texts(d, vocabulary)}
    assert run[job](no_documents).count() == 0
