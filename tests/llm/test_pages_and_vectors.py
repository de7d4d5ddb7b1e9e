"""Address rules, archive audits and vector search against brute-force versions."""

import random
import re

import numpy as np

from flowlens.llm.fixity import differing_records, warc_records
from flowlens.llm.nearest_vectors import nearest_vectors
from flowlens.llm.url_rules import judge_addresses


def test_address_rules_equal_brute_force(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
             ("Example.com", "/en/a", "allow"), ("example.com", "", "block"), (None, "/", "block"), ("net", "/es/", "allow"), ("ample.com", "/", "allow")]
    rng = random.Random(1)
    hosts = ["example.com", "WWW.example.com", "a.b.example.com", "com", "badexample.com", "x.net", "net", "example.com.net", "", "é.com", "com:80"]
    urls = [f"https://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en/a/b', '/en', '/es/x', '?q=/en/', '#/en/'])}" for _ in range(400)]
    urls += [None, "", "no scheme/en/", "://example.com/en/", "http://example.com/en/\nnext"]

    def judge(url):
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = [(len(h + p), len(h), h.lower() + p, v) for h, p, v in rules if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)] + [(0, urls[0], "x")], "page_id long, url string, host string")
    found = judge_addresses(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert found.count() == len(urls) + 1
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()} == {i: judge(u) for i, u in enumerate(urls)}
    assert judge_addresses(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "text " * (i * 37 % 900)) for i in range(600)] + [(5, None, None), (None, None, None)],
                                  "page_id long, url string, html string")
    records = warc_records(pages, per_archive=400)
    rows = [tuple(r) for r in records.collect()]
    lost, changed = rows[3], rows[-4]
    copy = [(a, o, bytes(r) + (b"x" if (a, o) == changed[:2] else b"")) for a, o, r in rows if (a, o) != lost[:2]] + [(9, 0, b"new")]
    found = differing_records(records, spark.createDataFrame(copy, records.schema))
    assert {tuple(r) for r in found.collect()} == {(*lost[:2], "missing"), (*changed[:2], "changed"), (9, 0, "added")}
    assert differing_records(records, records).count() == 0
    assert differing_records(records.limit(0), records.limit(0)).count() == 0


def test_nearest_vectors_reach_high_recall_and_break_ties_by_id(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:160] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(90_000, None), (90_020, [0.0] * 32), (90_040, [float("nan")] * 32), (90_060, [None] * 32), (90_080, [1.0]), (None, rows[0][1]), (90_100, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for row in nearest_vectors(table.where("vec_id % 20 = 0"), table, k=20).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append(row["vec_id"])
    assert set(found) == set(range(0, 3000, 20)) and all(len(x) == 20 for x in found.values())
    assert found[100] == list(range(101, 121))
    hits = 0
    for query, ids in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -9
        hits += len(set(np.argsort(-scores, kind="stable")[:20]) & set(ids))
    assert hits >= 0.9 * 20 * len(found)
    few = table.where("vec_id < 8")
    assert nearest_vectors(few.where("vec_id = 0"), few, k=20).count() == 7
    assert nearest_vectors(few.limit(0), few.limit(0)).count() == 0
