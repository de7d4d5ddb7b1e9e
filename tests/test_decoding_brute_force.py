"""Query-string decoding and address conversion against plain-Python versions of the rules."""

import random
import re
import urllib.parse

from pyspark.sql import functions as F

from flowlens.functions.ip import ip_to_number, number_to_ip
from flowlens.operators import weblog as etl

BLANKS = " \t\r\n\f\v"
VALID_ESCAPES = re.compile(r"(?:[^%]|%[0-9A-Fa-f]{2})*", re.S)


def python_pairs(query):
    out = {}
    for piece in query.split("&"):
        if "=" not in piece:
            continue
        key, raw = piece.split("=", 1)
        if not VALID_ESCAPES.fullmatch(raw):
            continue
        value = urllib.parse.unquote_plus(raw, errors="strict")
        if not key.strip(BLANKS) or not value.strip(BLANKS):
            continue
        out.pop(key, None)
        out[key] = value
    return out


def random_query(rng):
    keys = ["en", "pl", "u_ud", "kv_x", "tt", " ", "", "a b"]
    values = ["e_pv", "a=b", "x&y", "中文", "A+B", " ", "", "%zz", "%4", "ok%", "%41%42", "%E4%B8%AD", "+", "v"]
    pieces = []
    for _ in range(rng.randint(0, 8)):
        kind = rng.random()
        if kind < 0.1:
            pieces.append(rng.choice(["novalue", "", "=", "=x"]))
        else:
            v = rng.choice(values)
            if rng.random() < 0.5 and v not in ("%zz", "%4", "ok%"):
                v = urllib.parse.quote_plus(urllib.parse.unquote_plus(v)) if "%" not in v else v
            pieces.append(f"{rng.choice(keys)}={v}")
    return "&".join(pieces)


def test_decoding_matches_python_rules(spark):
    rng = random.Random(11)
    queries = [random_query(rng) for _ in range(300)]
    df = spark.createDataFrame([(str(i), i, q) for i, q in enumerate(queries)], "ip string, s_time long, query string")
    got = {}
    for r in etl.decode_query_params(df).collect():
        got.setdefault(r.s_time, {})[r.key] = r.value
    for i, q in enumerate(queries):
        assert got.get(i, {}) == python_pairs(q), q


def test_address_conversion_round_trip(spark):
    rng = random.Random(5)
    numbers = [0, 255, 256, 2**31 - 1, 2**31, 2**32 - 1] + [rng.randrange(2**32) for _ in range(500)]
    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    out = df.select("n", number_to_ip(F.col("n")).alias("t")).select("n", "t", ip_to_number(F.col("t")).alias("back")).collect()
    for r in out:
        assert r.back == r.n
        assert r.t == ".".join(str((r.n >> s) & 255) for s in (24, 16, 8, 0))
    bad = spark.createDataFrame([("1.2.3",), ("1.2.3.256",), ("a.b.c.d",), ("1.2.3.4.5",), (" 1.2.3.4",), (None,)], "ip string")
    assert [r.v for r in bad.select(ip_to_number(F.col("ip")).alias("v")).collect()] == [None] * 6
