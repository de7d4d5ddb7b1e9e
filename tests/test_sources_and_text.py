"""Sources, catalog helpers and text-field functions on inputs built here."""

import os
import tempfile

from pyspark.sql import functions as F

from flowlens.functions import text
from flowlens.operators import relational as rel
from flowlens.sources import catalog, files


def test_read_key_value(spark):
    folder = tempfile.mkdtemp(prefix="kv-")
    with open(os.path.join(folder, "pairs.txt"), "w") as f:
        f.write("a\t22\na\t221\n\t5\nb\tx\nc\t 9\nnovalue\n")
    got = sorted((r.key, r.value) for r in files.read_key_value(spark, folder).collect())
    assert got == [("a", 22), ("a", 221), ("c", 9)]


def test_catalog_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="ext-")
    with open(os.path.join(folder, "emp.csv"), "w") as f:
        f.write('1\t"Ann"\t10.5\n2\tBo\tx\n')
    ext = catalog.external_table(spark, "emp_ext", folder, "empno int, name string, salary double", "csv",
                                 {"sep": "\t", "quote": "\u0000"})
    rows = sorted(ext.collect())
    assert rows[0].name == '"Ann"' and rows[1].salary is None
    spark.sql(f"CREATE TABLE emp_copy (salary double, empno int, name string) USING parquet LOCATION '{tempfile.mkdtemp(prefix='cp-')}/t'")
    catalog.insert_rows(ext, "emp_copy")
    assert sorted((r.empno, r.name) for r in spark.table("emp_copy").collect()) == [(1, '"Ann"'), (2, "Bo")]
    report = {r.table: r.columns for r in catalog.catalog_report(spark).collect()}
    assert report["emp_copy"] == 3
    catalog.register_sql_function(spark, "lower_name", "s STRING", "STRING", "lower(s)")
    assert spark.sql("SELECT lower_name('AbC') AS v").collect()[0].v == "abc"


def test_text_fields(spark):
    df = spark.createDataFrame([(",a,b,", "7", "12345", "  "), ("a", "x1", "1", None)], "s string, n string, p string, b string")
    r = df.select(text.trim_one_comma(F.col("s")).alias("t"), text.int_or_null(F.col("n")).alias("i"),
                  text.pad_left(F.col("p"), 3).alias("p"), text.is_blank(F.col("b")).alias("b")).collect()
    assert (r[0].t, r[0].i, r[0].p, r[0].b) == ("a,b", 7, "12345", True)
    assert (r[1].t, r[1].i, r[1].p, r[1].b) == ("a", None, "001", True)


def test_packed_fields(spark):
    df = spark.createDataFrame([("a=1|b=2|bad|=x|a=3",)], "f string")
    r = df.select(text.packed_get(F.col("f"), "a").alias("g"), text.packed_map(F.col("f")).alias("m"),
                  text.packed_set(F.col("f"), "b", "9").alias("s"), text.packed_set(F.col("f"), "zz", "9").alias("n")).collect()[0]
    assert r.g == "1" and r.m == {"a": "3", "b": "2"}
    assert r.s == "a=1|b=9|bad|=x|a=3" and r.n == "a=1|b=2|bad|=x|a=3"


def test_small_relational_helpers(spark):
    df = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b"), ("j", 0, "z")], "key string, n int, v string")
    assert sorted(r.n for r in rel.expand_rows(df.where("key = 'k' and n <= 2"), "n", "i").select("n").collect()) == [1, 2, 2]
    assert rel.expand_rows(df.where("n = 0"), "n", "i").count() == 0
    assert {r.key: r.text for r in rel.concat_by_key(df, "key", "v", "n").collect()} == {"k": "abc", "j": "z"}
    assert {r.key: r.v for r in rel.last_by_key(df, "key", "v", "n").collect()} == {"k": "c", "j": "z"}
    long = spark.createDataFrame([("d", "pv1", 55), ("d", "pv2", 36)], "day string, bucket string, n long")
    wide = rel.pivot_counts(long, ["day"], "bucket", ["pv1", "pv2", "pv3"], "n").collect()[0]
    assert (wide.pv1, wide.pv2, wide.pv3) == (55, 36, 0)
    assert sorted(r["values"] for r in rel.group_values(df, F.col("n") % 2, "v").collect()) == [["a", "c"], ["b", "z"]]


def test_sql_over_a_named_frame(spark):
    df = spark.range(0, 50).withColumnRenamed("id", "k")
    out = catalog.sql_query(spark, "SELECT count(*) AS n FROM nums WHERE k < 10", {"nums": df}).collect()[0]
    assert out.n == 10
