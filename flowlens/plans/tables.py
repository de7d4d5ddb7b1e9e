"""General table jobs: temperature readings, word counts, secondary sorts, co-grouping,
positional pairing and two-level aggregation over the shared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.time import clock_timestamp, utc_date
from flowlens.operators import relational as rel
from flowlens.sources.tables import read_table

# A reading line: date and time, one tab, an optionally negative integer, the unit letter c.
READING_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\t(-?\d+)c\z"


def parse_readings_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Accepted reading lines as ``reading_time`` (UTC), ``day`` and integer ``temp``.

    Lines that are not exactly a valid date-time (hour 00-23), a tab, an integer and ``c``
    give no row; repeated lines give repeated rows.
    """
    t = clock_timestamp(F.regexp_extract(value, READING_PATTERN, 1), max_hour=23)
    temp = F.regexp_extract(value, READING_PATTERN, 2).try_cast("int")
    parsed = lines.select(t.alias("reading_time"), temp.alias("temp"), F.col(value).rlike(READING_PATTERN).alias("_ok"))
    return parsed.where(F.col("_ok") & F.col("reading_time").isNotNull() & F.col("temp").isNotNull()).select(
        "reading_time", utc_date(F.col("reading_time")).alias("day"), "temp")


def monthly_extremes(readings: DataFrame, n: int = 2, hottest: bool = True) -> DataFrame:
    """Per year and month, the n days with the most extreme daily reading (ties: earlier day)."""
    daily = readings.groupBy("day").agg((F.max("temp") if hottest else F.min("temp")).alias("temp"))
    daily = daily.select(F.year("day").alias("year"), F.month("day").alias("month"), "day", "temp")
    order = [F.col("temp").desc() if hottest else F.col("temp").asc(), F.col("day").asc()]
    ranked = rel.top_n_per_group(daily, ["year", "month"], order, n)
    return ranked.select("year", "month", F.col("rank").cast("int"), "day", "temp")


def temperature_runs(readings: DataFrame) -> DataFrame:
    """Readings per year, month and temperature, with the latest day of each group."""
    return readings.groupBy(F.year("day").alias("year"), F.month("day").alias("month"), "temp").agg(
        F.count(F.lit(1)).alias("readings"), F.max("day").alias("latest_day"))


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature lines parsed into reading time, day and integer temperature; malformed lines dropped."""
    return parse_readings_lines(read_table(spark, data_dir, "weather_lines"))


def monthly_extreme_days(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Per year and month, the days with the hottest daily reading (n days, ties to the earlier day)."""
    return monthly_extremes(parse_readings(spark, data_dir), n)


def monthly_temperature_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings counted per year, month and temperature, with each group's latest day."""
    return temperature_runs(parse_readings(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str, mode: str = "whitespace") -> DataFrame:
    """Case-sensitive counts of white-space separated words over all documents."""
    docs = read_table(spark, data_dir, "documents").select("text")
    return rel.word_count(docs, "text", mode)


def secondary_sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order key, its line quantities (floored, NULL as 0) in descending order joined with '-'."""
    li = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", F.coalesce(F.floor("l_quantity").cast("int"), F.lit(0)).alias("value"))
    return rel.secondary_sort(li, "l_orderkey", "value", "-", descending=True)


def secondary_sort_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order key as text, its part keys in ascending numeric order joined with ','."""
    li = read_table(spark, data_dir, "lineitem").where(F.col("l_partkey").isNotNull()).select(
        F.col("l_orderkey").cast("string").alias("key"), F.col("l_partkey").alias("value"))
    return rel.secondary_sort(li, "key", "value", ",", descending=False)


def cogroup_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer key, the customer names and the order keys, each sorted; empty for an absent side."""
    c = read_table(spark, data_dir, "customer")
    o = read_table(spark, data_dir, "orders")
    return rel.cogroup(c, o, "c_custkey", "o_custkey", "c_name", "o_orderkey", key="custkey",
                       left_name="names", right_name="order_keys").select(
        F.col("custkey").cast("long"), "names", "order_keys")


def zip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and customers paired by position in their key orders."""
    o = read_table(spark, data_dir, "orders").select("o_orderkey")
    c = read_table(spark, data_dir, "customer").select("c_custkey")
    return rel.zip_rows(o, c, "o_orderkey", "c_custkey").select("position", "o_orderkey", "c_custkey")


def two_level_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum over orders of each order's largest line quantity, and the number of orders counted."""
    li = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_quantity")
    return rel.two_level_aggregate(li, "l_orderkey", "l_quantity")


# ---- Reference SQL (DuckDB) over the same tables, used by the tests ------------------------
READING_LINE_SQL = r"'^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\t(-?\d+)c$'"

PARSE_READINGS_SQL = f"""WITH m AS (SELECT regexp_extract(value, {READING_LINE_SQL}, 1) AS ts, regexp_extract(value, {READING_LINE_SQL}, 2) AS tmp
  FROM weather_lines WHERE regexp_full_match(value, {READING_LINE_SQL}))
SELECT reading_time, CAST(reading_time AS DATE) AS day, temp FROM
  (SELECT try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS reading_time, TRY_CAST(tmp AS INT) AS temp FROM m)
WHERE reading_time IS NOT NULL AND temp IS NOT NULL"""

MONTHLY_EXTREME_DAYS_SQL = f"""WITH r AS ({PARSE_READINGS_SQL}), d AS (SELECT day, max(temp) AS temp FROM r GROUP BY day)
SELECT CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month,
  CAST(row_number() OVER (PARTITION BY year(day), month(day) ORDER BY temp DESC, day) AS INT) AS rank, day, temp FROM d QUALIFY rank <= 2"""

MONTHLY_TEMPERATURE_RUNS_SQL = f"""WITH r AS ({PARSE_READINGS_SQL})
SELECT CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month, temp, count(*) AS readings, max(day) AS latest_day
FROM r GROUP BY year(day), month(day), temp"""

# Unicode white space: the space separators plus tab, line feed, vertical tab, form feed,
# carriage return and next line.
WORD_COUNT_SQL = r"""SELECT word, count(*) AS count FROM
  (SELECT unnest(regexp_split_to_array(text, '[\t\n\x{0B}\f\r\x{85}\p{Z}]+')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word"""

SECONDARY_SORT_DESC_SQL = """SELECT l_orderkey, string_agg(CAST(v AS VARCHAR), '-' ORDER BY v DESC) AS "values"
FROM (SELECT l_orderkey, coalesce(CAST(floor(l_quantity) AS INT), 0) AS v FROM lineitem) GROUP BY l_orderkey"""

SECONDARY_SORT_ASC_SQL = """SELECT CAST(l_orderkey AS VARCHAR) AS key, string_agg(CAST(l_partkey AS VARCHAR), ',' ORDER BY l_partkey) AS "values"
FROM lineitem WHERE l_partkey IS NOT NULL GROUP BY l_orderkey"""

COGROUP_CUSTOMER_ORDERS_SQL = """WITH c AS (SELECT c_custkey AS custkey, list(c_name ORDER BY c_name NULLS LAST) AS names FROM customer
  WHERE c_custkey IS NOT NULL GROUP BY c_custkey),
o AS (SELECT o_custkey AS custkey, list(o_orderkey ORDER BY o_orderkey NULLS LAST) AS order_keys FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey)
SELECT CAST(coalesce(c.custkey, o.custkey) AS BIGINT) AS custkey, coalesce(names, []) AS names,
  coalesce(order_keys, CAST([] AS BIGINT[])) AS order_keys FROM c FULL OUTER JOIN o ON c.custkey = o.custkey"""

ZIP_ROWS_SQL = """WITH o AS (SELECT o_orderkey, row_number() OVER (ORDER BY o_orderkey) AS position FROM orders),
c AS (SELECT c_custkey, row_number() OVER (ORDER BY c_custkey) AS position FROM customer)
SELECT position, o_orderkey, c_custkey FROM o JOIN c USING (position)"""

TWO_LEVEL_AGGREGATE_SQL = """WITH g AS (SELECT l_orderkey, max(l_quantity) AS m FROM lineitem GROUP BY l_orderkey HAVING max(l_quantity) IS NOT NULL)
SELECT CAST(0 + coalesce(sum(m), 0) AS DOUBLE) AS total, count(*) AS groups FROM g"""
