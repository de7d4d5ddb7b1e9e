"""General relational operators that Spark lacks as a single call.

All of them are compositions of DataFrame operations, so Catalyst keeps pushing
filters into scans and the work stays in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute ``df``'s columns once per row, before any later filter on them.

    Catalyst copies derived expressions into filters it pushes below a projection; for
    expensive expressions (decoding, higher-order functions) that evaluates them several
    times per row. Passing each row through a one-element array and ``inline`` (a Generate
    node) ends the push-down there, so later filters read the computed values.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def uniform_hash(seed: int, *cols: Column | str) -> Column:
    """A reproducible value in [0, 1) from a seeded 64-bit hash of ``cols``.

    Unlike ``rand`` it does not depend on partitioning, so reruns give the same rows.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def sample_fraction(df: DataFrame, fraction: float, seed: int, *key: str) -> DataFrame:
    """Bernoulli sample without replacement: each row kept with probability ``fraction``."""
    cols = key or tuple(df.columns)
    return df.where(uniform_hash(seed, *cols) < F.lit(fraction))


def sample_exact(df: DataFrame, n: int, seed: int, *key: str) -> DataFrame:
    """Exactly min(n, N) rows drawn uniformly without replacement.

    Rows are ranked by a seeded hash and the n smallest kept; Spark runs this as a
    distributed top-k (each task keeps n rows, then one merge of n per task).
    """
    cols = key or tuple(df.columns)
    ranked = df.withColumn("_draw", uniform_hash(seed, *cols))
    return ranked.orderBy("_draw", *cols).limit(n).drop("_draw")


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order`` (``row_number``: ties are cut by the order).

    With a literal ``n`` Spark inserts a partial group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The k first rows under a total ``order``, numbered 1..k.

    ``orderBy().limit()`` is a distributed top-k; the numbering runs over k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_row_index(df: DataFrame, order_col: str, index_col: str = "position", buckets: int | None = None,
                   tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Number rows 1..N in ascending ``order_col`` order without a single-task window.

    Rows are bucketed by approximate quantiles of ``order_col`` (a bounded list of
    boundaries), numbered within their bucket, and shifted by the sizes of all earlier
    buckets (one small aggregate, broadcast back with a bound of ``buckets`` rows).
    """
    spark = df.sparkSession
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = sorted(set(df.approxQuantile(order_col, probs, 0.001))) if probs else []
    value = F.col(order_col)
    if bounds:
        arr = F.array(*[F.lit(b) for b in bounds])
        bucket = F.size(F.filter(arr, lambda b: b < value))
    else:
        bucket = F.lit(0)
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    w = Window.partitionBy("_bucket").orderBy(order_col, *tie_breakers)
    numbered = keyed.withColumn("_rn", F.row_number().over(w))
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(index_col, (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_bucket", "_rn", "_offset")
    )


def zip_rows(left: DataFrame, right: DataFrame, left_order: str, right_order: str, index_col: str = "position") -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` in their key orders."""
    li = with_row_index(left, left_order, index_col)
    ri = with_row_index(right, right_order, index_col)
    return li.join(ri, index_col, "inner")


def cogroup(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_value: str, right_value: str,
            key: str = "key", left_name: str = "left", right_name: str = "right") -> DataFrame:
    """Per key, the sorted value list of each side (empty for an absent side, NULLs last).

    One tagged union and one aggregation: a single shuffle instead of a full outer join
    of two grouped sides.
    """
    l = left.where(F.col(left_key).isNotNull()).select(
        F.col(left_key).alias(key), F.col(left_value).alias("_lv"), F.lit(None).cast(right.schema[right_value].dataType).alias("_rv"),
        F.lit(True).alias("_is_left"))
    r = right.where(F.col(right_key).isNotNull()).select(
        F.col(right_key).alias(key), F.lit(None).cast(left.schema[left_value].dataType).alias("_lv"), F.col(right_value).alias("_rv"),
        F.lit(False).alias("_is_left"))
    both = l.unionByName(r)
    # Values are collected inside structs so NULL values are kept; they sort last.
    left_vals = F.transform(F.collect_list(F.when(F.col("_is_left"), F.struct(F.col("_lv").alias("v")))), lambda s: s["v"])
    right_vals = F.transform(F.collect_list(F.when(~F.col("_is_left"), F.struct(F.col("_rv").alias("v")))), lambda s: s["v"])
    return both.groupBy(key).agg(F.array_sort(left_vals).alias(left_name), F.array_sort(right_vals).alias(right_name))


def subtract_rows(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop every left row whose ``on`` values (NULL-safe) appear on the right; keep other repeats."""
    r = right.select(*on).distinct()
    cond = None
    for c in on:
        term = left[c].eqNullSafe(r[c])
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left_anti")


def two_level_aggregate(df: DataFrame, group: str, value: str) -> DataFrame:
    """Sum over groups of each group's maximum, the zero applied once; also the group count."""
    per_group = df.groupBy(group).agg(F.max(value).alias("_m")).where(F.col("_m").isNotNull())
    return per_group.agg(
        (F.lit(0) + F.coalesce(F.sum("_m"), F.lit(0))).cast("double").alias("total"),
        F.count(F.lit(1)).alias("groups"),
    )


def sorted_join(values: Column, sep: str, descending: bool = False) -> Column:
    """Join an array after sorting it numerically (sort first, render as text afterwards)."""
    return F.array_join(F.transform(F.sort_array(values, asc=not descending), lambda v: v.cast("string")), sep)


def secondary_sort(df: DataFrame, key: str, value: str, sep: str, descending: bool) -> DataFrame:
    """Per key, all its values (repeats kept) in numeric order joined with ``sep``.

    Values are counted per (key, value) first, so a key's list holds its distinct values
    with their counts -- bounded by the value domain, not by the key's row count -- and the
    repeats are only spelled out when the text is built.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).cast("int").alias("_n"))
    steps = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))), asc=not descending)
    text = F.array_join(F.flatten(F.transform(steps, lambda s: F.array_repeat(s["v"].cast("string"), s["n"]))), sep)
    return counts.groupBy(key).agg(text.alias("values"))


def _collected_counts(counts: DataFrame, keys: Sequence[str], out: str, count_col: str) -> DataFrame:
    """One row per keys from rows (keys, v, n)."""
    return counts.groupBy(*keys).agg(F.sum("n").alias(count_col), F.sort_array(F.collect_list(F.struct("v", "n"))).alias(out))


def value_counts(df: DataFrame, keys: Sequence[str], value: str, out: str = "counts", count_col: str = "count") -> DataFrame:
    """Per keys: how often each ``value`` occurs, as an array of (v, n) sorted by value; also the total.

    Counting per (keys, value) first keeps each group's list as long as its distinct
    values, not its rows. ``merge_value_counts`` adds up such results of separate inputs.
    """
    counts = df.groupBy(*keys, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return _collected_counts(counts, keys, out, count_col)


def merge_value_counts(parts: DataFrame, keys: Sequence[str], out: str = "counts", count_col: str = "count") -> DataFrame:
    """Add up the ``value_counts`` in column ``out`` of all rows with the same ``keys``, in any order or grouping.

    The result is what ``value_counts`` gives for all inputs together, so it can be merged on.
    """
    single = parts.select(*keys, F.inline(out))
    return _collected_counts(single.groupBy(*keys, "v").agg(F.sum("n").alias("n")), keys, out, count_col)


def counts_text(counts: Column | str) -> Column:
    """Value counts as text: ``value=count`` pairs joined with ``|``."""
    return F.array_join(F.transform(counts, lambda s: F.concat(s["v"].cast("string"), F.lit("="), s["n"].cast("string"))), "|")


def value_histogram(df: DataFrame, keys: Sequence[str], value: str, out: str = "histogram", count_col: str = "count") -> DataFrame:
    """``value_counts`` as text; also the total."""
    return value_counts(df, keys, value, out, count_col).withColumn(out, counts_text(out))


def salted_count(df: DataFrame, keys: Sequence[str], salts: int = 10, salt_source: Sequence[str] | None = None,
                 count_col: str = "count") -> DataFrame:
    """Row counts per ``keys`` in two stages: per (keys, salt), then per keys.

    The salt is a hash of ``salt_source`` (default: all columns) modulo ``salts``, kept in
    its own column so keys are never rewritten. The result equals a plain count.
    """
    src = list(salt_source or df.columns)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*src), F.lit(salts)))
    partial = salted.groupBy(*keys, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    return partial.groupBy(*keys).agg(F.sum("_n").cast("long").alias(count_col))


WHITESPACE_RUN = r"[\p{IsWhite_Space}]+"


def word_count(df: DataFrame, text: str, mode: str = "whitespace") -> DataFrame:
    """Case-sensitive token counts.

    ``whitespace``: maximal runs of non-white-space characters (Unicode white space);
    ``space``: split on every single space, empty tokens counted; ``line``: one token per line
    with spaces removed.
    """
    col = F.col(text)
    if mode == "whitespace":
        tokens = F.filter(F.split(col, WHITESPACE_RUN), lambda t: t != "")
    elif mode == "space":
        tokens = F.split(col, " ")
    elif mode == "line":
        tokens = F.array(F.regexp_replace(col, " ", ""))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    words = df.where(col.isNotNull()).select(F.explode(tokens).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def partitions_for(df: DataFrame, rows: int = 1_000_000) -> int:
    """How many partitions ``df`` needs so that each gets about ``rows`` rows; at least the session's number.

    It grows with the table, so that the memory of a task that sorts or groups does not. On stored tables the count reads only file footers.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // rows))


def distribute_sort(df: DataFrame, by: Sequence[str], order: Sequence[str], partitions: int) -> DataFrame:
    """``DISTRIBUTE BY by SORT BY order``: hash-partition into ``partitions`` and sort each."""
    return df.repartition(partitions, *by).sortWithinPartitions(*order)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per physical partition, to inspect a layout."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def expand_rows(df: DataFrame, count: str, out: str = "n") -> DataFrame:
    """``flatMap`` n -> 1..n: one row per number up to ``count``; counts below 1 give no row."""
    return df.withColumn(out, F.explode(F.when(F.col(count) >= 1, F.sequence(F.lit(1), F.col(count))).otherwise(F.array())))


def concat_by_key(df: DataFrame, key: str, value: str, order: str, sep: str = "", out: str = "text") -> DataFrame:
    """Per key, its values as text joined with ``sep`` in ``order`` (ties broken by value)."""
    steps = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).cast("string").alias("v"))))
    return df.groupBy(key).agg(F.array_join(F.transform(steps, lambda s: s["v"]), sep).alias(out))


def group_values(df: DataFrame, key: Column | str, value: str, out: str = "values") -> DataFrame:
    """Per computed key, all its values sorted (repeats kept)."""
    k = F.col(key) if isinstance(key, str) else key
    return df.groupBy(k.alias("key")).agg(F.sort_array(F.collect_list(value)).alias(out))


def last_by_key(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """One value per key: the one with the greatest ``order``."""
    return df.groupBy(key).agg(F.max_by(value, order).alias(value))


def pivot_counts(df: DataFrame, keys: Sequence[str], column: str, labels: Sequence[str], measure: str) -> DataFrame:
    """Long (keys, column, measure) rows as one column per label, 0 where a label is absent.

    The label list is given, so Spark does not scan for the distinct values first.
    """
    wide = df.groupBy(*keys).pivot(column, list(labels)).agg(F.sum(measure))
    return wide.fillna(0, subset=list(labels))
