"""Allow and block rules for web addresses, applied by a sort-merge range join.

A rule names a host and the start of a path. Written with its host reversed, ``com.example/``
and then the path, it is the start of every address it covers on that host, so in sorted order
it opens an interval, and intervals are either nested or apart. One sweep over the sorted
addresses and rules carries the stack of rules open at each point. An address also stands
under each parent domain of its host, which is how rules reach subdomains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.columns import ascii_lower
from flowlens.llm.stored import stored

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: str) -> tuple[Column, Column]:
    """The lower-case host and the path of an address; both empty for null and for text without ``://``."""
    part = [F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, i) for i in (1, 2)]
    return ascii_lower(part[0]), part[1]


def _site_key(labels: Column) -> Column:
    """Host labels, top level first, as the start of a sort key. The closing slash ends the host."""
    return F.concat(F.array_join(labels, "."), F.lit("/"))


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule's key with the stack of rules open there, shortest first and itself last: ``key``, ``stack``."""
    host = ascii_lower("host")
    known = (rules.where("host is not null and path is not null and verdict is not null")
             .groupBy(host.alias("host"), "path").agg(F.max("verdict").alias("verdict"))
             .select(_site_key(F.reverse(F.split("host", r"\."))).alias("site"), "path",
                     F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict"))
    starts = F.explode(F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.left("path", n))).alias("start")
    outer = known.select("site", F.col("path").alias("start"),
                         F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict",
                                  F.concat("site", "path").alias("key")).alias("open"))
    return (known.select("site", "path", starts).join(outer, ["site", "start"])
            .groupBy(F.concat("site", "path").alias("key")).agg(F.sort_array(F.collect_list("open")).alias("stack")))


def _sweep(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule over each row of ``addresses`` (host, path, key), as column ``open``; rows without one are left out.

    Rows are dealt out by ranges of the sort order. Each range starts with the stack that the
    ranges before it leave behind, so neither a busy host nor a wide rule needs one task.
    """
    events = (rules.select("key", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"), "stack")
              .unionByName(addresses.select("key", F.lit(1).alias("kind"), "host", "path"), allowMissingColumns=True))
    order = ["key", "kind", "host", "path"]
    dealt = stored(events.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "address_ranges")
    left_open = dealt.groupBy("range").agg(F.max_by("stack", F.when(F.col("kind") == 0, F.col("key"))).alias("stack"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    entered = left_open.select("range", F.last("stack", ignorenulls=True).over(before).alias("entered"))
    so_far = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = dealt.withColumn("stack", F.last("stack", ignorenulls=True).over(so_far)).where("kind = 1").join(entered, "range")
    open_here = F.filter(F.coalesce("stack", "entered"), lambda rule: F.startswith(F.col("key"), rule["key"]))
    return swept.select("host", "path", F.try_element_at(open_here, F.lit(-1)).alias("open")).where("open is not null")


def judge_addresses(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The rule and verdict for every row of ``pages``: ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has columns ``host``, ``path`` (with its leading slash) and ``verdict``. A rule
    fits its host and all subdomains, if the address's path starts with the rule's path. The
    longest rule that fits wins, then the one with the longer host; where one rule has two
    verdicts, the later in alphabetical order. Without a fitting rule ``rule`` is null and
    the verdict is ``otherwise``; that includes null addresses. Rules with a null are ignored.
    """
    host, path = host_and_path("url")
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    labels = F.reverse(F.split("host", r"\."))
    sites = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.slice(labels, 1, n))).alias("site")
    addresses = judged.select("host", "path").where("host != ''").distinct()
    under = addresses.select("host", "path", sites).select("host", "path", F.concat(_site_key(F.col("site")), "path").alias("key"))
    longest = _sweep(under, _rule_stacks(rules)).groupBy("host", "path").agg(F.max("open").alias("open"))
    return (judged.join(longest, ["host", "path"], "left")
            .select("page_id", "url", "host", "path", F.col("open.rule").alias("rule"),
                    F.coalesce("open.verdict", F.lit(otherwise)).alias("verdict")))
