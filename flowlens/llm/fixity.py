"""Fixity audit of web archives: which records differ between two replicas.

Records are hashed where they lie. The hashes of a byte range, in order, make a leaf of a
Merkle tree, and sixteen neighbouring ranges at a time make the next level up to one root for
each archive. Replicas with equal roots are equal; elsewhere only branches that differ are
followed down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.stored import stored

LEAF_BITS = 16
FAN_BITS = 4


def warc_records(pages: DataFrame, per_archive: int = 1000) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC records: ``archive``, ``offset``, ``record``.

    Every ``per_archive`` consecutive ids share an archive; pages without an id share one of
    their own. Null addresses and pages give empty ones.
    """
    page = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    header = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                      F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                      F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(page).cast("string"), F.lit("\r\n\r\n"))
    archive = F.coalesce(F.floor(F.col("page_id") / per_archive), F.lit(-1)).alias("archive")
    records = pages.select(archive, "page_id", F.concat(F.encode(header, "UTF-8"), page, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.select("archive", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "record")


def _combined(order: str, digest: str) -> Column:
    """One hash over the hashes of a group in the order of their places."""
    parts = F.sort_array(F.collect_list(F.struct(order, digest)))
    return F.sha2(F.array_join(F.transform(parts, lambda x: F.concat_ws(":", x[order].cast("string"), x[digest])), ","), 256)


def hash_tree(records: DataFrame, levels: int) -> DataFrame:
    """The hashes of all records and ranges: ``archive``, ``level``, ``place``, ``digest``.

    Level 0 holds records by offset, level 1 ranges of 64 KiB, each further level ranges
    sixteen times as long, and level ``levels`` one root for each archive.
    """
    lowest = stored(records.select("archive", F.col("offset").cast("long").alias("place"), F.sha2("record", 256).alias("digest"))
                    .groupBy("archive", "place").agg(F.array_join(F.sort_array(F.collect_list("digest")), ",").alias("digest")), "record_hashes")
    tree = level = lowest.select("archive", F.lit(0).alias("level"), "place", "digest")
    for n in range(1, levels + 1):
        up = F.lit(0).cast("long") if n == levels else F.shiftright("place", LEAF_BITS if n == 1 else FAN_BITS)
        level = level.groupBy("archive", up.alias("up")).agg(_combined("place", "digest").alias("digest"))
        level = level.select("archive", F.lit(n).alias("level"), F.col("up").alias("place"), "digest")
        tree = tree.unionAll(level)
    return stored(tree, "hash_tree")


def differing_records(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Records that two replicas (archive, offset, record) don't share: ``archive``, ``offset``, ``finding``.

    ``finding`` is ``changed``, ``missing`` (only in ``ours``) or ``added`` (only in
    ``theirs``). Rows without archive or offset can't be placed and are left out; a null
    record counts as empty. Records that repeat at one offset are compared together.
    """
    placed = [x.where("archive is not null and offset is not null").withColumn("record", F.coalesce("record", F.lit(b"")))
              .select("archive", "offset", "record") for x in (ours, theirs)]
    longest = placed[0].select("offset").unionAll(placed[1].select("offset")).agg(F.max("offset")).first()[0] or 0
    levels = 2 + max(0, -(-(int(longest).bit_length() - LEAF_BITS) // FAN_BITS))
    left, right = (hash_tree(x, levels) for x in placed)
    wrong = None
    for n in range(levels, -1, -1):
        sides = [x.where(F.col("level") == n).select("archive", "place", F.col("digest").alias(name)) for x, name in ((left, "ours"), (right, "theirs"))]
        if wrong is not None:
            up = F.lit(0).cast("long") if n + 1 == levels else F.shiftright("place", LEAF_BITS if n == 0 else FAN_BITS)
            sides = [x.withColumn("up", up).join(wrong, ["archive", "up"], "left_semi").drop("up") for x in sides]
        differing = sides[0].join(sides[1], ["archive", "place"], "full").where("not (ours <=> theirs)")
        wrong = differing.select("archive", F.col("place").alias("up"))
    finding = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return differing.select("archive", F.col("place").alias("offset"), finding.alias("finding"))
