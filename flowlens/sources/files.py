"""Text, delimited, JSON and JDBC sources and sinks, and versioned table snapshots."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text files: ``value``."""
    return spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """Typed rows of separated text; quotes are data, malformed fields become NULL."""
    return spark.read.schema(schema).option("sep", sep).option("quote", "\u0000").option("mode", "PERMISSIVE").csv(path)


def read_key_value(spark: SparkSession, path: str, sep: str = "\t", value_type: str = "int") -> DataFrame:
    """Lines split at the first ``sep`` into ``key`` and a typed ``value``; lines with an empty
    key or an unparsable value are dropped."""
    lines = spark.read.text(path)
    key = F.substring_index("value", sep, 1)
    raw = F.when(F.instr("value", sep) > 0, F.substr("value", F.instr("value", sep) + len(sep)))
    typed = lines.select(key.alias("key"), F.trim(raw).try_cast(value_type).alias("value"))
    return typed.where((F.length("key") > 0) & F.col("value").isNotNull())


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write rows as ``sep``-joined text lines without header or quoting, replacing ``path``."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_orc(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).orc(path)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Small partitions become one file each and large ones are split over several tasks.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None, fetch_size: int = 1000) -> DataFrame:
    """Read a relational table, split into ``partitions`` range queries on ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 500,
               mode: str = "append") -> None:
    """Write rows to a relational table in batches of ``batch_size`` statements per round trip.

    For an upsert, write to a staging table with ``mode="overwrite"`` and merge it into the
    target with one statement in the database, so each task's batches stay idempotent.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (Parquet) and read it back.

    Cuts the lineage of an input that several outputs share: later stages read the
    written files instead of recomputing, and a lost executor costs a re-read, not a rerun.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---- Versioned snapshots ---------------------------------------------------------------
# A table that is replaced by merged versions of itself keeps each version in a folder of its
# own below ``base``. ``<base>/_versions`` has one small file for each finished one, and the last
# is current. A merge reads one version and writes the next, and only then adds that file, so
# readers never see a half-written table and a run that crashed leaves nothing in the way. The
# file is named by its number, and only one run can give it that name: of two runs that start
# from the same version, the later one fails and can be repeated.

VERSIONS_SCHEMA = "version bigint, folder string"


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where there is no such path."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def current_version(spark: SparkSession, base: str) -> tuple[int, str] | None:
    """Number and folder of the last finished version, or None before the first."""
    try:
        versions = spark.read.schema(VERSIONS_SCHEMA).csv(f"{base}/_versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        versions = None
    last = versions.orderBy(F.desc("version"), F.desc("folder")).first() if versions else None
    return (last["version"], last["folder"]) if last else None


def _read_version(spark: SparkSession, base: str, current: tuple[int, str] | None, schema: StructType | str) -> DataFrame:
    if current is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{base}/{current[1]}")


def read_current(spark: SparkSession, base: str, schema: StructType | str) -> DataFrame:
    """The current version of the table at ``base``, or an empty frame of ``schema``."""
    return _read_version(spark, base, current_version(spark, base), schema)


class VersionTaken(RuntimeError):
    """Another run has published the version that this run was about to publish."""


def _claim(spark: SparkSession, base: str, version: int, folder: str) -> None:
    """List ``folder`` as ``version``, unless that version exists.

    A finished file is renamed without leave to replace another, which HDFS does in one step.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    listed = hadoop.Path(f"{base}/_versions/{version:010d}")
    files = listed.getFileSystem(conf)
    listed = files.makeQualified(listed)
    draft = hadoop.Path(listed.getParent(), f".{folder}")
    out = files.create(draft)
    out.write(bytearray(f"{version},{folder}\n".encode()))
    out.close()
    never_replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        hadoop.FileContext.getFileContext(listed.toUri(), conf).rename(draft, listed, never_replace)
    except Py4JJavaError as error:
        files.delete(draft, False)
        if "FileAlreadyExistsException" in str(error.java_exception):
            raise VersionTaken(f"version {version} of {base} was published by another run; repeat this one") from error
        raise


def publish(df: DataFrame, base: str, after: int | None = None) -> int:
    """Write ``df`` as the next version of the table at ``base`` and make it current.

    ``after`` is the version that ``df`` was made from (0: none), by default the current one.
    Raises ``VersionTaken`` if it has a successor by now.
    """
    spark = df.sparkSession
    version = ((current_version(spark, base) or (0, ""))[0] if after is None else after) + 1
    folder = f"v{version}-{uuid.uuid4().hex}"
    df.write.parquet(f"{base}/{folder}")
    _claim(spark, base, version, folder)
    return version


def update(spark: SparkSession, base: str, schema: StructType | str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Publish ``change`` of the current version of the table at ``base`` as the next one and return it.

    No change of another run is lost: if one publishes meanwhile, this raises ``VersionTaken``.
    """
    current = current_version(spark, base)
    publish(change(_read_version(spark, base, current, schema)), base, current[0] if current else 0)
    return read_current(spark, base, schema)
