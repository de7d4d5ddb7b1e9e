"""Catalog tables: loading, external tables, copies, positional inserts and listings.

These use Spark's catalog so any configured metastore (or the session's in-memory catalog)
holds the definitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.relational import partitions_for


def load_table(df: DataFrame, table: str, mode: str = "append", partition_by: tuple[str, ...] = ()) -> None:
    """Store rows as a managed table, appending to or overwriting it."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def external_table(spark: SparkSession, table: str, path: str, schema: str, fmt: str = "csv", options: dict | None = None) -> DataFrame:
    """A table over files left in place at ``path``."""
    opts = ", ".join(f"'{k}' '{v}'" for k, v in (options or {}).items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING {fmt} "
              + (f"OPTIONS ({opts}) " if opts else "") + f"LOCATION '{path}'")
    return spark.table(table)


def copy_table(spark: SparkSession, source: str, target: str, with_data: bool = True) -> DataFrame:
    """``CREATE TABLE ... AS SELECT`` with data, or ``CREATE TABLE ... LIKE`` without."""
    if with_data:
        spark.sql(f"CREATE TABLE {target} AS SELECT * FROM {source}")
    else:
        spark.sql(f"CREATE TABLE {target} LIKE {source}")
    return spark.table(target)


def insert_rows(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert by position, after putting ``df``'s columns in the table's order."""
    spark = df.sparkSession
    order = spark.table(table).columns
    df.select(*order).write.insertInto(table, overwrite=overwrite)


def catalog_report(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Tables of a database with their type and column count."""
    db = database or spark.catalog.currentDatabase()
    rows = [(t.name, t.tableType, t.isTemporary,
             len(spark.catalog.listColumns(t.name if t.isTemporary else f"{db}.{t.name}")))
            for t in spark.catalog.listTables(db)]
    return spark.createDataFrame(rows, "table string, table_type string, is_temporary boolean, columns int").orderBy(F.col("table"))


def create_database(spark: SparkSession, name: str) -> None:
    """Create database ``name`` if it is missing, in a new folder below the warehouse.

    A session without a metastore forgets its tables but leaves their files, which would stop
    a later session from creating tables in the same place.
    """
    if not spark.catalog.databaseExists(name):
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{root}/{name}-{uuid.uuid4().hex}.db'")


def column_profile(df: DataFrame) -> DataFrame:
    """Type, rows, NULLs and exact number of distinct values of every column.

    Each batch of rows is counted on its own first, so that frequent values reach the shuffle as few
    rows; parts of the shuffle stay as large when the table grows.
    """
    def text(name: str, data_type: str) -> Column:
        return F.unix_micros(name).cast("string") if data_type == "timestamp" else F.col(name).cast("string")

    types = df.dtypes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (name, data_type), column in zip(types, batch.columns, strict=True):
                values, n = pc.value_counts(column).flatten()
                yield pa.RecordBatch.from_pydict({"column_name": pa.repeat(name, len(n)), "data_type": pa.repeat(data_type, len(n)), "value": values, "n": n})

    cells = df.select(*[text(n, t).alias(n) for n, t in types]).mapInArrow(count, "column_name string, data_type string, value string, n long")
    counts = cells.repartition(partitions_for(df), "column_name", "value").groupBy("column_name", "data_type", "value").agg(F.sum("n").alias("n"))
    # A row of its own for each column keeps those of an empty table.
    columns = df.sparkSession.createDataFrame([(n, t, None, 0) for n, t in df.dtypes], counts.schema)
    return counts.unionAll(columns).groupBy("column_name", "data_type").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"))


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """A temporary SQL function usable in SQL and ``F.expr`` (evaluated by Spark, no Python)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def sql_query(spark: SparkSession, text: str, views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL over catalog tables and the given DataFrames registered as temporary views."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
