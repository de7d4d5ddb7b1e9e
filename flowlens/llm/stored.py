"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowlens.session import scratch_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` below the shared checkpoint folder and return it as read from there.

    This cuts lineage with files that every executor can reach, so a lost executor costs
    only its running tasks. The folder is new for each call.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
