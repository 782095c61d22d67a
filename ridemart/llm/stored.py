"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridemart.sources.lake import new_run_root


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, computed once and read back from a new folder under spark.checkpoint.dir.

    Later stages then depend on files instead of on the work that made them, so a lost
    executor costs no recomputation.
    """
    path = f"{new_run_root(df.sparkSession, 'llm')}/{purpose}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
