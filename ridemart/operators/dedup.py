"""Finding records delivered more than once.

Two rows are copies when their feed columns are equal, NULL equal to NULL,
text compared exactly.  Grouping treats NULLs as equal, and the partial
aggregate collapses copies inside each task before the shuffle, so a record
repeated many times costs one row per task on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrivals(df: DataFrame, key_cols, arrival_col: str) -> DataFrame:
    """One row per distinct record of ``key_cols``, with its earliest ``arrival_col``."""
    keys = list(key_cols)
    return df.groupBy(*keys).agg(F.min(arrival_col).alias(arrival_col))


def duplicate_groups(df: DataFrame, key_cols, arrival_col: str) -> DataFrame:
    """Records present more than once: the key, ``copies``, first and last arrival."""
    keys = list(key_cols)
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(arrival_col).alias("first_received"),
        F.max(arrival_col).alias("last_received"),
    )
    return grouped.where(F.col("copies") > 1)
