"""Joining rides to daily weather on the day.

The weather side has one row per reported day, so it stays small however
large the rides become, and Spark broadcasts it by its measured size.  If it
ever outgrows the session's limit the join becomes a shuffle join, where
adaptive execution splits skewed partitions.

The day match is null-safe: a ride whose day could not be parsed pairs with
every weather row whose day could not be parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def pair_by_day(left: DataFrame, right: DataFrame, left_day: str, right_day: str, how: str = "inner") -> DataFrame:
    """Join ``left`` to ``right`` where the days are equal, NULL equal to NULL.

    Both day columns stay in the result; callers project what they need.
    """
    return left.join(right, left[left_day].eqNullSafe(right[right_day]), how)
