"""Top-k with ties, without collecting a group into one task.

``rank <= k`` keeps every row tied at the cut, so the kept set has no size
bound.  The k largest rows of each group are found with a row-number limit,
which keeps at most ``k`` rows per group in each task before any shuffle.
Every row with a value above the cut is among them, so they alone give the
rank of each value at or above the cut (1 plus the rows with a larger
value).  Joining the rows to those at most ``k`` ranked values per group
keeps exactly the rows with rank at most ``k``; the rows themselves are only
filtered by that join, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    value_col: str,
    k: int,
    group_cols: tuple[str, ...] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Rows of ``df`` whose rank by descending ``value_col`` within the group is at most ``k``.

    The rank is 1 plus the number of rows in the group with a strictly larger
    value, so ties share a rank and all rows tied at the cut are kept.  NULL
    values are never ranked.  Group columns may hold NULL, which is a group
    of its own.

    Without group columns the ranked values, at most ``k``, are broadcast;
    otherwise Spark picks the join from their measured size.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    source_cols = df.columns
    ranked = df.where(F.col(value_col).isNotNull())
    groups = list(group_cols)
    order = Window.partitionBy(*groups).orderBy(F.col(value_col).desc())
    # The k largest rows of each group.  row_number() <= k becomes a group
    # limit (or, for one group, a top-k) applied in every task before the shuffle.
    top_rows = (
        ranked.select(*groups, value_col)
        .withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") <= k)
    )
    # Rank of each of their distinct values: 1 plus the larger rows before it.
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    value_ranks = (
        top_rows.groupBy(*groups, value_col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            *groups,
            value_col,
            (F.coalesce(F.sum("_n").over(before), F.lit(0)) + F.lit(1)).cast("int").alias(rank_col),
        )
    )
    keys = groups + [value_col]
    value_ranks = value_ranks.select(*[F.col(c).alias(f"_v_{c}") for c in keys], rank_col)
    if not groups:
        value_ranks = F.broadcast(value_ranks)
    cond = [F.col(c).eqNullSafe(F.col(f"_v_{c}")) for c in keys]
    # Values below the cut are not among the ranked values, so the join
    # keeps exactly the rows ranked at most k.
    out = ranked.join(value_ranks, cond, "inner").where(F.col(rank_col) <= k)
    return out.select(*source_cols, rank_col)
