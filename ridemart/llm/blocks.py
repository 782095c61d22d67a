"""Comparing all rows of a group without ever holding a large group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, group: list[str], name: str, size: int) -> DataFrame:
    """rows with block and pair: groups are dealt into blocks of about `size` rows, by a hash of `name`.

    Rows come once for each pair of blocks that theirs belongs to, so that grouping by
    group and pair lets each block meet itself and each other block exactly once.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_n")).filter("_n > 1")
    blocks = F.ceil(F.col("_n") / size).cast("int")
    block = F.pmod(F.xxhash64(name), "blocks").cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(F.least("block", j).alias("i"), F.greatest("block", j).alias("j")))
    dealt = rows.join(sizes.withColumn("blocks", blocks).drop("_n"), group).withColumn("block", block)
    return dealt.withColumn("pair", F.explode(others)).drop("blocks")
