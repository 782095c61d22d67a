"""Mixing of sources to target weights, with built-in Spark functions alone.

Documents of a source are put in random order by a hash of their id.  Sizes are summed
for ranges of that order, then for the documents of the one range in which the source's
budget ends.  That gives a single cut per source, and every document compares its own
hash with it: the documents themselves are neither sorted nor shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridemart.llm.stored import stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2
#: Documents in a range of a source's random order, on average.
RANGE_ROWS = 5000


def word_count(text: str) -> Column:
    """Runs of anything but the ASCII blanks; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """source, source_size, n_docs and target of each source.

    weights go to the sources in the order of their names (null last), over and over.
    share of all sizes is divided by weight; what a source would get beyond most_epochs
    times its size goes to the others by weight, until none is above.  That is the level
    at which target = min(most_epochs * size, weight * level) uses the whole share.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * F.lit(float(most_epochs))
    sources = sources.withColumn("weight", weight).withColumn("most", most).withColumn("full_at", F.col("most") / F.col("weight"))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    sources = sources.withColumn("level", (total - full_before) / weight_left)
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    target = F.least("most", F.coalesce(F.col("weight") * level, F.col("most")))
    return sources.withColumn("target", target).select("source", "source_size", "n_docs", "target")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_epochs: float = MOST_EPOCHS, seed: int = 0, range_rows: int = RANGE_ROWS) -> DataFrame:
    """docs with source_size, target and taken: the words that the mix takes of each document.

    docs: needs doc_id, source and size (long, its number of words), and is read several
    times, so it should be a stored table.  Columns named source_size, target or taken are
    replaced.  A source's documents are taken whole once per epoch that its target holds,
    and once more up to the point of its random order where the target is met; the
    document there is taken in part, so that sources meet their targets to the word.
    Equal rows at that point share what is left.  The order depends on doc_id and seed
    only, so reruns agree.  Null is a source like others.  range_rows, the documents whose
    sizes are summed together, changes the work but not the result.
    """
    docs = docs.drop("source_size", "target", "taken")
    order = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    sized = docs.select("source", "size", "doc_id").withColumn("_order", order)
    sources = stored(source_targets(sized, weights, share, most_epochs), "sources")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    budget = F.floor(F.col("target")).cast("long") - F.col("_epochs") * F.col("source_size")
    budgets = (
        sources.withColumn("_epochs", epochs)
        .withColumn("_budget", budget)
        .withColumn("_ranges", F.ceil(F.col("n_docs") / range_rows))
        .withColumnRenamed("source", "_source")
        .drop("n_docs")
    )
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    ranged = sized.join(budgets, same_source).withColumn("_range", F.floor(F.col("_order") * F.col("_ranges")))
    sums = ranged.groupBy("_source", "_range", "_budget").agg(F.sum("size").alias("_sum"))
    upto = F.sum("_sum").over(Window.partitionBy("_source").orderBy("_range"))
    last = (
        sums.withColumn("_before", upto - F.col("_sum"))
        .filter((F.col("_before") <= F.col("_budget")) & (F.col("_budget") < F.col("_before") + F.col("_sum")))
        .select(F.col("_source").alias("_in"), F.col("_range").alias("_at"), "_before")
    )
    inside = ranged.join(last, F.col("_source").eqNullSafe(F.col("_in")) & (F.col("_range") == F.col("_at")))
    equal = inside.groupBy("_source", "_budget", "_before", "_order", "doc_id").agg(F.sum("size").alias("_equal"))
    running = F.sum("_equal").over(Window.partitionBy("_source").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    left = F.col("_budget") - F.col("_before") - (running - F.col("_equal"))
    cuts = (
        equal.withColumn("_left", left)
        .filter((F.col("_left") >= 0) & (F.col("_left") < F.col("_equal")))
        .select(F.col("_source").alias("_of"), F.struct("_order", "doc_id").alias("_cut"), "_left", "_equal")
    )
    plan = stored(budgets.join(cuts, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of", "_ranges", "_budget"), "cuts")
    here = F.struct(order.alias("_order"), F.col("doc_id"))
    once_more = (
        F.when(F.col("_cut").isNull() | (here > F.col("_cut")), 0)
        .when(here < F.col("_cut"), F.col("size"))
        .otherwise(F.floor(F.col("size") * F.col("_left") / F.col("_equal")))
    )
    taken = (F.col("_epochs") * F.col("size") + once_more).cast("long")
    return docs.join(plan, same_source).withColumn("taken", taken).select(*docs.columns, "source_size", "target", "taken")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into the training mix."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken")
