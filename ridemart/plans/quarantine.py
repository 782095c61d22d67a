"""Setting broken lines of the rides files aside before they reach a table.

A line with a missing or an extra comma, or with a quote that never closes,
would put values into wrong columns.  Such lines are kept as they came, with a
reason, and every other line is landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.operators.headers import clean_header_names
from ridemart.plans.common import feed_lines_table
from ridemart.plans.jobs import RIDES_FEED_HEADER
from ridemart.plans.quality import FIELDS_SQL, RIDES_PREFIX, count_fields
from ridemart.sources.feeds import named_fields
from ridemart.sources.lake import new_run_root


def fault_of(line: Column, fields: Column, expected: Column) -> Column:
    """Why a data line cannot be trusted, or NULL: ``open_quote``, ``short`` or ``long``."""
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return F.when(quotes % 2 == 1, "open_quote").when(fields < expected, "short").when(fields > expected, "long")


def split_feed_lines(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Land well-formed data lines under ``root``/rides and broken ones under ``root``/broken.

    ``lines`` has ``file_name``, ``line_no`` (1 is a file's header) and ``line``.
    A line should have as many fields as its file's header, or as the standard
    header if the file came without its first line.  Every data line, blank ones
    included, is in exactly one of the two tables, which are returned as read back.
    """
    spark = lines.sparkSession
    is_header = F.coalesce(F.col("line_no") == 1, F.lit(False))
    # One row per file, stored so that Spark knows its size and does not shuffle the lines to meet it.
    widths = lines.where(is_header).groupBy("file_name").agg(F.max(count_fields(F.col("line"))).alias("_width"))
    widths.write.parquet(f"{root}/header_widths")
    widths = spark.read.parquet(f"{root}/header_widths")
    expected = F.coalesce("_width", F.lit(len(RIDES_FEED_HEADER)))
    fault = fault_of(F.col("line"), count_fields(F.col("line")), expected)
    judged = lines.where(~is_header).join(widths, "file_name", "left").withColumn("reason", fault)
    landed = named_fields(judged.where("reason IS NULL"), clean_header_names(RIDES_FEED_HEADER))
    landed.write.parquet(f"{root}/rides")
    judged.where("reason IS NOT NULL").select("file_name", "line_no", "line", "reason").write.parquet(f"{root}/broken")
    return spark.read.parquet(f"{root}/rides"), spark.read.parquet(f"{root}/broken")


def rides_feed_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The broken lines of the delivered rides files; all others are landed beside them."""
    lines = feed_lines_table(spark, tables_dir).where(F.col("file_name").startswith(RIDES_PREFIX))
    return split_feed_lines(lines, root or new_run_root(spark, "feed-quarantine"))[1]


RIDES_FEED_QUARANTINE_SQL = (
    f"WITH l AS (SELECT *, {FIELDS_SQL} AS f, length(line) - length(replace(line, '\"', '')) AS quotes "
    f"FROM feed_lines WHERE starts_with(file_name, '{RIDES_PREFIX}')), "
    "h AS (SELECT file_name, max(f) AS w FROM l WHERE line_no = 1 GROUP BY 1), "
    "r AS (SELECT l.*, CASE WHEN quotes % 2 = 1 THEN 'open_quote' WHEN f < coalesce(w, 6) THEN 'short' "
    "WHEN f > coalesce(w, 6) THEN 'long' END AS reason FROM l LEFT JOIN h USING (file_name) WHERE line_no <> 1) "
    "SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL"
)
