"""Data-quality reports on the rides feed and the landing files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions import (
    is_blank,
    is_nine_digits,
    normalize_code,
    parse_us_date,
    pickup_district,
    pickup_hour,
    trim_space,
)
from ridemart.operators.dedup import duplicate_groups, first_arrivals
from ridemart.operators.ranking import top_k_with_ties
from ridemart.plans import _sql as q
from ridemart.plans.common import feed_lines_table, ride_day, rides_table
from ridemart.sources.lake import new_run_root
from ridemart.sources.tables import RIDE_FEED_COLUMNS

# Expected header line of each kind of landing file.
RIDES_HEADER = "DATE,TIME,PICK UP ADDRESS,DROP OFF ADDRESS,BASE,DISPATCH NO"
WEATHER_HEADER = (
    "date,temp_high,temp_avg,temp_low,dp_high,dp_avg,dp_low,hum_high,hum_avg,hum_low,"
    "vis_high,vis_avg,vis_low,wind_high,wind_avg,wind_high,precip_sum"
)
RIDES_PREFIX = "landing/rides/"
WEATHER_PREFIX = "landing/weather/"

ADDRESS_COLUMNS = ("pickup_address", "dropoff_address")

# A double-quoted section of a CSV line, up to its closing quote or the end.
QUOTED = r"\"[^\"]*(?:\"|\z)"


def _fails_rule(column_name, value):
    """True when the column's parse rule turns a present value into NULL."""
    return (
        F.when(column_name == "pickup_date", parse_us_date(value).isNull())
        .when(column_name == "pickup_time", pickup_hour(value).isNull())
        .when(column_name.isin(*ADDRESS_COLUMNS), pickup_district(value).isNull())
        .when(column_name == "base", normalize_code(value).isNull())
        .when(column_name == "dispatch_no", ~is_nine_digits(value))
        .otherwise(F.lit(False))
    )


def feed_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed column: rows, NULLs, blanks, distinct values and values failing their rule.

    The columns are unpivoted into (column, value) rows and counted per
    distinct value first, so every rule runs once per distinct value, and
    repeated values collapse inside each task before the shuffle.  A task
    holds the distinct values it has read until it ends.  Addresses are long
    and seldom repeat, so each address column is read by tasks of its own,
    and every column is still read once.
    """
    rides = rides_table(spark, tables_dir).select(*RIDE_FEED_COLUMNS)
    short = [c for c in RIDE_FEED_COLUMNS if c not in ADDRESS_COLUMNS]
    parts = [rides.unpivot([], columns, "column_name", "value") for columns in (short, *([c] for c in ADDRESS_COLUMNS))]
    long = reduce(DataFrame.union, parts)
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    value = F.col("value")
    blank = is_blank(value)
    present = value.isNotNull() & ~blank
    n = F.col("_n")
    profile = per_value.groupBy("column_name").agg(
        F.sum(n).cast("long").alias("rows"),
        F.sum(F.when(value.isNull(), n).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(blank, n).otherwise(0)).cast("long").alias("blanks"),
        F.count(value).alias("distinct_values"),
        F.sum(F.when(present & _fails_rule(F.col("column_name"), value), n).otherwise(0))
        .cast("long")
        .alias("unparsed"),
    )
    return profile


def count_fields(line) -> F.Column:
    """Fields in a CSV line: one more than the commas outside double quotes."""
    outside = F.regexp_replace(line, QUOTED, "")
    return (F.length(outside) - F.length(F.replace(outside, F.lit(","), F.lit(""))) + 1).cast("int")


def audit_landing_lines(lines: DataFrame) -> DataFrame:
    """Per landing file: header width, data lines, short and long lines, expected header.

    ``lines`` holds ``file_name``, ``line_no`` (1 is the header) and ``line``.
    Data lines are counted per file and field count before they meet the
    one header row per file.
    """
    fields = count_fields(F.col("line"))
    expected = (
        F.when(F.col("file_name").startswith(RIDES_PREFIX), F.col("line") == F.lit(RIDES_HEADER))
        .when(F.col("file_name").startswith(WEATHER_PREFIX), F.col("line") == F.lit(WEATHER_HEADER))
        .otherwise(F.lit(False))
    )
    headers = lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_file"),
        fields.alias("header_fields"),
        F.coalesce(expected, F.lit(False)).alias("expected_header"),
    )
    widths = (
        lines.where(F.col("line_no") != 1)
        .groupBy("file_name", fields.alias("_fields"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = headers.join(widths, headers["_file"] == widths["file_name"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    return joined.groupBy("_file", "header_fields", "expected_header").agg(
        F.sum(n).cast("long").alias("data_lines"),
        F.sum(F.when(F.col("_fields") < F.col("header_fields"), n).otherwise(0)).cast("long").alias("short_lines"),
        F.sum(F.when(F.col("_fields") > F.col("header_fields"), n).otherwise(0)).cast("long").alias("long_lines"),
    ).select(
        F.col("_file").alias("file_name"),
        "header_fields",
        "data_lines",
        "short_lines",
        "long_lines",
        "expected_header",
    )


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of every landing file from its lines, before anything is ingested."""
    return audit_landing_lines(feed_lines_table(spark, tables_dir))


def ride_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once, with copies and first and last arrival."""
    return duplicate_groups(rides_table(spark, tables_dir), RIDE_FEED_COLUMNS, "received_at")


def dedup_rides(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store the rides with one row per distinct record at its first arrival; read it back."""
    target = target or new_run_root(spark, "dedup") + "/rides"
    deduped = first_arrivals(rides_table(spark, tables_dir), RIDE_FEED_COLUMNS, "received_at")
    deduped.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def ride_date_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Split rides into a clean table and a quarantine of rows without a usable day.

    The quarantine carries a reason: ``missing`` for an empty or blank day,
    ``unparseable`` otherwise.  Both tables are written under ``root``; the
    quarantine is returned as read back.
    """
    root = root or new_run_root(spark, "quarantine")
    rides = rides_table(spark, tables_dir)
    columns = rides.columns
    day = ride_day()
    rides.where(day.isNotNull()).select(*columns).write.mode("errorifexists").parquet(f"{root}/clean")
    missing = F.col("pickup_date").isNull() | is_blank(F.col("pickup_date"))
    reason = F.when(missing, F.lit("missing")).otherwise(F.lit("unparseable"))
    quarantined = rides.where(day.isNull()).select(*columns, reason.alias("reason"))
    quarantined.write.mode("errorifexists").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def top_pickup_addresses(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup addresses (trimmed), all addresses tied at the cut kept."""
    counts = (
        rides_table(spark, tables_dir)
        .where(F.col("pickup_address").isNotNull())
        .groupBy(trim_space(F.col("pickup_address")).alias("address"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    return top_k_with_ties(counts, "rides", k).select("address", "rides", "rank")


_COLS = ", ".join(RIDE_FEED_COLUMNS)

_RULE_FAILS_SQL = {
    "pickup_date": f"{q.us_date('v')} IS NULL",
    "pickup_time": f"{q.hour('v')} IS NULL",
    "pickup_address": f"{q.district('v')} IS NULL",
    "dropoff_address": f"{q.district('v')} IS NULL",
    "base": f"{q.code('v')} IS NULL",
    "dispatch_no": "NOT regexp_matches(v, '^[0-9]{9}$')",
}
FEED_COLUMN_PROFILE_SQL = (
    "WITH l AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, v, {rule} AS bad FROM (SELECT {c} AS v FROM trip_pickups)"
        for c, rule in _RULE_FAILS_SQL.items()
    )
    + ") SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {q.blank('v')}) AS blanks, count(DISTINCT v) AS distinct_values, "
    f"count(*) FILTER (WHERE v IS NOT NULL AND NOT {q.blank('v')} AND bad) AS unparsed "
    "FROM l GROUP BY 1"
)
FIELDS_SQL = (
    "(length(regexp_replace(line, '\"[^\"]*(?:\"|$)', '', 'g')) - "
    "length(replace(regexp_replace(line, '\"[^\"]*(?:\"|$)', '', 'g'), ',', '')) + 1)"
)
LANDING_FILE_AUDIT_SQL = (
    f"WITH l AS (SELECT file_name, line_no, line, CAST({FIELDS_SQL} AS INTEGER) AS f FROM feed_lines), "
    "h AS (SELECT file_name, f AS header_fields, "
    f"CASE WHEN starts_with(file_name, '{RIDES_PREFIX}') THEN line = '{RIDES_HEADER}' "
    f"WHEN starts_with(file_name, '{WEATHER_PREFIX}') THEN line = '{WEATHER_HEADER}' "
    "ELSE false END AS expected_header FROM l WHERE line_no = 1) "
    "SELECT h.file_name, h.header_fields, count(l.line_no) AS data_lines, "
    "count(l.line_no) FILTER (WHERE l.f < h.header_fields) AS short_lines, "
    "count(l.line_no) FILTER (WHERE l.f > h.header_fields) AS long_lines, h.expected_header "
    "FROM h LEFT JOIN l ON l.file_name = h.file_name AND l.line_no <> 1 "
    "GROUP BY h.file_name, h.header_fields, h.expected_header"
)
RIDE_DUPLICATE_REPORT_SQL = (
    f"SELECT {_COLS}, count(*) AS copies, min(received_at) AS first_received, "
    f"max(received_at) AS last_received FROM trip_pickups GROUP BY ALL HAVING count(*) > 1"
)
DEDUP_RIDES_SQL = f"SELECT {_COLS}, min(received_at) AS received_at FROM trip_pickups GROUP BY ALL"
RIDE_DATE_QUARANTINE_SQL = (
    "SELECT *, CASE WHEN pickup_date IS NULL OR "
    f"{q.blank('pickup_date')} THEN 'missing' ELSE 'unparseable' END AS reason "
    f"FROM trip_pickups WHERE {q.us_date('pickup_date')} IS NULL"
)
TOP_PICKUP_ADDRESSES_SQL = (
    f"WITH c AS (SELECT {q.trim_ws('pickup_address')} AS address, count(*) AS rides FROM trip_pickups "
    "WHERE pickup_address IS NOT NULL GROUP BY 1), "
    "k AS (SELECT *, CAST(rank() OVER (ORDER BY rides DESC) AS INTEGER) AS rank FROM c) "
    "SELECT * FROM k WHERE rank <= 10"
)
