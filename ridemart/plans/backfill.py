"""Catching up missed daily runs of the humidity mart.

The mart of a run date counts the rides that had arrived by then.  Instead of
one scan of all rides per date, a single scan counts them per day text and per
first run date that knows them; running sums over those dates give every mart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.plans import _sql as q
from ridemart.plans.common import count_pairs, rides_table, weather_band, weather_table
from ridemart.plans.mart import MART_DATASET, MART_SCHEMA
from ridemart.sources.export import read_single_csv, write_single_csv
from ridemart.sources.lake import new_run_root
from ridemart.sources.snapshots import snapshot_path, validate_run_date

RUN_DATE_IN_PATH = r"/([0-9]{8})/[^/]*\z"


def run_dates(first: str, last: str) -> list[str]:
    """Every calendar day from ``first`` to ``last``, both included, as ``yyyyMMdd``."""
    day, end = (dt.datetime.strptime(validate_run_date(x), "%Y%m%d") for x in (first, last))
    if day > end:
        raise ValueError(f"first run date {first} is after the last, {last}")
    return [(day + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((end - day).days + 1)]


def marts_by_run_date(rides: DataFrame, weather: DataFrame, first: str, last: str) -> DataFrame:
    """``run_date``, ``humidity_range`` and ``count`` of the mart as of each run date.

    A run knows the rides received before its date began.
    """
    days = [F.to_date(F.lit(x), "yyyyMMdd") for x in (first, last)]
    # A ride received during a day is known from the next run on.
    known_from = F.greatest(F.date_add(F.to_date("received_at"), 1), days[0])
    arrived = rides.where(F.to_date("received_at") < days[1])
    counts = count_pairs(
        arrived,
        weather,
        ride_dims={"known_from": F.col("known_from")},
        weather_dims={"humidity_range": weather_band()},
        raw_columns=["pickup_date", known_from.alias("known_from")],
    )
    # One row per band and arrival day is left; each counts in its own and all later runs.
    runs = counts.withColumn("run", F.explode(F.sequence("known_from", days[1])))
    totals = runs.groupBy("run", "humidity_range").agg(F.sum("count").alias("count"))
    return totals.select(F.date_format("run", "yyyyMMdd").alias("run_date"), "humidity_range", "count")


def mart_backfill(
    spark: SparkSession,
    tables_dir: str,
    first_run_date: str = "20190101",
    last_run_date: str = "20190131",
    lake_root: str | None = None,
) -> DataFrame:
    """The humidity mart of every run date in the range, each exported as one CSV.

    Each run date's mart replaces what its folder held (a header-only file if no
    ride was known), and other run dates are left alone, so a backfill or a part
    of it can be repeated.  Returns all marts of the range as read back.
    """
    dates = run_dates(first_run_date, last_run_date)
    root = lake_root or new_run_root(spark, "mart")
    folders = {date: snapshot_path(root, "datamart", MART_DATASET, date) for date in dates}
    marts = marts_by_run_date(rides_table(spark, tables_dir), weather_table(spark, tables_dir), first_run_date, last_run_date)
    # A few bands per run date: held by the driver, so that 31 exports do not scan the rides 31 times.
    held: dict[str, list[tuple]] = {date: [] for date in dates}
    for row in marts.collect():
        held[row["run_date"]].append((row["humidity_range"], row["count"]))
    for date, rows in held.items():
        write_single_csv(spark.createDataFrame(rows, MART_SCHEMA), folders[date])
    back = read_single_csv(spark, list(folders.values()), MART_SCHEMA)
    return back.select(F.regexp_extract("_metadata.file_path", RUN_DATE_IN_PATH, 1).alias("run_date"), "humidity_range", "count")


MART_BACKFILL_SQL = (
    "WITH d AS (SELECT CAST(d AS DATE) AS run FROM generate_series(DATE '2019-01-01', DATE '2019-01-31', INTERVAL 1 DAY) t(d)), "
    f"r AS (SELECT {q.us_date('pickup_date')} AS day, received_at FROM trip_pickups), "
    f"w AS (SELECT {q.compact_date('date')} AS day, {q.humidity('hum_avg')} AS humidity_range FROM weather_obs), "
    "p AS (SELECT humidity_range, received_at FROM r JOIN w ON r.day IS NOT DISTINCT FROM w.day) "
    "SELECT strftime(run, '%Y%m%d') AS run_date, humidity_range, count(*) AS \"count\" "
    "FROM d JOIN p ON received_at < CAST(run AS TIMESTAMP) GROUP BY 1, 2"
)
