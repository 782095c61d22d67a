"""How rides divide: over bases within a band, over drop-off districts, and over fates in the mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridemart.functions import pickup_district
from ridemart.operators.join import pair_by_day
from ridemart.plans import _sql as q
from ridemart.plans.common import daily_ride_totals, rides_table, weather_day, weather_table
from ridemart.plans.mart import RIDES_BY_BASE_AND_BAND_SQL, rides_by_base_and_band

FATES = ("undated", "no_weather", "one_report", "repeated_reports")


def _with_share(counts: DataFrame, group: str) -> DataFrame:
    """counts with ``share``: rides divided by all rides of the same group, NULL being one."""
    return counts.withColumn("share", F.col("rides") / F.sum("rides").over(Window.partitionBy(group)))


def rides_by_weather_day_and_base_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each base's share of a humidity band's rides, to see whether one base drives a band."""
    counts = rides_by_base_and_band(spark, tables_dir).select("humidity_range", "base_code", F.col("count").alias("rides"))
    return _with_share(counts, "humidity_range")


def rides_between_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides from each pickup district to each drop-off district, with their share of the pickup district's rides."""
    ends = {"pickup_district": "pickup_address", "dropoff_district": "dropoff_address"}
    districts = [pickup_district(F.col(address)).alias(name) for name, address in ends.items()]
    counts = rides_table(spark, tables_dir).groupBy(*districts).agg(F.count(F.lit(1)).alias("rides"))
    return _with_share(counts, "pickup_district")


def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why the humidity mart's total is not the number of rides.

    One row per fate of a ride: without a day, or with none, one or several weather reports
    of its day.  ``counted`` is how often the mart counts these rides in all bands together.
    """
    days = daily_ride_totals(rides_table(spark, tables_dir))
    reports = weather_table(spark, tables_dir).groupBy(weather_day().alias("weather_day")).agg(F.count(F.lit(1)).alias("reports"))
    known = F.coalesce("reports", F.lit(0))
    fate = (
        F.when(F.col("ride_day").isNull(), FATES[0])
        .when(known == 0, FATES[1])
        .when(known == 1, FATES[2])
        .otherwise(FATES[3])
    )
    fated = pair_by_day(days, reports, "ride_day", "weather_day", "left").select(fate.alias("fate"), "rides", (F.col("rides") * known).alias("counted"))
    # One global aggregate gives every fate a row, also where no ride has it.
    def total(name: str, column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("fate") == name, F.col(column))), F.lit(0)).cast("long")

    rows = F.array(*(F.struct(F.lit(f).alias("fate"), total(f, "rides").alias("rides"), total(f, "counted").alias("counted")) for f in FATES))
    return fated.agg(rows.alias("rows")).select(F.inline("rows"))


RIDES_BY_WEATHER_DAY_AND_BASE_SHARE_SQL = f"""
SELECT humidity_range, base_code, count AS rides, count / sum(count) OVER (PARTITION BY humidity_range) AS share
FROM ({RIDES_BY_BASE_AND_BAND_SQL})
"""

RIDES_BETWEEN_DISTRICTS_SQL = f"""
SELECT *, rides / sum(rides) OVER (PARTITION BY pickup_district) AS share
FROM (
  SELECT {q.district('pickup_address')} AS pickup_district, {q.district('dropoff_address')} AS dropoff_district, count(*) AS rides
  FROM trip_pickups GROUP BY 1, 2
)
"""

MART_RECONCILIATION_SQL = f"""
WITH reports AS (SELECT {q.compact_date('date')} AS d, count(*) AS n FROM weather_obs GROUP BY 1),
rides AS (
  SELECT r.d, coalesce(n, 0) AS n
  FROM (SELECT {q.us_date('pickup_date')} AS d FROM trip_pickups) r
  LEFT JOIN reports ON r.d IS NOT DISTINCT FROM reports.d
),
fated AS (
  SELECT n, CASE WHEN d IS NULL THEN 'undated' WHEN n = 0 THEN 'no_weather' WHEN n = 1 THEN 'one_report' ELSE 'repeated_reports' END AS fate
  FROM rides
)
SELECT f.fate, count(n) AS rides, coalesce(sum(n), 0)::BIGINT AS counted
FROM (VALUES ('undated'), ('no_weather'), ('one_report'), ('repeated_reports')) f(fate) LEFT JOIN fated USING (fate)
GROUP BY 1
"""
