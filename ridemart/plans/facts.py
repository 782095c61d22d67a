"""The analysts' ride table: each distinct record once, parsed, with its base and weather.

A ride never meets several rows of a registry or a weather day: these are
reduced to one row per key first, keeping a value only where all rows of the
key agree on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions import lenient_int_cast, normalize_code, pickup_district, pickup_hour, trim_space
from ridemart.functions.text import ascii_upper
from ridemart.operators.dedup import first_arrivals
from ridemart.plans import _sql as q
from ridemart.plans.common import bases_table, ride_day, rides_table, weather_band, weather_day, weather_table
from ridemart.sources.lake import new_run_root
from ridemart.sources.tables import RIDE_FEED_COLUMNS


def agreed(column: str) -> Column:
    """Aggregate: the value that all rows of a group share, or NULL; NULL beside a value is no agreement."""
    same = (F.count(column) == F.count(F.lit(1))) & (F.min(column) == F.max(column))
    return F.when(same, F.min(column)).alias(column)


def base_facts(bases: DataFrame) -> DataFrame:
    """One row per normalized registry code with the name and status that all its rows share."""
    name, status = trim_space(F.col("base_name")), ascii_upper(trim_space(F.col("license_status")))
    prepared = bases.select(normalize_code(F.col("base_code")).alias("_code"), name.alias("base_name"), status.alias("license_status"))
    return prepared.where("_code IS NOT NULL").groupBy("_code").agg(agreed("base_name"), agreed("license_status"))


def weather_facts(weather: DataFrame) -> DataFrame:
    """One row per weather day with the humidity band and temperature that all its reports share."""
    prepared = weather.select(weather_day().alias("_day"), weather_band().alias("humidity_range"), lenient_int_cast(F.col("temp_avg")).alias("temp_avg"))
    return prepared.where("_day IS NOT NULL").groupBy("_day").agg(agreed("humidity_range"), agreed("temp_avg"))


def ride_facts(rides: DataFrame, bases: DataFrame, weather: DataFrame) -> DataFrame:
    """Distinct ride records that have a ride day, with parsed fields, base and weather."""
    parsed = rides.select(
        ride_day().alias("ride_day"),
        "pickup_time",
        pickup_hour(F.col("pickup_time")).alias("pickup_hour"),
        "pickup_address",
        pickup_district(F.col("pickup_address")).alias("pickup_district"),
        "dropoff_address",
        pickup_district(F.col("dropoff_address")).alias("dropoff_district"),
        normalize_code(F.col("base")).alias("base_code"),
        "dispatch_no",
        "received_at",
    )
    base, day = base_facts(bases), weather_facts(weather)
    joined = parsed.join(base, parsed["base_code"] == base["_code"], "left").join(day, parsed["ride_day"] == day["_day"], "left")
    return joined.select(*parsed.columns[:8], "base_name", "license_status", "dispatch_no", "received_at", "humidity_range", "temp_avg")


def ride_fact_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the ride facts under ``root``/facts and the distinct undated records under ``root``/undated.

    The day of a ride is part of its record, so each of the two tables removes
    repeats among its own rows only, and every ride is shuffled once.
    """
    root = root or new_run_root(spark, "ride-facts")
    rides = rides_table(spark, tables_dir)
    dated, undated = (first_arrivals(rides.where(x), RIDE_FEED_COLUMNS, "received_at") for x in (ride_day().isNotNull(), ride_day().isNull()))
    ride_facts(dated, bases_table(spark, tables_dir), weather_table(spark, tables_dir)).write.parquet(f"{root}/facts")
    undated.write.parquet(f"{root}/undated")
    return spark.read.parquet(f"{root}/facts")


def _agreed_sql(x: str) -> str:
    return f"CASE WHEN count({x}) = count(*) AND count(DISTINCT {x}) = 1 THEN any_value({x}) END AS {x}"


RIDE_FACT_TABLE_SQL = (
    "WITH r AS (SELECT pickup_date, pickup_time, pickup_address, dropoff_address, base, dispatch_no, "
    "min(received_at) AS received_at FROM trip_pickups GROUP BY ALL), "
    f"b0 AS (SELECT {q.code('base_code')} AS code, {q.trim_ws('base_name')} AS base_name, "
    f"translate({q.trim_ws('license_status')}, '{q.LOWER}', '{q.UPPER}') AS license_status FROM dispatch_bases), "
    f"b AS (SELECT code, {_agreed_sql('base_name')}, {_agreed_sql('license_status')} FROM b0 GROUP BY 1), "
    f"w0 AS (SELECT {q.compact_date('date')} AS day, {q.humidity('hum_avg')} AS humidity_range, "
    f"{q.lenient_int('temp_avg')} AS temp_avg FROM weather_obs), "
    f"w AS (SELECT day, {_agreed_sql('humidity_range')}, {_agreed_sql('temp_avg')} FROM w0 GROUP BY 1) "
    f"SELECT {q.us_date('pickup_date')} AS ride_day, pickup_time, {q.hour('pickup_time')} AS pickup_hour, "
    f"pickup_address, {q.district('pickup_address')} AS pickup_district, dropoff_address, "
    f"{q.district('dropoff_address')} AS dropoff_district, {q.code('base')} AS base_code, base_name, license_status, "
    "dispatch_no, received_at, humidity_range, temp_avg "
    f"FROM r LEFT JOIN b ON b.code = {q.code('base')} LEFT JOIN w ON w.day = {q.us_date('pickup_date')} "
    f"WHERE {q.us_date('pickup_date')} IS NOT NULL"
)
