"""Each parsing rule applied to the distinct values found in the feeds.

Values are de-duplicated first, so every rule runs once per distinct value;
the result shows each input beside its reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions import (
    lenient_int_cast,
    normalize_code,
    parse_compact_date,
    parse_us_date,
    pickup_district,
    pickup_hour,
    ten_band,
    weekday_name,
)
from ridemart.plans import _sql as q
from ridemart.plans.common import ride_day, rides_table, weather_table


def ride_day_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct pickup-date text beside the ride day it parses to."""
    values = rides_table(spark, tables_dir).select("pickup_date").distinct()
    return values.select("pickup_date", parse_us_date(F.col("pickup_date")).alias("ride_day"))


def weather_day_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct weather date text beside the day it parses to."""
    values = weather_table(spark, tables_dir).select("date").distinct()
    return values.select("date", parse_compact_date(F.col("date")).alias("weather_day"))


def weekday_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct ride day beside its full English weekday name."""
    days = rides_table(spark, tables_dir).select(ride_day().alias("ride_day")).distinct()
    return days.select("ride_day", weekday_name(F.col("ride_day")).alias("dayofweek"))


def measure_int_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct humidity or precipitation text beside its lenient integer reading."""
    weather = weather_table(spark, tables_dir)
    values = (
        weather.select(F.col("hum_avg").alias("value"))
        .unionAll(weather.select(F.col("precip_sum").alias("value")))
        .distinct()
    )
    return values.select("value", lenient_int_cast(F.col("value")).alias("as_int"))


def humidity_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct humidity reading (average, high, low) beside its ten-point band."""
    weather = weather_table(spark, tables_dir)
    readings = (
        weather.select(lenient_int_cast(F.col("hum_avg")).alias("h"))
        .unionAll(weather.select(lenient_int_cast(F.col("hum_high")).alias("h")))
        .unionAll(weather.select(lenient_int_cast(F.col("hum_low")).alias("h")))
        .distinct()
    )
    return readings.select("h", ten_band(F.col("h")).alias("band"))


def pickup_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct pickup time text beside its hour of day."""
    values = rides_table(spark, tables_dir).select("pickup_time").distinct()
    return values.select("pickup_time", pickup_hour(F.col("pickup_time")).alias("hour"))


def pickup_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct pickup address beside its district code."""
    values = rides_table(spark, tables_dir).select("pickup_address").distinct()
    return values.select("pickup_address", pickup_district(F.col("pickup_address")).alias("district"))


def base_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct base text beside its normalized registry code."""
    values = rides_table(spark, tables_dir).select("base").distinct()
    return values.select("base", normalize_code(F.col("base")).alias("base_code"))


RIDE_DAY_READINGS_SQL = (
    f"SELECT pickup_date, {q.us_date('pickup_date')} AS ride_day FROM (SELECT DISTINCT pickup_date FROM trip_pickups)"
)
WEATHER_DAY_READINGS_SQL = (
    f"SELECT date, {q.compact_date('date')} AS weather_day FROM (SELECT DISTINCT date FROM weather_obs)"
)
WEEKDAY_NAMES_SQL = (
    f"SELECT ride_day, {q.weekday('ride_day')} AS dayofweek FROM "
    f"(SELECT DISTINCT {q.us_date('pickup_date')} AS ride_day FROM trip_pickups)"
)
MEASURE_INT_READINGS_SQL = (
    f"SELECT value, {q.lenient_int('value')} AS as_int FROM "
    "(SELECT hum_avg AS value FROM weather_obs UNION SELECT precip_sum FROM weather_obs)"
)
HUMIDITY_BANDS_SQL = (
    f"SELECT h, {q.band('h')} AS band FROM (SELECT {q.lenient_int('hum_avg')} AS h FROM weather_obs "
    f"UNION SELECT {q.lenient_int('hum_high')} FROM weather_obs UNION SELECT {q.lenient_int('hum_low')} FROM weather_obs)"
)
PICKUP_HOURS_SQL = (
    f"SELECT pickup_time, {q.hour('pickup_time')} AS hour FROM (SELECT DISTINCT pickup_time FROM trip_pickups)"
)
PICKUP_DISTRICTS_SQL = (
    f"SELECT pickup_address, {q.district('pickup_address')} AS district FROM "
    "(SELECT DISTINCT pickup_address FROM trip_pickups)"
)
BASE_CODES_SQL = f"SELECT base, {q.code('base')} AS base_code FROM (SELECT DISTINCT base FROM trip_pickups)"
