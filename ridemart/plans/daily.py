"""Reports at the grain of a day: ride counts, weather days and their statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions import is_wet, lenient_int_cast, pickup_hour, weekday_name
from ridemart.operators.enrich import enrich_weather
from ridemart.operators.join import pair_by_day
from ridemart.plans import _sql as q
from ridemart.plans.common import (
    count_raw,
    daily_ride_totals,
    ride_day,
    rides_table,
    weather_day,
    weather_table,
)


def daily_ride_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per pickup day; rides whose day is malformed form the NULL day."""
    return daily_ride_totals(rides_table(spark, tables_dir))


def rides_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per weekday name of the pickup day (NULL for malformed days)."""
    texts = count_raw(rides_table(spark, tables_dir), ["pickup_date"])
    return texts.groupBy(weekday_name(ride_day()).alias("dayofweek")).agg(
        F.sum("_raw_n").cast("long").alias("rides")
    )


def rides_by_weekday_and_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly demand profile: rides per weekday and pickup hour."""
    texts = count_raw(
        rides_table(spark, tables_dir),
        ["pickup_date", pickup_hour(F.col("pickup_time")).alias("hour")],
    )
    return texts.groupBy(weekday_name(ride_day()).alias("dayofweek"), "hour").agg(
        F.sum("_raw_n").cast("long").alias("rides")
    )


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after the pickup day each record arrived, as a distribution."""
    texts = count_raw(
        rides_table(spark, tables_dir),
        ["pickup_date", F.to_date("received_at").alias("_arrived")],
    ).withColumn("_day", ride_day())
    lateness = F.datediff(F.col("_arrived"), F.col("_day")).cast("int")
    # Undated rides form the NULL lateness group, dropped after aggregating:
    # a filter on the day itself would be pushed below the first aggregate
    # and parse every ride's text again.
    return (
        texts.groupBy(lateness.alias("lateness_days"))
        .agg(F.sum("_raw_n").cast("long").alias("rides"), F.count("_day").alias("_dated"))
        .where(F.col("_dated") > 0)
        .drop("_dated")
    )


def weather_days_with_rides(rides: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per weather row with a day: its band, measures and rides that day.

    Rides are counted per day first; the weather rows keep their multiplicity,
    so a day reported twice appears twice with the same ride count.
    """
    # Weather days are never NULL here, so the NULL ride day finds no
    # partner.  The null-safe match keeps Catalyst from inferring a NULL
    # filter on the ride day, which it would push below the per-text count.
    totals = daily_ride_totals(rides)
    wx = (
        enrich_weather(weather)
        .where(F.col("date").isNotNull())
        .select(
            F.col("date").alias("weather_day"),
            "dayofweek",
            "humidity_range",
            lenient_int_cast(F.col("temp_avg")).alias("temp_avg"),
            lenient_int_cast(F.col("hum_avg")).alias("hum_avg"),
            "precip_sum",
        )
    )
    joined = wx.join(totals, wx["weather_day"].eqNullSafe(totals["ride_day"]), "left")
    return joined.select(
        *wx.columns, F.coalesce(F.col("rides"), F.lit(0)).cast("long").alias("rides")
    )


def daily_rides_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reported weather day with its measures, band and number of rides."""
    return weather_days_with_rides(rides_table(spark, tables_dir), weather_table(spark, tables_dir))


def rides_per_weather_day_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rides per weather day in each band: the mart corrected for days per band."""
    days = daily_rides_with_weather(spark, tables_dir)
    per_band = days.groupBy("humidity_range").agg(
        F.count(F.lit(1)).alias("weather_days"), F.sum("rides").cast("long").alias("rides")
    )
    return per_band.withColumn(
        "rides_per_day", F.col("rides").cast("double") / F.col("weather_days")
    )


def approx_median_daily_rides_by_band(
    spark: SparkSession, tables_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Weather days per band and an approximate median of their daily ride counts."""
    days = daily_rides_with_weather(spark, tables_dir)
    return days.groupBy("humidity_range").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("rides", 0.5, accuracy).cast("long").alias("median_rides"),
    )


def humidity_ride_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation and least-squares slope of daily rides on average humidity.

    Uses Spark's streaming (Welford-style) variance and covariance aggregates,
    which stay accurate when ride counts are large; a zero variance or fewer
    than two days gives NULL instead of a division error.
    """
    days = daily_rides_with_weather(spark, tables_dir).where(F.col("hum_avg").isNotNull())
    x = F.col("hum_avg").cast("double")
    y = F.col("rides").cast("double")
    stats = days.agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.covar_pop(x, y).alias("_cxy"),
    )
    ok_x = (F.col("n") >= 2) & (F.col("_vx") > 0)
    ok_xy = ok_x & (F.col("_vy") > 0)
    return stats.select(
        F.col("n").cast("long").alias("n"),
        F.when(ok_xy, F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("pearson_r"),
        F.when(ok_x, F.col("_cxy") / F.col("_vx")).alias("slope"),
    )


REGRESSION_TERMS = ("intercept", "temp_avg", "hum_avg", "wet")


def daily_demand_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinary least squares of daily rides on temperature, humidity and rain.

    The fit uses Spark ML's normal-equation solver: one distributed pass
    builds the 4x4 moment matrix, and only that matrix is solved on the
    driver.  Returns one row per term with the fit's R squared and row count.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    days = (
        daily_rides_with_weather(spark, tables_dir)
        .where(F.col("temp_avg").isNotNull() & F.col("hum_avg").isNotNull())
        .select(
            F.col("temp_avg").cast("double").alias("temp_avg"),
            F.col("hum_avg").cast("double").alias("hum_avg"),
            is_wet(F.col("precip_sum")).cast("double").alias("wet"),
            F.col("rides").cast("double").alias("label"),
        )
    )
    # One row per weather day: keep it in memory so the solver's passes do
    # not each recount the rides.
    features = VectorAssembler(inputCols=["temp_avg", "hum_avg", "wet"], outputCol="features")
    instances = features.transform(days).select("features", "label").persist()
    model = LinearRegression(
        featuresCol="features",
        labelCol="label",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
        solver="normal",
    ).fit(instances)
    summary = model.summary
    coefficients = [float(model.intercept)] + [float(c) for c in model.coefficients]
    rows = [
        (term, coef, float(summary.r2), int(summary.numInstances))
        for term, coef in zip(REGRESSION_TERMS, coefficients)
    ]
    instances.unpersist()
    return spark.createDataFrame(
        rows, "term string, coefficient double, r_squared double, n_obs bigint"
    )


def unmatched_ride_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride days no weather row covers (NULL matching NULL), with the rides the mart loses."""
    totals = daily_ride_totals(rides_table(spark, tables_dir))
    days = (
        weather_table(spark, tables_dir)
        .select(weather_day().alias("_weather_day"))
        .distinct()
        .withColumn("_covered", F.lit(True))
    )
    # An outer join and a test on the marker, rather than an anti join: Catalyst
    # would push an anti join below the per-day count, back onto every ride.
    marked = pair_by_day(totals, days, "ride_day", "_weather_day", how="left")
    return marked.where(F.col("_covered").isNull()).select("ride_day", "rides")


def weather_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days between the first and last ride day with no parsable weather row.

    The calendar is generated from the one-row span of ride days; it has one
    row per day of the span, whatever the number of rides.
    """
    # min and max skip the NULL day; the joins below are null-safe against
    # calendar days, which are never NULL (see weather_days_with_rides).
    # Reading the per-day ride count keeps the count per distinct text, so
    # each day text is parsed once rather than once per ride.
    ride_days = daily_ride_totals(rides_table(spark, tables_dir)).where(F.col("rides") > 0)
    span = ride_days.agg(F.min("ride_day").alias("_lo"), F.max("ride_day").alias("_hi"))
    calendar = span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    covered = weather_table(spark, tables_dir).select(weather_day().alias("_weather_day"))
    gaps = calendar.join(covered, calendar["day"].eqNullSafe(covered["_weather_day"]), "left_anti")
    marked = gaps.join(ride_days, gaps["day"].eqNullSafe(ride_days["ride_day"]), "left")
    return marked.select("day", F.coalesce(F.col("rides") > 0, F.lit(False)).alias("has_rides"))


_DAYS_SQL = (
    f"WITH t AS (SELECT {q.us_date('pickup_date')} AS d, count(*) AS rides FROM trip_pickups "
    "WHERE d IS NOT NULL GROUP BY 1), "
    f"w AS (SELECT {q.compact_date('date')} AS weather_day, "
    f"{q.weekday(q.compact_date('date'))} AS dayofweek, {q.humidity('hum_avg')} AS humidity_range, "
    f"{q.lenient_int('temp_avg')} AS temp_avg, {q.lenient_int('hum_avg')} AS hum_avg, precip_sum "
    "FROM weather_obs), "
    "days AS (SELECT w.*, coalesce(t.rides, 0) AS rides FROM w LEFT JOIN t ON w.weather_day = t.d "
    "WHERE w.weather_day IS NOT NULL) "
)

DAILY_RIDE_COUNTS_SQL = (
    f"SELECT {q.us_date('pickup_date')} AS ride_day, count(*) AS rides FROM trip_pickups GROUP BY 1"
)
RIDES_BY_WEEKDAY_SQL = (
    f"SELECT {q.weekday(q.us_date('pickup_date'))} AS dayofweek, count(*) AS rides "
    "FROM trip_pickups GROUP BY 1"
)
RIDES_BY_WEEKDAY_AND_HOUR_SQL = (
    f"SELECT {q.weekday(q.us_date('pickup_date'))} AS dayofweek, {q.hour('pickup_time')} AS hour, "
    "count(*) AS rides FROM trip_pickups GROUP BY 1, 2"
)
LATE_ARRIVALS_SQL = (
    f"WITH r AS (SELECT {q.us_date('pickup_date')} AS d, CAST(received_at AS DATE) AS a FROM trip_pickups) "
    "SELECT CAST(a - d AS INTEGER) AS lateness_days, count(*) AS rides FROM r "
    "WHERE d IS NOT NULL GROUP BY 1"
)
DAILY_RIDES_WITH_WEATHER_SQL = _DAYS_SQL + "SELECT * FROM days"
RIDES_PER_WEATHER_DAY_SQL = _DAYS_SQL + (
    "SELECT humidity_range, count(*) AS weather_days, sum(rides) AS rides, "
    "sum(rides) / count(*) AS rides_per_day FROM days GROUP BY 1"
)
HUMIDITY_RIDE_CORRELATION_SQL = _DAYS_SQL + (
    ", h AS (SELECT * FROM days WHERE hum_avg IS NOT NULL) "
    "SELECT count(*) AS n, "
    "CASE WHEN count(*) >= 2 AND var_pop(hum_avg) > 0 AND var_pop(rides) > 0 "
    "THEN covar_pop(hum_avg, rides) / sqrt(var_pop(hum_avg) * var_pop(rides)) END AS pearson_r, "
    "CASE WHEN count(*) >= 2 AND var_pop(hum_avg) > 0 "
    "THEN covar_pop(hum_avg, rides) / var_pop(hum_avg) END AS slope FROM h"
)
UNMATCHED_RIDE_DAYS_SQL = (
    f"WITH t AS (SELECT {q.us_date('pickup_date')} AS ride_day, count(*) AS rides FROM trip_pickups GROUP BY 1), "
    f"w AS (SELECT {q.compact_date('date')} AS d FROM weather_obs) "
    "SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.d IS NOT DISTINCT FROM t.ride_day)"
)
WEATHER_COVERAGE_GAPS_SQL = (
    f"WITH r AS (SELECT DISTINCT {q.us_date('pickup_date')} AS d FROM trip_pickups), "
    "rd AS (SELECT d FROM r WHERE d IS NOT NULL), "
    f"w AS (SELECT DISTINCT {q.compact_date('date')} AS d FROM weather_obs), "
    "cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day "
    "FROM rd HAVING min(d) IS NOT NULL) "
    "SELECT day, day IN (SELECT d FROM rd) AS has_rides FROM cal "
    "WHERE day NOT IN (SELECT d FROM w WHERE d IS NOT NULL)"
)
