"""Weather reports and checks of the weather feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions import is_wet, lenient_int_cast, month_start
from ridemart.plans import _sql as q
from ridemart.plans.common import weather_day, weather_table

WEATHER_COLUMNS = (
    "date",
    "temp_high",
    "temp_avg",
    "temp_low",
    "dp_high",
    "dp_avg",
    "dp_low",
    "hum_high",
    "hum_avg",
    "hum_low",
    "vis_high",
    "vis_avg",
    "vis_low",
    "wind_high13",
    "wind_avg",
    "wind_high15",
    "precip_sum",
)


def weather_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: days reported, mean temperature and humidity, extremes and wet days."""
    w = weather_table(spark, tables_dir).withColumn("_day", weather_day())
    return (
        w.where(F.col("_day").isNotNull())
        .groupBy(month_start(F.col("_day")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg(lenient_int_cast(F.col("temp_avg"))).alias("avg_temp"),
            F.avg(lenient_int_cast(F.col("hum_avg"))).alias("avg_hum"),
            F.min(lenient_int_cast(F.col("temp_low"))).alias("min_temp_low"),
            F.max(lenient_int_cast(F.col("temp_high"))).alias("max_temp_high"),
            F.count_if(is_wet(F.col("precip_sum"))).alias("wet_days"),
        )
    )


def _versions_per_day(weather: DataFrame) -> DataFrame:
    """Per weather day: rows reporting it and distinct row versions (NULL equal to NULL)."""
    rows = weather.select(weather_day().alias("weather_day"), *WEATHER_COLUMNS)
    per_version = rows.groupBy("weather_day", *WEATHER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return per_version.groupBy("weather_day").agg(
        F.sum("_n").cast("long").alias("reports"), F.count(F.lit(1)).alias("versions")
    )


def duplicate_weather_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days reported more than once, telling exact copies from conflicting re-reports."""
    days = _versions_per_day(weather_table(spark, tables_dir))
    return days.where(F.col("weather_day").isNotNull() & (F.col("reports") > 1)).select(
        "weather_day", "reports", "versions", (F.col("versions") > 1).alias("conflicting")
    )


def weather_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather rows the mart cannot use, with the first reason that applies.

    ``bad_date``: the day does not parse; ``bad_humidity``: the average
    humidity does not read as an integer; ``conflicting_day``: another row
    reports the same day with different values.
    """
    weather = weather_table(spark, tables_dir)
    conflicts = (
        _versions_per_day(weather)
        .where(F.col("weather_day").isNotNull() & (F.col("versions") > 1))
        .select(F.col("weather_day").alias("_conflict_day"))
    )
    rows = weather.select(weather_day().alias("_day"), "date", "hum_avg")
    marked = rows.join(conflicts, rows["_day"] == conflicts["_conflict_day"], "left")
    reason = (
        F.when(F.col("_day").isNull(), F.lit("bad_date"))
        .when(lenient_int_cast(F.col("hum_avg")).isNull(), F.lit("bad_humidity"))
        .when(F.col("_conflict_day").isNotNull(), F.lit("conflicting_day"))
    )
    return marked.select("date", "hum_avg", reason.alias("reason")).where(F.col("reason").isNotNull())


WEATHER_MONTHLY_SUMMARY_SQL = (
    f"WITH w AS (SELECT {q.compact_date('date')} AS d, * FROM weather_obs) "
    "SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS days, "
    f"avg({q.lenient_int('temp_avg')}) AS avg_temp, avg({q.lenient_int('hum_avg')}) AS avg_hum, "
    f"min({q.lenient_int('temp_low')}) AS min_temp_low, max({q.lenient_int('temp_high')}) AS max_temp_high, "
    f"count(*) FILTER (WHERE {q.wet('precip_sum')}) AS wet_days "
    "FROM w WHERE d IS NOT NULL GROUP BY 1"
)

_ALL = ", ".join(WEATHER_COLUMNS)
_VERSIONS_SQL = (
    f"WITH v AS (SELECT {q.compact_date('date')} AS weather_day, {_ALL}, count(*) AS n FROM weather_obs "
    f"GROUP BY ALL), days AS (SELECT weather_day, sum(n) AS reports, count(*) AS versions FROM v GROUP BY 1) "
)
DUPLICATE_WEATHER_DAYS_SQL = _VERSIONS_SQL + (
    "SELECT weather_day, reports, versions, versions > 1 AS conflicting FROM days "
    "WHERE weather_day IS NOT NULL AND reports > 1"
)
WEATHER_ROW_VALIDATION_SQL = _VERSIONS_SQL + (
    f", r AS (SELECT {q.compact_date('date')} AS d, date, hum_avg FROM weather_obs) "
    "SELECT date, hum_avg, CASE WHEN d IS NULL THEN 'bad_date' "
    f"WHEN {q.lenient_int('hum_avg')} IS NULL THEN 'bad_humidity' "
    "WHEN d IN (SELECT weather_day FROM days WHERE versions > 1 AND weather_day IS NOT NULL) "
    "THEN 'conflicting_day' END AS reason FROM r WHERE reason IS NOT NULL"
)
