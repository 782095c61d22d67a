"""Forecasting the rides of each day from calendar and weather.

Rides grow with the years, follow the week and the season, and are more on
humid days.  All of these act as factors on a count, so the model is a Poisson
regression with a log link.  It learns from one row per day, whatever the
number of rides.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions import is_wet, lenient_int_cast
from ridemart.plans.common import daily_ride_totals, rides_table, weather_day, weather_table

WEATHER = ("temp", "hum", "wet")


def calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row ``day`` for each calendar day from ``first`` to ``last``."""
    ends = F.lit(first), F.lit(last)
    return spark.range(1).select(F.explode(F.sequence(*ends)).alias("day"))


def daily_weather(weather: DataFrame) -> DataFrame:
    """``day`` with the mean temperature, humidity and rain flag of its reports; NULL where none is usable."""
    measures = lenient_int_cast(F.col("temp_avg")), lenient_int_cast(F.col("hum_avg")), is_wet(F.col("precip_sum")).cast("int")
    prepared = weather.select(weather_day().alias("day"), *(m.alias(name) for m, name in zip(measures, WEATHER)))
    return prepared.where("day IS NOT NULL").groupBy("day").agg(*(F.avg(name).alias(name) for name in WEATHER))


def features(first: dt.date) -> list[Column]:
    """Calendar terms of a day: years since ``first``, the season as two waves, and the weekday."""
    turn = F.dayofyear("day") * F.lit(2 * math.pi / 365.25)
    waves = [f(k * turn).alias(f"{f.__name__}{k}") for k in (1, 2) for f in (F.sin, F.cos)]
    weekdays = [(F.dayofweek("day") == i).cast("double").alias(f"weekday{i}") for i in range(2, 8)]
    return [(F.datediff("day", F.lit(first)) / 365.25).alias("years"), *waves, *weekdays]


def forecast_rides(rides: DataFrame, weather: DataFrame, first: dt.date, split: dt.date, last: dt.date) -> DataFrame:
    """``day``, ``predicted_rides`` and ``actual_rides`` for each day from ``split`` to ``last``.

    The model learns from the days from ``first`` up to ``split``, which is not
    included, and from no later ride.  Unknown weather counts as the mean of
    the training days, and weather beyond theirs as their extreme.  Without any
    ride to learn from, the forecast is 0.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    spark = rides.sparkSession
    counted = daily_ride_totals(rides).withColumnRenamed("ride_day", "day")
    days = calendar(spark, first, last).join(counted, "day", "left").join(daily_weather(weather), "day", "left")
    days = days.withColumn("rides", F.coalesce("rides", F.lit(0))).select("day", "rides", *WEATHER, *features(first))
    # One row per calendar day, kept in memory: the fit reads it once per iteration.
    days = spark.createDataFrame(days.collect(), days.schema)
    learned, asked = days.where(F.col("day") < F.lit(split)), days.where(F.col("day") >= F.lit(split))
    known = learned.agg(F.sum("rides").alias("rides"), *(f(c).alias(f"{f.__name__}_{c}") for c in WEATHER for f in (F.min, F.max, F.avg))).first()
    result = F.col("day"), F.col("predicted_rides"), F.col("rides").alias("actual_rides")
    if not known["rides"]:
        return asked.withColumn("predicted_rides", F.lit(0.0)).select(*result)

    def filled(df: DataFrame) -> DataFrame:
        return df.withColumns({
            c: F.greatest(F.least(F.coalesce(c, F.lit(known[f"avg_{c}"] or 0.0)), F.lit(known[f"max_{c}"] or 0.0)), F.lit(known[f"min_{c}"] or 0.0))
            for c in WEATHER
        })

    terms = VectorAssembler(inputCols=[c for c in days.columns if c not in ("day", "rides")], outputCol="features")
    # The slight penalty keeps a term that never varies from making the fit singular.
    poisson = GeneralizedLinearRegression(family="poisson", link="log", labelCol="rides", predictionCol="predicted_rides", regParam=1e-4)
    model = poisson.fit(terms.transform(filled(learned)))
    return model.transform(terms.transform(filled(asked))).select(*result)


def daily_ride_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rides of each day of 2019, forecast from 2017 and 2018, beside the true number."""
    days = dt.date(2017, 1, 1), dt.date(2019, 1, 1), dt.date(2019, 12, 31)
    return forecast_rides(rides_table(spark, tables_dir), weather_table(spark, tables_dir), *days)
