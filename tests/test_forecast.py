"""The ride forecast: better than weekday means, and blind to the year it forecasts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridemart.plans import forecast
from ridemart.plans.common import rides_table, weather_table
from tests.conftest import tables_dir

DAYS = dt.date(2017, 1, 1), dt.date(2019, 1, 1), dt.date(2019, 12, 31)


def weekday_means(spark, folder):
    """Rides per day of 2017 and 2018 as the mean of each weekday."""
    days = forecast.calendar(spark, DAYS[0], dt.date(2018, 12, 31))
    counts = forecast.daily_ride_totals(rides_table(spark, folder)).withColumnRenamed("ride_day", "day")
    held = days.join(counts, "day", "left").groupBy(F.weekday("day").alias("w")).agg(F.avg(F.coalesce("rides", F.lit(0))).alias("mean"))
    return {r["w"]: r["mean"] for r in held.collect()}


# With 18 rides a day, most of the error is chance, which no forecast can take away.
@pytest.mark.parametrize("scale,most", [("sf0.01", 0.9), ("sf0.1", 0.6), ("odd", 0.9)])
def test_forecast_beats_weekday_means(spark, scale, most):
    folder = tables_dir(scale)
    got = forecast.daily_ride_forecast(spark, folder).collect()
    assert len(got) == len({r["day"] for r in got}) == 365
    assert all(r["predicted_rides"] >= 0 for r in got)
    means = weekday_means(spark, folder)
    error = sum(abs(r["actual_rides"] - r["predicted_rides"]) for r in got)
    plain = sum(abs(r["actual_rides"] - means[r["day"].weekday()]) for r in got)
    assert error < most * plain


def test_later_rides_change_nothing(spark):
    folder = tables_dir("sf0.01")
    rides, weather = rides_table(spark, folder), weather_table(spark, folder)
    more = rides.union(rides.where("pickup_date LIKE '%/2019'"))
    one, two = ({r["day"]: r for r in forecast.forecast_rides(x, weather, *DAYS).collect()} for x in (rides, more))
    assert all(two[day]["predicted_rides"] == pytest.approx(r["predicted_rides"]) for day, r in one.items())
    assert sum(r["actual_rides"] for r in two.values()) > sum(r["actual_rides"] for r in one.values())


def test_without_rides_or_weather(spark):
    folder = tables_dir("sf0.001")
    rides, weather = rides_table(spark, folder), weather_table(spark, folder)
    assert {(r["predicted_rides"], r["actual_rides"]) for r in forecast.forecast_rides(rides.limit(0), weather, *DAYS).collect()} == {(0.0, 0)}
    blind = forecast.forecast_rides(rides, weather.limit(0), *DAYS).collect()
    assert len(blind) == 365 and all(0 <= r["predicted_rides"] < 20 for r in blind)
