"""Day-level, weather and registry reports against their SQL statements."""

from __future__ import annotations

import pytest

from ridemart.plans import bases, daily, weather
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (daily.daily_ride_counts, daily.DAILY_RIDE_COUNTS_SQL),
    (daily.rides_by_weekday, daily.RIDES_BY_WEEKDAY_SQL),
    (daily.rides_by_weekday_and_hour, daily.RIDES_BY_WEEKDAY_AND_HOUR_SQL),
    (daily.late_arrivals_report, daily.LATE_ARRIVALS_SQL),
    (daily.daily_rides_with_weather, daily.DAILY_RIDES_WITH_WEATHER_SQL),
    (daily.rides_per_weather_day_by_band, daily.RIDES_PER_WEATHER_DAY_SQL),
    (daily.humidity_ride_correlation, daily.HUMIDITY_RIDE_CORRELATION_SQL),
    (daily.unmatched_ride_days, daily.UNMATCHED_RIDE_DAYS_SQL),
    (daily.weather_coverage_gaps, daily.WEATHER_COVERAGE_GAPS_SQL),
    (weather.weather_monthly_summary, weather.WEATHER_MONTHLY_SUMMARY_SQL),
    (weather.duplicate_weather_days, weather.DUPLICATE_WEATHER_DAYS_SQL),
    (weather.weather_row_validation, weather.WEATHER_ROW_VALIDATION_SQL),
    (bases.rides_by_base, bases.RIDES_BY_BASE_SQL),
    (bases.rides_by_base_status, bases.RIDES_BY_BASE_STATUS_SQL),
    (bases.orphan_base_rides, bases.ORPHAN_BASE_RIDES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


def test_median_rank_is_within_bound(spark, sf001):
    got = {r["humidity_range"]: r for r in daily.approx_median_daily_rides_by_band(spark, sf001).collect()}
    days = duckdb_rows(daily.DAILY_RIDES_WITH_WEATHER_SQL, sf001)
    by_band: dict = {}
    for row in days:
        by_band.setdefault(row[2], []).append(row[6])
    assert set(got) == set(by_band)
    for band, values in by_band.items():
        values.sort()
        row = got[band]
        assert row["days"] == len(values)
        assert row["median_rides"] in values
        target = -(-len(values) // 2)
        slack = max(1, int(0.01 * len(values)))
        ranks = [i + 1 for i, v in enumerate(values) if v == row["median_rides"]]
        assert min(abs(r - target) for r in ranks) <= slack


def test_regression_matches_least_squares(spark, sf001):
    import numpy as np

    got = {r["term"]: r for r in daily.daily_demand_regression(spark, sf001).collect()}
    rows = [r for r in duckdb_rows(daily.DAILY_RIDES_WITH_WEATHER_SQL, sf001) if r[3] is not None and r[4] is not None]
    wet = {r[0]: r for r in rows}
    x = np.array([[1.0, r[3], r[4], 1.0 if _wet(r[5]) else 0.0] for r in rows])
    y = np.array([float(r[6]) for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert wet
    for term, b in zip(daily.REGRESSION_TERMS, beta):
        assert got[term]["coefficient"] == pytest.approx(b, rel=1e-6, abs=1e-6)
        assert got[term]["r_squared"] == pytest.approx(r2, rel=1e-6)
        assert got[term]["n_obs"] == len(rows)


def _wet(text):
    import re

    return text is not None and re.fullmatch(r"[0-9]+(\.[0-9]+)?", text) is not None and not re.fullmatch(
        r"0+(\.0+)?", text
    )
