"""Shares of rides and the mart's reconciliation against their SQL statements and laws."""

from __future__ import annotations

import os

import pytest

from ridemart.plans import mart, shares
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (shares.rides_by_weather_day_and_base_share, shares.RIDES_BY_WEATHER_DAY_AND_BASE_SHARE_SQL),
    (shares.rides_between_districts, shares.RIDES_BETWEEN_DISTRICTS_SQL),
    (shares.mart_reconciliation, shares.MART_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_sql(spark, scale, query, sql):
    folder = os.path.join(data_root(), scale)
    assert_same_rows(query(spark, folder), sql, folder)


@pytest.mark.parametrize("query", [shares.rides_by_weather_day_and_base_share, shares.rides_between_districts])
def test_shares_of_each_group_sum_to_one(spark, sf001, query):
    sums: dict = {}
    for row in query(spark, sf001).collect():
        sums[row[0]] = sums.get(row[0], 0) + row["share"]
    assert all(abs(total - 1) < 1e-9 for total in sums.values())


def test_fates_add_up_to_the_rides_and_the_mart(spark, sf001):
    rows = {r["fate"]: r for r in shares.mart_reconciliation(spark, sf001).collect()}
    assert set(rows) == set(shares.FATES)
    assert sum(r["rides"] for r in rows.values()) == duckdb_rows("SELECT count(*) FROM trip_pickups", sf001)[0][0]
    assert sum(r["counted"] for r in rows.values()) == sum(n for _, n in duckdb_rows(mart.RIDES_BY_HUMIDITY_SQL, sf001))
