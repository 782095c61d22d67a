"""The humidity mart and its splits against their SQL statements."""

from __future__ import annotations

import glob
import os

import pytest

from ridemart.plans import mart
from tests.oracle import assert_same_rows

SPLITS = [
    (mart.rides_by_band_and_weekday, mart.RIDES_BY_BAND_AND_WEEKDAY_SQL),
    (mart.rides_by_base_and_band, mart.RIDES_BY_BASE_AND_BAND_SQL),
    (mart.rides_by_hour_and_band, mart.RIDES_BY_HOUR_AND_BAND_SQL),
    (mart.rides_by_district_and_band, mart.RIDES_BY_DISTRICT_AND_BAND_SQL),
    (mart.rides_by_month_and_band, mart.RIDES_BY_MONTH_AND_BAND_SQL),
    (mart.rides_by_temperature_band, mart.RIDES_BY_TEMPERATURE_BAND_SQL),
    (mart.rides_by_precipitation, mart.RIDES_BY_PRECIPITATION_SQL),
    (mart.mart_snapshot_diff, mart.MART_SNAPSHOT_DIFF_SQL),
    (mart.null_safe_date_join, mart.NULL_SAFE_DATE_JOIN_SQL),
    (mart.count_by_group, mart.COUNT_BY_GROUP_SQL),
    (mart.top_addresses_per_band, mart.TOP_ADDRESSES_PER_BAND_SQL),
]


def test_mart_matches_sql_and_is_one_csv(spark, sf001, scratch):
    out = mart.rides_by_humidity_mart(spark, sf001, run_date="20180807", lake_root=scratch)
    assert out.columns == ["humidity_range", "count"]
    assert_same_rows(out, mart.RIDES_BY_HUMIDITY_SQL, sf001)
    folder = os.path.join(scratch, "datamart", "uberridesbyhumidity", "20180807")
    files = glob.glob(os.path.join(folder, "*.csv"))
    assert len(files) == 1
    with open(files[0]) as fh:
        assert fh.readline().strip() == "humidity_range,count"


@pytest.mark.parametrize("query,sql", SPLITS, ids=[f.__name__ for f, _ in SPLITS])
def test_split_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_address_estimates_are_close(spark, scale):
    import os

    from tests.oracle import duckdb_rows

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = dict(duckdb_rows(mart.APPROX_DISTINCT_EXACT_SQL, folder))
    got = {r[0]: r[1] for r in mart.approx_distinct_addresses_by_band(spark, folder).collect()}
    assert set(got) == set(exact)
    for band, n in exact.items():
        if n == 0:
            assert got[band] == 0
        else:
            assert abs(got[band] - n) <= 0.05 * n, (band, got[band], n)


def test_sampled_mart_scales_to_the_full_mart(spark):
    import os

    from tests.oracle import duckdb_rows

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exact = dict(duckdb_rows(mart.RIDES_BY_HUMIDITY_SQL, folder))
    got = {r[0]: r[1] for r in mart.sampled_humidity_mart(spark, folder).collect()}
    assert set(got) <= set(exact)
    for band, n in exact.items():
        if n >= 10_000:
            # About 100 sampled pairs or more: within 35% is over three standard errors.
            assert abs(got[band] - n) <= 0.35 * n, (band, got[band], n)
    assert abs(sum(got.values()) - sum(exact.values())) <= 0.05 * sum(exact.values())
