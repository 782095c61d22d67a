"""The mart of many run dates from one scan, against single runs."""

from __future__ import annotations

import glob
import os

import pytest

from ridemart.plans import backfill
from tests.conftest import tables_dir
from tests.oracle import assert_same_rows, duckdb_rows, normalized


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_matches_sql(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(backfill.mart_backfill(spark, folder), backfill.MART_BACKFILL_SQL, folder)


def test_one_file_per_run_date_and_others_stay(spark, scratch):
    tables, lake = os.path.join(scratch, "tables"), os.path.join(scratch, "lake")
    rides = [("1/1/2019", "2019-01-01 23:59:59"), ("1/1/2019", "2019-01-02 00:00:00"), ("n/a", "2019-01-03 12:00:00"), ("1/1/2019", "2019-01-05 00:00:00")]
    spark.createDataFrame(rides, "pickup_date string, received_at string").selectExpr("pickup_date", "CAST(received_at AS TIMESTAMP_NTZ) AS received_at").write.parquet(f"{tables}/trip_pickups.parquet")
    spark.createDataFrame([("20190101", "50"), ("20190101", "71"), ("?", "M")], "date string, hum_avg string").write.parquet(f"{tables}/weather_obs.parquet")

    def run(first, last):
        return sorted((tuple(r) for r in backfill.mart_backfill(spark, tables, first, last, lake).collect()), key=str)

    want = [("20190102", 50, 1), ("20190102", 70, 1)]
    want += [(day, band, 2) for day in ("20190103", "20190104", "20190105") for band in (50, 70)] + [(day, None, 1) for day in ("20190104", "20190105")]
    assert run("20190101", "20190105") == sorted(want, key=str)
    folder = os.path.join(lake, "datamart", "uberridesbyhumidity")
    files = {day: glob.glob(f"{folder}/{day}/*.csv") for day in os.listdir(folder)}
    assert sorted(files) == [f"2019010{i}" for i in range(1, 6)] and all(len(x) == 1 for x in files.values())
    with open(files["20190101"][0]) as held:
        assert held.read() == "humidity_range,count\n"
    assert run("20190102", "20190103") == [x for x in sorted(want, key=str) if x[0] in ("20190102", "20190103")]
    assert glob.glob(f"{folder}/20190104/*.csv") == files["20190104"]
    for bad in (("20190105", "20190101"), ("20190101", "2019-01-05")):
        with pytest.raises(ValueError):
            backfill.mart_backfill(spark, tables, *bad, lake)


def test_counts_never_fall(spark):
    rows = normalized(duckdb_rows(backfill.MART_BACKFILL_SQL, tables_dir("sf0.01")))
    by_band: dict = {}
    for _, band, count in rows:
        by_band.setdefault(band, []).append(count)
    assert all(counts == sorted(counts) for counts in by_band.values())
