"""Parsing rules: fixed edge cases, and every distinct feed value against SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridemart import functions as rf
from ridemart.plans import quality, values
from ridemart.sources.tables import RIDE_FEED_COLUMNS
from tests.oracle import assert_same_rows

D = dt.date(2021, 3, 9)


def _apply(spark, fn, inputs, dtype="string"):
    df = spark.createDataFrame([(v,) for v in inputs], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_us_date_edges(spark):
    good = ["3/9/2021", "03/09/2021", " 3/9/2021", "\t3/9/2021", "3/9/2021 0:05", "3/9/2021x"]
    bad = ["2/30/2021", "3/9/21", "3/9/20211", "2021-03-09", "9.3.2021", "n/a", "", None, "1/1/0000"]
    assert _apply(spark, rf.parse_us_date, good) == [D] * len(good)
    assert _apply(spark, rf.parse_us_date, bad) == [None] * len(bad)


def test_compact_date_edges(spark):
    assert _apply(spark, rf.parse_compact_date, ["20210309", "20210309x"]) == [D, D]
    bad = ["20210230", " 20210309", "2021039", "2021-03-09", "00000000", "unknown", "", None, "202103091"]
    assert _apply(spark, rf.parse_compact_date, bad) == [None] * len(bad)


def test_weekday_name(spark):
    got = _apply(spark, rf.weekday_name, [dt.date(2020, 2, 29), None], "date")
    assert got == ["Saturday", None]


def test_lenient_int_cast(spark):
    got = _apply(
        spark,
        rf.lenient_int_cast,
        ["74", "+74", "74.9", "0.23", "-3.5", "74.", "T", "M", "", " 79 ", "1e2", "99999999999", None, "74\n"],
    )
    assert got == [74, 74, 74, 0, -3, 74, None, None, None, None, None, None, None, None]


def test_ten_band(spark):
    inputs = [-14, -6, 0, 4, -16, -15, 45, 54, 95, 100, 105, 2147483647, -2147483648, None]
    want = [0, 0, 0, 0, -10, -10, 50, 50, 100, 100, 110, None, -2147483640, None]
    assert _apply(spark, rf.ten_band, inputs, "int") == want


def test_pickup_hour(spark):
    inputs = ["12:05:00 AM", "1:30:09 PM", "21:05", "13:05:00 PM", "12:00:00 PM", "09:15", " 9:15", "9:15:00 pm", None]
    assert _apply(spark, rf.pickup_hour, inputs) == [0, 13, 21, None, 12, 9, None, None, None]


def test_pickup_district(spark):
    inputs = [" 874 Calder Ave Harlow Flats, NH", "12 Oak St, rv ", "5 Elm St, NH Apt 2", "5 Elm St NH", None, "a, b, ct\t"]
    assert _apply(spark, rf.pickup_district, inputs) == ["NH", "RV", None, None, None, "CT"]


def test_normalize_code(spark):
    inputs = [" k10417 ", "K10417", "", "  ", None, "k1 0\t"]
    assert _apply(spark, rf.normalize_code, inputs) == ["K10417", "K10417", None, None, None, "K1 0"]


def test_precip_class(spark):
    inputs = ["T", "0", "0.00", "0.06", "1", "M", "", None, "-", "1e2", " 0.1"]
    want = ["trace", "dry", "dry", "wet", "wet", "unknown", "unknown", "unknown", "unknown", "unknown", "unknown"]
    assert _apply(spark, rf.precip_class, inputs) == want


CASES = [
    (values.ride_day_readings, values.RIDE_DAY_READINGS_SQL),
    (values.weather_day_readings, values.WEATHER_DAY_READINGS_SQL),
    (values.weekday_names, values.WEEKDAY_NAMES_SQL),
    (values.measure_int_readings, values.MEASURE_INT_READINGS_SQL),
    (values.humidity_bands, values.HUMIDITY_BANDS_SQL),
    (values.pickup_hours, values.PICKUP_HOURS_SQL),
    (values.pickup_districts, values.PICKUP_DISTRICTS_SQL),
    (values.base_codes, values.BASE_CODES_SQL),
    (quality.feed_column_profile, quality.FEED_COLUMN_PROFILE_SQL),
    (quality.landing_file_audit, quality.LANDING_FILE_AUDIT_SQL),
    (quality.ride_duplicate_report, quality.RIDE_DUPLICATE_REPORT_SQL),
    (quality.top_pickup_addresses, quality.TOP_PICKUP_ADDRESSES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_readings_match_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


def test_dedup_and_quarantine_are_stored(spark, sf001, scratch):
    deduped = quality.dedup_rides(spark, sf001, target=f"{scratch}/dedup")
    assert_same_rows(deduped, quality.DEDUP_RIDES_SQL, sf001)
    quarantined = quality.ride_date_quarantine(spark, sf001, root=f"{scratch}/q")
    assert_same_rows(quarantined, quality.RIDE_DATE_QUARANTINE_SQL, sf001)
    clean = spark.read.parquet(f"{scratch}/q/clean")
    total = spark.read.parquet(f"{sf001}/trip_pickups.parquet").count()
    assert clean.count() + quarantined.count() == total


def test_column_profile_counts_nulls_blanks_and_repeated_rows(spark, scratch):
    # Made-up rides: one delivered twice, one without any value, one with blank and unreadable values.
    ride = ("1/1/2018", "9:00:00 AM", "1 Main St, NH", None, "K1", "000000001")
    rows = [ride, ride, (None,) * 6, (" ", "", "x", "1 Main St, NH", "  ", "12")]
    schema = ", ".join(f"{c} string" for c in RIDE_FEED_COLUMNS)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/trip_pickups.parquet")
    got = {tuple(r) for r in quality.feed_column_profile(spark, scratch).collect()}
    assert got == {
        ("pickup_date", 4, 1, 1, 2, 0),
        ("pickup_time", 4, 1, 1, 2, 0),
        ("pickup_address", 4, 1, 0, 2, 1),
        ("dropoff_address", 4, 3, 0, 1, 0),
        ("base", 4, 1, 1, 2, 0),
        ("dispatch_no", 4, 1, 0, 2, 1),
    }
