"""Physical plans: pruned scans, broadcast joins and no Python in the batch reports."""

from __future__ import annotations

import re

from ridemart.plans import bases, daily, mart, quality
from ridemart.sources.tables import RIDE_FEED_COLUMNS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_scans_one_column_and_broadcasts_weather(spark, sf001):
    plan = _plan(mart.count_by_group(spark, sf001))
    assert "ReadSchema: struct<hum_avg:string>" in plan
    split = mart.rides_by_band_and_weekday(spark, sf001)
    text = _plan(split)
    assert "ReadSchema: struct<pickup_date:string>" in text
    assert "BroadcastExchange" in text
    assert "SortMergeJoin" not in text


def test_row_level_join_keeps_rides_unshuffled(spark, sf001):
    text = _plan(mart.null_safe_date_join(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "Exchange hashpartitioning" not in text


def test_batch_reports_run_no_python(spark, sf001):
    for query in (
        mart.rides_by_hour_and_band,
        mart.top_addresses_per_band,
        daily.daily_rides_with_weather,
        bases.rides_by_base_status,
        quality.feed_column_profile,
        quality.top_pickup_addresses,
    ):
        text = _plan(query(spark, sf001))
        assert "Python" not in text and "ArrowEval" not in text, query.__name__


DAY_COUNT_QUERIES = [
    mart.rides_by_band_and_weekday,
    mart.rides_by_base_and_band,
    mart.rides_by_hour_and_band,
    mart.rides_by_district_and_band,
    mart.rides_by_month_and_band,
    mart.rides_by_temperature_band,
    mart.rides_by_precipitation,
    mart.mart_snapshot_diff,
    daily.daily_ride_counts,
    daily.rides_by_weekday,
    daily.rides_by_weekday_and_hour,
    daily.late_arrivals_report,
    daily.daily_rides_with_weather,
    daily.unmatched_ride_days,
    daily.weather_coverage_gaps,
    bases.rides_by_base_status,
]


def test_day_text_is_parsed_after_the_first_count(spark, sf001):
    """The ride day is parsed per distinct text: no parse sits between the scan and the count."""
    for query in DAY_COUNT_QUERIES:
        lines = _plan(query(spark, sf001)).splitlines()
        scans = [i for i, line in enumerate(lines) if "FileScan parquet [pickup_date" in line]
        assert scans, query.__name__
        for i in scans:
            assert "DataFilters: []" in lines[i], query.__name__
            assert "gettimestamp" not in lines[i - 1], query.__name__


def test_no_pairwise_joins(spark, sf001):
    """No query pairs rows without a key (nested-loop or Cartesian joins)."""
    for query in DAY_COUNT_QUERIES + [
        mart.top_addresses_per_band,
        mart.null_safe_date_join,
        mart.approx_distinct_addresses_by_band,
        quality.top_pickup_addresses,
        quality.feed_column_profile,
        quality.landing_file_audit,
        bases.rides_by_base,
        bases.orphan_base_rides,
    ]:
        text = _plan(query(spark, sf001))
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text, query.__name__


def test_column_profile_reads_each_column_once_and_addresses_apart(spark, sf001):
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", _plan(quality.feed_column_profile(spark, sf001)))
    columns = [re.findall(r"(\w+)#", scan) for scan in scans]
    assert sorted(c for scan in columns for c in scan) == sorted(RIDE_FEED_COLUMNS)
    assert ["pickup_address"] in columns and ["dropoff_address"] in columns
