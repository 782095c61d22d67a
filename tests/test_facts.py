"""The ride facts against their SQL, and where matching rows disagree."""

from __future__ import annotations

import os

import pytest

from ridemart.plans import facts
from tests.conftest import tables_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_facts_match_sql(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(facts.ride_fact_table(spark, folder), facts.RIDE_FACT_TABLE_SQL, folder)


def test_no_ride_is_lost_or_doubled(spark, scratch):
    rides = spark.read.parquet(f"{tables_dir('odd')}/trip_pickups.parquet")
    dated = facts.ride_fact_table(spark, tables_dir("odd"), os.path.join(scratch, "facts")).count()
    undated = spark.read.parquet(os.path.join(scratch, "facts", "undated"))
    assert undated.columns == rides.columns
    assert dated + undated.count() == rides.drop("received_at").distinct().count()


def test_a_value_counts_only_where_all_rows_agree(spark):
    # Made-up reports of one day, and registry rows whose codes are spelled differently.
    weather = [("20190101", "50", "40", "0"), ("20190101", "52", "41", "0"), ("20190102", "50", None, "0"), ("20190102", "50", "40", "0"), ("x", "1", "1", "0")]
    got = facts.weather_facts(spark.createDataFrame(weather, "date string, hum_avg string, temp_avg string, precip_sum string"))
    assert {(str(d), h, t) for d, h, t in got.collect()} == {("2019-01-01", 50, None), ("2019-01-02", 50, None)}
    bases = [("K1", " One ", "active"), (" k1", "One", "ACTIVE "), ("K2", "Two", None), ("k2", "Two", "ACTIVE"), (" ", "No code", "ACTIVE")]
    got = facts.base_facts(spark.createDataFrame(bases, "base_code string, base_name string, license_status string"))
    assert {tuple(r) for r in got.collect()} == {("K1", "One", "ACTIVE"), ("K2", "Two", None)}
