"""Snapshots, landing, export and the daily pipeline on files the tests build."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from ridemart.operators.enrich import transform_by_dataset as apply_transform
from ridemart.operators.headers import clean_header_names
from ridemart.plans import jobs
from ridemart.sources.snapshots import snapshot_path, validate_run_date
from tests.oracle import assert_same_rows

CASES = [
    (jobs.transform_rides, jobs.TRANSFORM_RIDES_SQL),
    (jobs.transform_weather, jobs.TRANSFORM_WEATHER_SQL),
    (jobs.transform_by_dataset, jobs.TRANSFORM_BY_DATASET_SQL),
    (jobs.header_names, jobs.HEADER_NAMES_SQL),
    (jobs.parquet_landing, jobs.PARQUET_LANDING_SQL),
    (jobs.csv_single_file_export, jobs.CSV_SINGLE_FILE_EXPORT_SQL),
    (jobs.dated_snapshot_read, jobs.DATED_SNAPSHOT_READ_SQL),
    (jobs.snapshot_overwrite, jobs.SNAPSHOT_OVERWRITE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


def test_transform_snapshot_columns(spark, sf001, scratch):
    rides = jobs.transform_rides(spark, sf001, run_date="20180807", lake_root=scratch)
    assert rides.columns[0] == "pickup_date" and rides.columns[-1] == "dayofweek"
    assert dict(rides.dtypes)["pickup_date"] == "date"
    weather = jobs.transform_weather(spark, sf001, run_date="20180807", lake_root=scratch)
    assert len(weather.columns) == 19
    assert weather.columns[-2:] == ["dayofweek", "humidity_range"]
    assert os.path.isdir(os.path.join(scratch, "transform", "weatherdata", "20180807"))


def test_header_cleaning_rules():
    assert clean_header_names(["a  b", "c\td", "e f", "g.h", "ünï code"]) == [
        "a__b",
        "c_d",
        "e f",
        "g.h",
        "ünï_code",
    ]
    with pytest.raises(ValueError, match="a b"):
        clean_header_names(["a b", "a_b"])


def test_unknown_dataset_id_is_rejected(spark, sf001):
    df = spark.createDataFrame([("1/1/2020",)], "DATE string")
    for bad in ("UberData", "weather_data", "weatherdata ", ""):
        with pytest.raises(ValueError, match="unknown dataset id"):
            apply_transform(df, bad)
    with pytest.raises(ValueError):
        jobs.transform_by_dataset(spark, "/nonexistent", datasets=(("uberdata", "trip_pickups"), ("UberData", "x")))


def test_run_date_and_paths_are_validated():
    assert validate_run_date("20180101") == "20180101"
    for bad in ("", "2018011", "2018-01-01", "20180230", None):
        with pytest.raises(ValueError):
            validate_run_date(bad)
    with pytest.raises(ValueError):
        snapshot_path("/lake", "ingest", "", "20180101")
    with pytest.raises(ValueError):
        snapshot_path("/lake", "ingest", "../x", "20180101")


def test_parquet_landing_never_overwrites(spark, sf001, scratch):
    target = os.path.join(scratch, "landed")
    first = jobs.parquet_landing(spark, sf001, target=target)
    before = sorted(os.listdir(target))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS|already exists"):
        jobs.parquet_landing(spark, sf001, target=target)
    assert sorted(os.listdir(target)) == before
    assert first.count() == spark.read.parquet(f"{sf001}/trip_pickups.parquet").count()


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


# Made-up landing files for the tests: a rides file with a quoted comma, a
# short line, a long line and a bad date; a second file with an extra header
# column; a weather file whose header repeats wind_high.
RIDES_A = (
    "DATE,TIME,PICK UP ADDRESS,DROP OFF ADDRESS,BASE,DISPATCH NO\n"
    '7/1/2017,9:27:00 PM," 12 Oak St, NH",,K1,123456789\n'
    "7/1/2017,5:06:00 PM\n"
    "n/a,1:00:00 AM,x,y,K2,1,surplus,more\n"
    '7/2/2017,"",  padded ,,K1,2\n'
)
RIDES_B = (
    "DATE,TIME,PICK UP ADDRESS,DROP OFF ADDRESS,BASE,DISPATCH NO,note\n"
    "7/2/2017,9:00:00 AM,a,b,K3,3,hello\n"
)
WEATHER_HEADER = (
    "date,temp_high,temp_avg,temp_low,dp_high,dp_avg,dp_low,hum_high,hum_avg,hum_low,"
    "vis_high,vis_avg,vis_low,wind_high,wind_avg,wind_high,precip_sum\n"
)
WEATHER = WEATHER_HEADER + (
    "20170701,90,80,70,60,55,50,90,74.9,40,10,10,10,13,6,21,0\n"
    "20170702,90,80,70,60,55,50,90,45,40,10,10,10,14,6,22,T\n"
    "unknown,90,80,70,60,55,50,90,M,40,10,10,10,15,6,23\n"
)


@pytest.fixture
def landing(scratch):
    root = os.path.join(scratch, "landing")
    _write(os.path.join(root, "rides", "a.csv"), RIDES_A)
    _write(os.path.join(root, "rides", "b.csv"), RIDES_B)
    _write(os.path.join(root, "weather", "w.csv"), WEATHER)
    return root


def test_ingest_feeds(spark, landing, scratch):
    lake = os.path.join(scratch, "lake")
    rides = jobs.ingest_rides_feed(spark, f"{landing}/rides", lake, "20180807")
    assert rides.columns == ["DATE", "TIME", "PICK_UP_ADDRESS", "DROP_OFF_ADDRESS", "BASE", "DISPATCH_NO"]
    rows = sorted(rides.collect(), key=str)
    assert len(rows) == 5
    assert (" 12 Oak St, NH") in [r["PICK_UP_ADDRESS"] for r in rows]
    assert ("  padded ") in [r["PICK_UP_ADDRESS"] for r in rows]
    short = [r for r in rows if r["TIME"] == "5:06:00 PM"][0]
    assert short["PICK_UP_ADDRESS"] is None and short["DISPATCH_NO"] is None
    long_row = [r for r in rows if r["DATE"] == "n/a"][0]
    assert long_row["DISPATCH_NO"] == "1"
    assert [r for r in rows if r["DATE"] == "7/2/2017" and r["BASE"] == "K1"][0]["TIME"] is None
    weather = jobs.ingest_weather_feed(spark, f"{landing}/weather", lake, "20180807")
    assert weather.columns[13:16] == ["wind_high13", "wind_avg", "wind_high15"]
    assert len(weather.columns) == 17 and weather.count() == 3
    assert os.path.isdir(os.path.join(lake, "ingest", "uberdata", "20180807"))


def test_daily_refresh_is_repeatable(spark, landing, scratch):
    lake = os.path.join(scratch, "lake")
    other = jobs.daily_refresh(spark, f"{landing}/rides", f"{landing}/weather", lake, "20180806")
    first = sorted(other.collect(), key=str)
    # 7/1 -> band 70 (74.9 reads 74); 7/2 -> band 50 twice; n/a pairs with 'unknown' (band NULL).
    assert first == sorted([(70, 2), (50, 2), (None, 1)], key=str)
    again = jobs.daily_refresh(spark, f"{landing}/rides", f"{landing}/weather", lake, "20180807")
    again = jobs.daily_refresh(spark, f"{landing}/rides", f"{landing}/weather", lake, "20180807")
    assert sorted(again.collect(), key=str) == first
    for layer, dataset in [
        ("ingest", "uberdata"),
        ("ingest", "weatherdata"),
        ("transform", "uberdata"),
        ("transform", "weatherdata"),
        ("datamart", "uberridesbyhumidity"),
    ]:
        for day in ("20180806", "20180807"):
            assert os.path.isdir(os.path.join(lake, layer, dataset, day))
    assert len(glob.glob(os.path.join(lake, "datamart", "uberridesbyhumidity", "20180807", "*.csv"))) == 1
    with pytest.raises(ValueError):
        jobs.daily_refresh(spark, f"{landing}/rides", f"{landing}/weather", lake, "2018-08-07")


def _snapshot_rows(spark, lake, layer, dataset, day):
    from tests.oracle import normalized

    return normalized(tuple(r) for r in spark.read.parquet(os.path.join(lake, layer, dataset, day)).collect())


def test_daily_refresh_after_a_stop_matches_a_clean_run(spark, landing, scratch):
    clean = os.path.join(scratch, "clean")
    jobs.daily_refresh(spark, f"{landing}/rides", f"{landing}/weather", clean, "20180807")
    stopped = os.path.join(scratch, "stopped")
    # A first attempt that stopped after landing the rides, leaving a stale
    # transform snapshot from other input behind.
    jobs.ingest_rides_feed(spark, f"{landing}/rides", stopped, "20180807")
    stale = spark.createDataFrame([("1/1/1999", "x")], "DATE string, TIME string")
    jobs.transform_table(stale, stopped, "uberdata", "20180807")
    jobs.daily_refresh(spark, f"{landing}/rides", f"{landing}/weather", stopped, "20180807")
    for layer, dataset in [
        ("ingest", "uberdata"),
        ("ingest", "weatherdata"),
        ("transform", "uberdata"),
        ("transform", "weatherdata"),
    ]:
        assert _snapshot_rows(spark, stopped, layer, dataset, "20180807") == _snapshot_rows(
            spark, clean, layer, dataset, "20180807"
        )
    mart_csv = glob.glob(os.path.join(stopped, "datamart", "uberridesbyhumidity", "20180807", "*.csv"))
    assert len(mart_csv) == 1


def test_snapshot_rerun_with_no_rows_empties_only_that_date(spark, scratch):
    from ridemart.sources.snapshots import read_snapshot, write_snapshot

    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    write_snapshot(rows, scratch, "ingest", "uberdata", "20180101")
    write_snapshot(rows, scratch, "ingest", "uberdata", "20180102")
    write_snapshot(rows.where("false"), scratch, "ingest", "uberdata", "20180101")
    emptied = read_snapshot(spark, scratch, "ingest", "uberdata", "20180101")
    assert emptied.count() == 0 and emptied.columns == ["k", "v"]
    assert read_snapshot(spark, scratch, "ingest", "uberdata", "20180102").count() == 2


def test_repeated_and_empty_header_names(spark, scratch):
    from ridemart.sources.feeds import read_csv_feed

    path = os.path.join(scratch, "dup", "f.csv")
    _write(path, 'a,x,y,X,,b\n1,"q,w",,"",  z ,6\n1,2\n1,2,3,4,5,6,7,8\n')
    df = read_csv_feed(spark, os.path.dirname(path))
    assert df.columns == ["a", "x1", "y", "X3", "_c4", "b"]
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == 3
    assert ("1", "q,w", None, None, "  z ", "6") in rows
    assert ("1", "2", None, None, None, None) in rows
    assert ("1", "2", "3", "4", "5", "6") in rows


def test_rides_feed_reads_quotes_and_takes_the_standard_names(spark, scratch):
    # Made-up lines: doubled quotes, a backslash before a closing quote, and a longer header.
    header = "DATE,TIME,PICK UP ADDRESS,DROP OFF ADDRESS,BASE,DISPATCH NO"
    folder = os.path.join(scratch, "rides")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as out:
        out.write(header + ',note\n' + '1,"say ""hi"", ok",x,y,K1,9,\n' * 50)
    with open(os.path.join(folder, "b.csv"), "w") as out:
        out.write(header + '\n2,"a\\",b,c,K1,9\n')
    got = jobs.ingest_rides_feed(spark, folder, os.path.join(scratch, "lake"), "20200101")
    assert got.columns == ["DATE", "TIME", "PICK_UP_ADDRESS", "DROP_OFF_ADDRESS", "BASE", "DISPATCH_NO"]
    assert {tuple(r) for r in got.collect()} == {("1", 'say "hi", ok', "x", "y", "K1", "9"), ("2", "a\\", "b", "c", "K1", "9")}
