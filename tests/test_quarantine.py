"""Reading feeds line by line and setting broken lines aside."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridemart.plans import jobs, quarantine
from ridemart.sources.feeds import field_value, line_fields, read_csv_feed, read_data_lines
from tests.conftest import tables_dir
from tests.oracle import assert_same_rows

HEADER = "DATE,TIME,PICK UP ADDRESS,DROP OFF ADDRESS,BASE,DISPATCH NO"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_broken_lines_match_sql(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(quarantine.rides_feed_quarantine(spark, folder), quarantine.RIDES_FEED_QUARANTINE_SQL, folder)


def test_every_data_line_lands_or_is_set_aside(spark, scratch):
    # Made-up lines: blank ones, open quotes, missing and extra commas, a file without its first line.
    files = {
        "a": [HEADER, "", "1,2,3,4,5,6", '1,"2,2",3,4,5,6', '1,"2,3,4,5,6', "1,2,3,4,5", "1,2,3,4,5,6,7", ",,,,,", HEADER, '1,"a ""b"", c",3,4,"",6'],
        "b": [HEADER + ",note", "1,2,3,4,5,6,7", "1,2,3,4,5,6", '"'],
        "c": [None, "1,2,3,4,5,6", "  "],
    }
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines) if line is not None]
    landed, broken = quarantine.split_feed_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(3), f"{scratch}/feed")
    assert {(r["file_name"], r["line_no"]): r["reason"] for r in broken.collect()} == {
        ("a", 2): "short", ("a", 5): "open_quote", ("a", 6): "short", ("a", 7): "long", ("b", 3): "short", ("b", 4): "open_quote", ("c", 3): "short",
    }
    plain = ("1", "2", "3", "4", "5", "6")
    want = [plain, ("1", "2,2", "3", "4", "5", "6"), (None,) * 6, tuple(HEADER.split(",")), ("1", 'a "b", c', "3", "4", None, "6"), plain, plain]
    assert sorted(map(tuple, landed.collect()), key=str) == sorted(want, key=str)
    assert landed.columns == ["DATE", "TIME", "PICK_UP_ADDRESS", "DROP_OFF_ADDRESS", "BASE", "DISPATCH_NO"]


def test_fields_of_long_lines(spark):
    # Made-up extremes: very many quotes and commas in one line.
    line = ",".join(['"a,b"', "c"] * 20_000) + ',"' + '""' * 20_000 + '"'
    row = spark.createDataFrame([(line,)], "line string").select(F.transform(line_fields(F.col("line")), field_value).alias("f")).first()
    assert row["f"] == ["a,b", "c"] * 20_000 + ['"' * 20_000]


def test_files_keep_their_blank_lines(spark, scratch):
    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    lines = ["", "1,x", "   ", "a,b", "", "2"]
    for name in ("one", "two", "empty", "header"):
        text = {"empty": "", "header": "a,b"}.get(name, "\n".join(["a,b", *lines]) + "\n")
        with open(os.path.join(folder, f"{name}.csv"), "w") as out:
            out.write(text)
    want = [(None, None), ("1", "x"), ("   ", None), ("a", "b"), (None, None), ("2", None)] * 2
    assert sorted(map(tuple, read_csv_feed(spark, folder, names=["a", "b"]).collect()), key=str) == sorted(want, key=str)
    landed = jobs.ingest_feed(spark, folder, os.path.join(scratch, "lake"), "uberdata", "20200101", names=["a", "b"])
    assert landed.count() == len(want)


def test_one_header_goes_however_a_file_is_split(spark, scratch):
    folder = os.path.join(scratch, "large")
    os.makedirs(folder)
    for k in range(3):
        with open(os.path.join(folder, f"{k}.csv"), "w") as out:
            out.write("h\n" + "h\n" * 100 + "".join(f"{k}{i:05}\n" for i in range(3000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("1000", "50000", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            lines = read_data_lines(spark, folder)
            assert lines.count() == 3 * 3100 and lines.where("line = 'h'").count() == 300
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
