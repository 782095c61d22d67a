"""Operators on small tables the tests build, including odd rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ridemart.operators.dedup import duplicate_groups, first_arrivals
from ridemart.operators.join import pair_by_day
from ridemart.operators.ranking import top_k_with_ties
from tests.oracle import normalized

D1, D3 = dt.date(2021, 1, 1), dt.date(2021, 1, 3)


def test_null_day_matches_null_day(spark):
    left = spark.createDataFrame([(D1, "a"), (D3, "b"), (None, "c"), (None, "d")], "day date, ride string")
    right = spark.createDataFrame(
        [(D1, 1), (D1, 2), (None, 3), (None, 4), (None, 5)], "wday date, band int"
    )
    pairs = pair_by_day(left, right, "day", "wday")
    assert pairs.count() == 8
    plain = left.join(right, left["day"] == right["wday"])
    assert plain.count() == 2


def test_pairing_without_broadcast_gives_same_rows(spark):
    left = spark.createDataFrame([(D1, "a"), (None, "c"), (None, "d")], "day date, ride string")
    right = spark.createDataFrame([(D1, 1), (None, 3), (None, 4)], "wday date, band int")
    want = normalized(tuple(r) for r in pair_by_day(left, right, "day", "wday").collect())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert normalized(tuple(r) for r in pair_by_day(left, right, "day", "wday").collect()) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def _brute_top(rows, k):
    out = []
    groups: dict = {}
    for g, key, v in rows:
        groups.setdefault(g, []).append((key, v))
    for g, items in groups.items():
        for key, v in items:
            if v is None:
                continue
            rank = 1 + sum(1 for _, w in items if w is not None and w > v)
            if rank <= k:
                out.append((g, key, v, rank))
    return normalized(out)


def test_top_k_keeps_ties_at_the_cut(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, 1, 2]), f"k{i}", rng.choice([None, 1, 2, 2, 3, 5])) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, key string, v int")
    for k in (1, 3, 10):
        got = top_k_with_ties(df, "v", k, group_cols=("g",)).select("g", "key", "v", "rank")
        assert normalized(tuple(r) for r in got.collect()) == _brute_top(rows, k)
    flat = [(0, key, v) for _, key, v in rows]
    got = top_k_with_ties(df.select("key", "v"), "v", 2).select(F.lit(0), "key", "v", "rank")
    assert normalized(tuple(r) for r in got.collect()) == _brute_top(flat, 2)


def test_top_k_plan_limits_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    plan = top_k_with_ties(df, "v", 3, group_cols=("g",))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_dedup_keeps_first_arrival_and_null_keys(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [
        ("a", None, t + dt.timedelta(days=2)),
        ("a", None, t),
        ("a", "", t + dt.timedelta(days=1)),
        ("A", None, t + dt.timedelta(days=3)),
        (None, None, t),
        (None, None, t),
    ]
    df = spark.createDataFrame(rows, "x string, y string, ts timestamp_ntz")
    got = normalized(tuple(r) for r in first_arrivals(df, ["x", "y"], "ts").collect())
    assert got == normalized([("a", None, t), ("a", "", t + dt.timedelta(days=1)), ("A", None, t + dt.timedelta(days=3)), (None, None, t)])
    dups = normalized(tuple(r) for r in duplicate_groups(df, ["x", "y"], "ts").collect())
    assert dups == normalized([("a", None, 2, t, t + dt.timedelta(days=2)), (None, None, 2, t, t)])


def _fields(line):
    inside, commas = False, 0
    for ch in line:
        if ch == '"':
            inside = not inside
        elif ch == "," and not inside:
            commas += 1
    return commas + 1


def test_landing_audit_counts_fields_outside_quotes(spark):
    from ridemart.plans.quality import RIDES_HEADER, audit_landing_lines

    # Made-up landing lines: quoted commas, escaped quotes, an unclosed quote,
    # a short line, a long line, and a second file with a wrong header.
    lines = [
        ("landing/rides/a.csv", 1, RIDES_HEADER),
        ("landing/rides/a.csv", 2, '1/1/2020,9:00:00 AM," 1 Oak St, NH",,K1,123456789'),
        ("landing/rides/a.csv", 3, '1/1/2020,"say ""hi"", ok",x,y,K1,1'),
        ("landing/rides/a.csv", 4, "1/1/2020,9:00"),
        ("landing/rides/a.csv", 5, "a,b,c,d,e,f,g,h"),
        ("landing/rides/a.csv", 6, '1/1/2020,"open, quote,x,y,z'),
        ("landing/rides/b.csv", 1, "DATE,TIME"),
        ("landing/rides/b.csv", 2, "1,2,3"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {r["file_name"]: r for r in audit_landing_lines(df).collect()}
    for name in ("landing/rides/a.csv", "landing/rides/b.csv"):
        own = [(n, l) for f, n, l in lines if f == name]
        width = _fields(own[0][1])
        data = [_fields(l) for n, l in own[1:]]
        row = got[name]
        assert row["header_fields"] == width
        assert row["data_lines"] == len(data)
        assert row["short_lines"] == sum(1 for w in data if w < width)
        assert row["long_lines"] == sum(1 for w in data if w > width)
    assert got["landing/rides/a.csv"]["expected_header"] is True
    assert got["landing/rides/b.csv"]["expected_header"] is False
