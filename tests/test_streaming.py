"""Streaming jobs restarted between arriving batches, against brute-force results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ridemart import streaming
from ridemart.plans.common import count_pairs, weather_band
from ridemart.streaming import rides
from tests.oracle import normalized

SCHEMA = (
    "pickup_date string, pickup_time string, pickup_address string, dropoff_address string, "
    "base string, dispatch_no string, received_at timestamp_ntz"
)
T0 = dt.datetime(2018, 1, 1, 8, 0, 0)


def _ride(day, hours, addr="1 Main St, NH", base="K1", no="000000001"):
    return (day, "9:00:00 AM", addr, None, base, no, T0 + dt.timedelta(hours=hours))


# Made-up arrivals: repeats, re-sends 10 and 40 days later, bad dates, a late row,
# and arrivals late in the evening (22:00, 23:00).
CHUNKS = [
    [
        _ride("1/1/2018", 0),
        _ride("1/1/2018", 0),
        _ride("1/1/2018", 5, no="000000002"),
        _ride("n/a", 6, base=None),
        _ride(None, 7),
        _ride("1/1/2018", 14, no="000000003"),
    ],
    [
        _ride("1/1/2018", 24 * 10),
        _ride("12/20/2017", 24 * 10 + 1, addr=None),
        _ride("1/11/2018", 24 * 10 + 2),
        _ride("1/11/2018", 24 * 10 + 15, no="000000004"),
    ],
    [
        _ride("1/1/2018", 24 * 41),
        _ride("1/1/2018", 24 * 41),
        _ride("2/10/2018", 24 * 41 + 3, no="000000002"),
    ],
]


def _all_rows():
    return [r for chunk in CHUNKS for r in chunk]


def _run_in_chunks(spark, scratch, start):
    source = os.path.join(scratch, "arrivals")
    for chunk in CHUNKS:
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        start(source)
    return source


def test_land_stream_keeps_every_row_once(spark, scratch):
    target = os.path.join(scratch, "landed")
    cp = os.path.join(scratch, "cp")
    _run_in_chunks(spark, scratch, lambda src: streaming.land_rides_stream(spark, src, target, cp))
    # A further restart with nothing new must not write anything twice.
    streaming.land_rides_stream(spark, os.path.join(scratch, "arrivals"), target, cp)
    got = normalized(tuple(r) for r in spark.read.parquet(target).collect())
    assert got == normalized(_all_rows())


def test_late_rows_stream(spark, scratch):
    target = os.path.join(scratch, "late")
    cp = os.path.join(scratch, "cp")
    _run_in_chunks(spark, scratch, lambda src: streaming.late_rides_stream(spark, src, target, cp))
    got = sorted((r["pickup_date"], r["lateness_days"]) for r in spark.read.parquet(target).collect())
    assert got == sorted([("1/1/2018", 10), ("12/20/2017", 22), ("1/1/2018", 41), ("1/1/2018", 41)])


def test_arrival_day_counts_stream(spark, scratch):
    target = os.path.join(scratch, "arrivals_out")
    cp = os.path.join(scratch, "cp")
    _run_in_chunks(spark, scratch, lambda src: streaming.arrival_day_counts_stream(spark, src, target, cp))
    got = sorted(tuple(r) for r in streaming.latest_table(spark, target).collect())
    want: dict = {}
    for r in _all_rows():
        day = r[6].date()
        rec, und = want.get(day, (0, 0))
        want[day] = (rec + 1, und + (1 if r[0] in ("n/a", None) else 0))
    assert got == sorted((d, a, b) for d, (a, b) in want.items())


def test_humidity_mart_stream_equals_batch(spark, scratch):
    weather = spark.createDataFrame(
        [("20180101", "74.9"), ("20180101", "74.9"), ("20180111", "45"), ("unknown", "M")],
        "date string, hum_avg string",
    )
    target = os.path.join(scratch, "mart")
    cp = os.path.join(scratch, "cp")
    _run_in_chunks(
        spark, scratch, lambda src: streaming.humidity_mart_stream(spark, src, weather, target, cp)
    )
    got = normalized(tuple(r) for r in streaming.latest_table(spark, target).collect())
    batch = count_pairs(
        spark.createDataFrame(_all_rows(), SCHEMA), weather, weather_dims={"humidity_range": weather_band()}
    )
    assert got == normalized(tuple(r) for r in batch.collect())
    assert (70, 14) in got and (None, 2) in got


def _brute_force_dedup(rows, memory=dt.timedelta(days=30)):
    last: dict = {}
    out = []
    for r in sorted(rows, key=lambda r: r[6]):
        key = r[:6]
        if key not in last or r[6] - last[key] > memory:
            out.append(r)
            last[key] = r[6]
    return normalized(out)


def test_dedup_stream_matches_brute_force(spark, scratch):
    target = os.path.join(scratch, "dedup")
    cp = os.path.join(scratch, "cp")
    _run_in_chunks(spark, scratch, lambda src: streaming.dedup_rides_stream(spark, src, target, cp))
    got = normalized(tuple(r) for r in streaming.deduplicated_rides(spark, target).collect())
    want = _brute_force_dedup(_all_rows())
    assert got == want
    # The 10-day re-send is dropped, the 41-day one emitted again, once.
    assert sum(1 for r in got if r[0] == "1/1/2018" and r[5] == "000000001") == 2


def test_arrival_days_do_not_depend_on_the_session_time_zone(spark, scratch):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        test_arrival_day_counts_stream(spark, scratch)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_dedup_does_not_depend_on_the_session_time_zone(spark, scratch):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        test_dedup_stream_matches_brute_force(spark, scratch)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def _arrivals(spark, folder, rows):
    """Append one delivery; rows are (dispatch_no, arrival time)."""
    full = [("1/1/2018", "1:00:00 AM", None, None, "K1", number, at) for number, at in rows]
    spark.createDataFrame(full, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_arrival_days_count_files_that_come_days_late(spark, scratch):
    source, target, cp = (os.path.join(scratch, x) for x in ("in", "out", "cp"))
    day = dt.datetime(2018, 1, 1, 12)
    for number, at in enumerate([day, day + dt.timedelta(days=10), day, day + dt.timedelta(days=10), day]):
        _arrivals(spark, source, [(str(number), at)])
        streaming.arrival_day_counts_stream(spark, source, target, cp)
    got = {r["arrival_day"].day: r["received"] for r in streaming.latest_table(spark, target).collect()}
    assert got == {1: 3, 11: 2}


def test_dedup_keeps_late_records_and_tells_microseconds_apart(spark, scratch):
    source, target, cp = (os.path.join(scratch, x) for x in ("in", "out", "cp"))
    t = dt.datetime(2018, 3, 1, 12)
    tick = dt.timedelta(microseconds=300)
    month = dt.timedelta(days=30)
    _arrivals(spark, source, [("a", t + tick), ("a", t), ("b", t)])
    streaming.dedup_rides_stream(spark, source, target, cp)
    _arrivals(spark, source, [("late", t - dt.timedelta(days=9)), ("a", t + month), ("b", t + month + tick)])
    streaming.dedup_rides_stream(spark, source, target, cp)
    got = sorted((r["dispatch_no"], r["received_at"]) for r in streaming.deduplicated_rides(spark, target).collect())
    assert got == [("a", t), ("b", t), ("b", t + month + tick), ("late", t - dt.timedelta(days=9))]


def _scanned_rows(df):
    """Rows that the scan below ``df`` hands on when it runs."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while not node.children().isEmpty():
        node = node.children().head()
    return node.metrics().apply("numOutputRows").value()


def test_dedup_reads_only_emitted_files_near_the_new_arrivals(spark, scratch, monkeypatch):
    source, target, cp = (os.path.join(scratch, x) for x in ("in", "out", "cp"))
    looked_up = []
    new_arrivals = rides._new_arrivals
    monkeypatch.setattr(rides, "_new_arrivals", lambda b, earlier, m: looked_up.append(earlier) or new_arrivals(b, earlier, m))
    t = dt.datetime(2018, 3, 1, 12)
    year, day = dt.timedelta(days=365), dt.timedelta(days=1)
    for delivery in ([("a", t), ("b", t), ("c", t)], [("a", t + year), ("b", t + year)], [("a", t + year + day)]):
        _arrivals(spark, source, delivery)
        streaming.dedup_rides_stream(spark, source, target, cp)
    assert looked_up[0] is None
    assert [_scanned_rows(earlier) for earlier in looked_up[1:]] == [0, 2]
    assert streaming.deduplicated_rides(spark, target).count() == 5


def test_dedup_remembers_records_stored_without_their_day(spark, scratch):
    source, target, cp = (os.path.join(scratch, x) for x in ("in", "out", "cp"))
    t = dt.datetime(2018, 3, 1, 12)
    _arrivals(spark, source, [("a", t), (None, t)])
    streaming.dedup_rides_stream(spark, source, target, cp)
    emitted = streaming.deduplicated_rides(spark, target).collect()
    spark.createDataFrame(emitted, SCHEMA).write.mode("overwrite").parquet(f"{target}/batch_id=0")
    _arrivals(spark, source, [("a", t + dt.timedelta(days=9)), (None, t + dt.timedelta(days=9)), ("b", t)])
    streaming.dedup_rides_stream(spark, source, target, cp)
    got = {(r["dispatch_no"], r["received_at"]) for r in streaming.deduplicated_rides(spark, target).collect()}
    assert got == {("a", t), (None, t), ("b", t)}


def test_dedup_moves_new_and_emitted_records_once(spark):
    batch = spark.createDataFrame(
        [_ride(None, 0), _ride("a", 0), _ride("a", 0), _ride("a", 24 * 40), _ride("b", 24 * 61), _ride("b", 24 * 10)], SCHEMA
    )
    earlier = spark.createDataFrame([_ride(None, 24 * 9), _ride("b", 24 * 20), _ride("c", 0)], SCHEMA)
    fresh = rides._new_arrivals(batch, earlier, F.make_dt_interval(hours=F.lit(24 * 30)))
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    assert normalized(tuple(r) for r in fresh.collect()) == normalized([_ride("a", 0), _ride("a", 24 * 40), _ride("b", 24 * 61)])
