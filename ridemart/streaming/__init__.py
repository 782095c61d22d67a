"""Structured Streaming versions of the landing and mart jobs.

Ride records arrive as Parquet files in a landing folder.  Each job reads
that folder as a stream, keeps its progress (and any state) in a checkpoint
folder, and can be stopped and restarted any number of times: a restart
resumes after the last committed batch, and every sink is idempotent per
batch, so no row is lost or written twice.

The jobs run with ``trigger(availableNow=True)`` by default - process what
has arrived, then stop - which suits a scheduled run; pass another trigger
for a continuously running query.
"""

from ridemart.streaming.rides import (
    arrival_day_counts_stream,
    dedup_rides_stream,
    deduplicated_rides,
    humidity_mart_stream,
    land_rides_stream,
    late_rides_stream,
    latest_table,
    ride_stream,
)

__all__ = [
    "arrival_day_counts_stream",
    "dedup_rides_stream",
    "deduplicated_rides",
    "humidity_mart_stream",
    "land_rides_stream",
    "late_rides_stream",
    "latest_table",
    "ride_stream",
]
