"""Named Parquet tables in a folder, and landing a table in a new folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Feed tables this library reads.
RIDES = "trip_pickups"
WEATHER = "weather_obs"
BASES = "dispatch_bases"
FEED_LINES = "feed_lines"

# The six fields of the rides feed, in delivery order, as stored in the rides table.
RIDE_FEED_COLUMNS = (
    "pickup_date",
    "pickup_time",
    "pickup_address",
    "dropoff_address",
    "base",
    "dispatch_no",
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet dataset per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its stored schema."""
    return spark.read.parquet(table_path(folder, name))


def write_new_parquet(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` unpartitioned as Parquet to a folder that must not exist yet.

    An existing ``target`` raises Spark's path-already-exists error and is
    left untouched.  Returns the table read back from ``target`` alone.
    """
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)
