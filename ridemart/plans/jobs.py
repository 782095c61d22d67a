"""The daily pipeline: ingest, transform and mart jobs over dated snapshots.

```
rides CSV   -> ingest -> ingest/uberdata/<run_date>    -> transform -> transform/uberdata/<run_date>    -+
weather CSV -> ingest -> ingest/weatherdata/<run_date> -> transform -> transform/weatherdata/<run_date> -+-> mart
                                                       datamart/uberridesbyhumidity/<run_date> (one CSV) <-+
```

Every stage reads and writes whole snapshots of one run date; a rerun
replaces that date's snapshots and leaves other dates alone, so the job can
be repeated or restarted after a failure at any point.  All stages run in
one Spark session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.operators.enrich import transform_for
from ridemart.operators.headers import clean_header_names, normalize_headers
from ridemart.plans import _sql as q
from ridemart.plans.common import rides_table, weather_table
from ridemart.plans.mart import export_mart, humidity_mart, today_run_date
from ridemart.sources.export import read_single_csv, write_single_csv
from ridemart.sources.feeds import read_csv_feed
from ridemart.sources.lake import new_run_root
from ridemart.sources.snapshots import (
    read_snapshot,
    snapshot_path,
    validate_run_date,
    write_snapshot,
)
from ridemart.sources.tables import BASES, RIDES, WEATHER, load_table, write_new_parquet

RIDES_DATASET = "uberdata"
WEATHER_DATASET = "weatherdata"
# Header of the rides feed; further columns of a file are cut off.
RIDES_FEED_HEADER = ["DATE", "TIME", "PICK UP ADDRESS", "DROP OFF ADDRESS", "BASE", "DISPATCH NO"]


def ingest_feed(
    spark: SparkSession,
    source,
    lake_root: str,
    dataset: str,
    run_date: str,
    names: list[str] | None = None,
) -> DataFrame:
    """Land the CSV files under ``source`` as the ingest snapshot of ``dataset``.

    Columns are strings named by ``names`` or the header, with white space
    replaced by ``_``.  Returns the snapshot as read back.
    """
    snapshot_path(lake_root, "ingest", dataset, run_date)
    landed = normalize_headers(read_csv_feed(spark, source, names=names))
    write_snapshot(landed, lake_root, "ingest", dataset, run_date)
    return read_snapshot(spark, lake_root, "ingest", dataset, run_date)


def ingest_rides_feed(spark: SparkSession, source, lake_root: str, run_date: str) -> DataFrame:
    """Land the delivered rides CSV files: six string columns, one row per data line."""
    return ingest_feed(spark, source, lake_root, RIDES_DATASET, run_date, names=RIDES_FEED_HEADER)


def ingest_weather_feed(spark: SparkSession, source, lake_root: str, run_date: str) -> DataFrame:
    """Land the weather CSV, keeping both columns that share the header ``wind_high``."""
    return ingest_feed(spark, source, lake_root, WEATHER_DATASET, run_date)


def transform_table(
    df: DataFrame, lake_root: str, dataset: str, run_date: str
) -> DataFrame:
    """Enrich ``df`` with the transform registered for ``dataset`` and store the snapshot."""
    transform = transform_for(dataset)
    snapshot_path(lake_root, "transform", dataset, run_date)
    write_snapshot(df.transform(transform), lake_root, "transform", dataset, run_date)
    return read_snapshot(df.sparkSession, lake_root, "transform", dataset, run_date)


def transform_snapshot(spark: SparkSession, lake_root: str, dataset: str, run_date: str) -> DataFrame:
    """Enrich the ingest snapshot of ``dataset`` into its transform snapshot."""
    transform_for(dataset)
    source = read_snapshot(spark, lake_root, "ingest", dataset, run_date)
    return transform_table(source, lake_root, dataset, run_date)


def mart_from_snapshots(spark: SparkSession, lake_root: str, run_date: str) -> DataFrame:
    """Rides per humidity band from the two transform snapshots, exported as one CSV."""
    rides = read_snapshot(spark, lake_root, "transform", RIDES_DATASET, run_date)
    weather = read_snapshot(spark, lake_root, "transform", WEATHER_DATASET, run_date)
    return export_mart(humidity_mart(rides, weather, ride_day_col="DATE"), lake_root, run_date)


def daily_refresh(
    spark: SparkSession,
    rides_source,
    weather_source,
    lake_root: str,
    run_date: str,
) -> DataFrame:
    """Rebuild all five snapshots of ``run_date`` from the landing files; return the mart.

    Arguments are validated before anything is written.  Each snapshot is
    replaced whole, so running the job again - also after it was stopped
    part-way - leaves exactly what one clean run leaves.
    """
    validate_run_date(run_date)
    for dataset in (RIDES_DATASET, WEATHER_DATASET):
        transform_for(dataset)
        for layer in ("ingest", "transform"):
            snapshot_path(lake_root, layer, dataset, run_date)
    ingest_rides_feed(spark, rides_source, lake_root, run_date)
    ingest_weather_feed(spark, weather_source, lake_root, run_date)
    transform_snapshot(spark, lake_root, RIDES_DATASET, run_date)
    transform_snapshot(spark, lake_root, WEATHER_DATASET, run_date)
    return mart_from_snapshots(spark, lake_root, run_date)


# Reports over the feed tables that exercise the same stages.


def scan_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rides table as stored, read with its own schema."""
    return rides_table(spark, tables_dir)


def enriched_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rides table with the day parsed in place and ``dayofweek`` appended (not stored)."""
    return transform_for(RIDES_DATASET)(rides_table(spark, tables_dir))


def enriched_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather with the day parsed, ``dayofweek`` and ``humidity_range`` (not stored)."""
    return transform_for(WEATHER_DATASET)(weather_table(spark, tables_dir))


def transform_rides(
    spark: SparkSession, tables_dir: str, run_date: str | None = None, lake_root: str | None = None
) -> DataFrame:
    """Enrich the rides table (parsed day, weekday name) into its transform snapshot."""
    run_date = validate_run_date(run_date or today_run_date())
    root = lake_root or new_run_root(spark, "transform")
    return transform_table(rides_table(spark, tables_dir), root, RIDES_DATASET, run_date)


def transform_weather(
    spark: SparkSession, tables_dir: str, run_date: str | None = None, lake_root: str | None = None
) -> DataFrame:
    """Enrich daily weather (parsed day, weekday, humidity band) into its transform snapshot."""
    run_date = validate_run_date(run_date or today_run_date())
    root = lake_root or new_run_root(spark, "transform")
    return transform_table(weather_table(spark, tables_dir), root, WEATHER_DATASET, run_date)


def transform_by_dataset(
    spark: SparkSession,
    tables_dir: str,
    datasets: tuple[tuple[str, str], ...] = ((RIDES_DATASET, RIDES), (WEATHER_DATASET, WEATHER)),
) -> DataFrame:
    """Each table enriched by the transform its dataset id selects: ``(dataset, day, dayofweek)``.

    Every id is checked before any table is read.
    """
    transforms = [(dataset, table, transform_for(dataset)) for dataset, table in datasets]
    parts = []
    for dataset, table, transform in transforms:
        enriched = load_table(spark, tables_dir, table).transform(transform)
        day = next(c for c in ("pickup_date", "DATE", "date") if c in enriched.columns)
        parts.append(
            enriched.select(F.lit(dataset).alias("dataset"), F.col(day).alias("day"), "dayofweek")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def header_names(
    spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = (RIDES, WEATHER, BASES)
) -> DataFrame:
    """Every column name of the feed tables beside its cleaned form.

    Reads only the tables' schemas.  Fails, naming the columns, when two
    names of one table would become equal.
    """
    rows = []
    for table in tables:
        names = load_table(spark, tables_dir, table).columns
        for position, (name_in, name_out) in enumerate(zip(names, clean_header_names(names))):
            rows.append((table, position, name_in, name_out))
    return spark.createDataFrame(
        rows, "table_name string, position int, name_in string, name_out string"
    )


def parquet_landing(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Land the rides table in a new Parquet folder and read it back; never overwrite."""
    target = target or new_run_root(spark, "landing") + "/rides"
    return write_new_parquet(rides_table(spark, tables_dir), target)


def csv_single_file_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rides per base value as stored, exported as one CSV file and read back."""
    target = target or new_run_root(spark, "export") + "/rides_by_base"
    counts = rides_table(spark, tables_dir).groupBy("base").agg(F.count(F.lit(1)).alias("count"))
    write_single_csv(counts, target)
    return read_single_csv(spark, target, "base STRING, count BIGINT")


def _received_before(df: DataFrame, run_date: str):
    day = validate_run_date(run_date)
    stamp = f"{day[:4]}-{day[4:6]}-{day[6:]} 00:00:00"
    return F.col("received_at") < F.lit(stamp).cast(df.schema["received_at"].dataType)


def dated_snapshot_read(
    spark: SparkSession,
    tables_dir: str,
    lake_root: str | None = None,
    run_dates: tuple[str, str] = ("20180101", "20190101"),
) -> DataFrame:
    """Store rides received before each run date as that date's snapshot; read the first only."""
    root = lake_root or new_run_root(spark, "snapshots")
    rides = rides_table(spark, tables_dir)
    for run_date in run_dates:
        write_snapshot(rides.where(_received_before(rides, run_date)), root, "ingest", RIDES_DATASET, run_date)
    return read_snapshot(spark, root, "ingest", RIDES_DATASET, run_dates[0])


def snapshot_overwrite(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Reruns replace a snapshot whole: a smaller rerun and an empty rerun, read back.

    20180101 and 20190101 are stored, then 20190101 is rerun with the rows
    received before 20170201 and 20180101 with no rows.  Both snapshots are
    returned with their run date first.
    """
    root = lake_root or new_run_root(spark, "snapshots")
    rides = rides_table(spark, tables_dir)
    for run_date in ("20180101", "20190101"):
        write_snapshot(rides.where(_received_before(rides, run_date)), root, "ingest", RIDES_DATASET, run_date)
    write_snapshot(rides.where(_received_before(rides, "20170201")), root, "ingest", RIDES_DATASET, "20190101")
    write_snapshot(rides.where(F.lit(False)), root, "ingest", RIDES_DATASET, "20180101")
    parts = [
        read_snapshot(spark, root, "ingest", RIDES_DATASET, run_date).select(
            F.lit(run_date).alias("run_date"), *rides.columns
        )
        for run_date in ("20180101", "20190101")
    ]
    return parts[0].unionByName(parts[1])


_RIDE_REST = "pickup_time, pickup_address, dropoff_address, base, dispatch_no, received_at"
_WEATHER_REST = (
    "temp_high, temp_avg, temp_low, dp_high, dp_avg, dp_low, hum_high, hum_avg, hum_low, "
    "vis_high, vis_avg, vis_low, wind_high13, wind_avg, wind_high15, precip_sum"
)
TRANSFORM_RIDES_SQL = (
    f"SELECT {q.us_date('pickup_date')} AS pickup_date, {_RIDE_REST}, "
    f"{q.weekday(q.us_date('pickup_date'))} AS dayofweek FROM trip_pickups"
)
TRANSFORM_WEATHER_SQL = (
    f"SELECT {q.compact_date('date')} AS date, {_WEATHER_REST}, "
    f"{q.weekday(q.compact_date('date'))} AS dayofweek, {q.humidity('hum_avg')} AS humidity_range "
    "FROM weather_obs"
)
TRANSFORM_BY_DATASET_SQL = (
    f"SELECT 'uberdata' AS dataset, {q.us_date('pickup_date')} AS day, "
    f"{q.weekday(q.us_date('pickup_date'))} AS dayofweek FROM trip_pickups UNION ALL "
    f"SELECT 'weatherdata', {q.compact_date('date')}, {q.weekday(q.compact_date('date'))} FROM weather_obs"
)
HEADER_NAMES_SQL = (
    "SELECT table_name, CAST(ordinal_position - 1 AS INTEGER) AS position, column_name AS name_in, "
    f"regexp_replace(column_name, '{q.WS}', '_', 'g') AS name_out FROM information_schema.columns "
    "WHERE table_name IN ('trip_pickups', 'weather_obs', 'dispatch_bases')"
)
PARQUET_LANDING_SQL = "SELECT * FROM trip_pickups"
CSV_SINGLE_FILE_EXPORT_SQL = 'SELECT base, count(*) AS "count" FROM trip_pickups GROUP BY 1'
DATED_SNAPSHOT_READ_SQL = "SELECT * FROM trip_pickups WHERE received_at < TIMESTAMP '2018-01-01 00:00:00'"
SNAPSHOT_OVERWRITE_SQL = (
    "SELECT '20190101' AS run_date, * FROM trip_pickups "
    "WHERE received_at < TIMESTAMP '2017-02-01 00:00:00'"
)
