"""Streaming jobs over arriving ride records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructType

from ridemart.functions import parse_us_date
from ridemart.operators.headers import normalize_headers
from ridemart.plans.common import weather_band, weather_day
from ridemart.sources.tables import RIDE_FEED_COLUMNS

ARRIVAL_COLUMN = "received_at"
# Stored with each record that the de-duplication emits.
ARRIVAL_DAY = "arrival_day"


def ride_stream(
    spark: SparkSession,
    source: str,
    schema: StructType | str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving under ``source`` as a stream.

    Without ``schema`` it is taken from the files already there.  Files are
    picked up in arrival order; ``max_files_per_trigger`` bounds a batch.
    """
    if schema is None:
        schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if trigger is None:
        query.awaitTermination()
    return query


def land_rides_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    schema=None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every arriving record unchanged (names cleaned of white space) to ``target``.

    The file sink commits each batch in its own log, so a restart never
    leaves a partial or repeated batch visible to readers of ``target``.
    """
    rides = normalize_headers(ride_stream(spark, source, schema))
    writer = rides.writeStream.format("parquet").option("path", target).outputMode("append")
    return _start(writer, checkpoint, trigger)


def late_rides_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_lateness_days: int = 2,
    schema=None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Route records that arrive more than ``max_lateness_days`` after their pickup day.

    Stateless: each batch appends its late rows, with ``lateness_days``.
    """
    rides = ride_stream(spark, source, schema)
    lateness = F.datediff(F.to_date(F.col(ARRIVAL_COLUMN)), parse_us_date(F.col("pickup_date")))
    late = rides.withColumn("lateness_days", lateness.cast("int")).where(
        F.col("lateness_days") > F.lit(max_lateness_days)
    )
    writer = late.writeStream.format("parquet").option("path", target).outputMode("append")
    return _start(writer, checkpoint, trigger)


VERSIONS_KEPT = 3


def _folder(spark: SparkSession, path: str):
    """Hadoop's file system and path object for a folder, wherever it is stored."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def _complete_batches(spark: SparkSession, target: str) -> list[int]:
    """Numbers of the batches whose write to ``target`` has ended."""
    files, done = _folder(spark, f"{target}/batch_id=*/_SUCCESS")
    found = files.globStatus(done) or []
    return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in found)


def _versioned_sink(target: str):
    """A batch writer that stores each batch as a new version of the whole table.

    A retried batch replaces its own version.  Of the versions written by this
    writer the last few stay, for readers that are still at work on them.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        written.append(batch_id)
        while len(written) > VERSIONS_KEPT:
            files, old = _folder(batch.sparkSession, f"{target}/batch_id={written.pop(0)}")
            files.delete(old, True)

    return write


def latest_table(spark: SparkSession, target: str) -> DataFrame:
    """The table as of the last batch that a versioned sink has written completely."""
    return spark.read.parquet(f"{target}/batch_id={_complete_batches(spark, target)[-1]}")


def arrival_day_counts_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    schema=None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Records per arrival day, and how many lack a usable pickup day.

    State is one row per arrival day, so it is kept for good and a record
    counts however late its file comes.  Each batch stores all days as a new
    version, read with :func:`latest_table`.
    """
    counts = (
        ride_stream(spark, source, schema)
        .groupBy(F.to_date(F.col(ARRIVAL_COLUMN)).alias("arrival_day"))
        .agg(
            F.count(F.lit(1)).alias("received"),
            F.count_if(parse_us_date(F.col("pickup_date")).isNull()).alias("undated"),
        )
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_versioned_sink(target))
    return _start(writer, checkpoint, trigger)


def humidity_mart_stream(
    spark: SparkSession,
    source: str,
    weather: DataFrame,
    target: str,
    checkpoint: str,
    schema=None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the rides-per-humidity-band mart current as records arrive.

    The stream keeps one running count per ride day (state grows with the
    calendar, not with the rides); every batch joins those counts to the
    weather table and stores the complete mart as a new version, read with
    :func:`latest_table`.  Late records simply add to their day's count.
    """
    rides = ride_stream(spark, source, schema)
    per_day = rides.groupBy(parse_us_date(F.col("pickup_date")).alias("_ride_day")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    wx = weather.select(weather_day().alias("_weather_day"), weather_band().alias("humidity_range"))
    store = _versioned_sink(target)

    def write(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.join(wx, batch["_ride_day"].eqNullSafe(wx["_weather_day"]), "inner")
        mart = pairs.groupBy("humidity_range").agg(F.sum("_n").cast("long").alias("count"))
        store(mart, batch_id)

    writer = per_day.writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, trigger)


def _new_arrivals(batch: DataFrame, earlier: DataFrame | None, memory: Column) -> DataFrame:
    """The first copy of each record in ``batch`` that no emitted copy is close to in time."""
    copies = batch.withColumn("_is_new", F.lit(True))
    if earlier is not None:
        copies = copies.union(earlier.select(*batch.columns, F.lit(False)))
    is_new, arrival = F.col("_is_new"), F.col(ARRIVAL_COLUMN)
    records = copies.groupBy(*RIDE_FEED_COLUMNS).agg(
        F.sort_array(F.collect_set(F.when(is_new, arrival))).alias("_times"),
        F.collect_set(F.when(~is_new, arrival)).alias("_emitted"),
    )

    def add(emitted: Column, time: Column) -> Column:
        close = F.exists(emitted, lambda e: (time <= e + memory) & (e <= time + memory))
        return F.when(close, emitted).otherwise(F.concat(emitted, F.array(time)))

    fresh = F.array_except(F.aggregate("_times", F.col("_emitted"), add), F.col("_emitted"))
    return records.select(*RIDE_FEED_COLUMNS, F.explode(fresh).alias(ARRIVAL_COLUMN))


def _emitted_near(batch: DataFrame, target: str, memory: Column) -> DataFrame:
    """The records in ``target`` that were emitted within ``memory`` of the arrival times in ``batch``.

    Files whose days all lie outside are skipped by their statistics, which
    Spark does not use for times without a zone.  The days reach two further
    on each side, as the session's time zone may have changed since.  Files
    stored without the day are read.
    """
    stored = StructType([*batch.schema]).add(ARRIVAL_DAY, DateType()).add("batch_id", LongType())
    first, last = batch.agg(F.min(ARRIVAL_COLUMN), F.max(ARRIVAL_COLUMN)).first()
    start, end = F.lit(first) - memory, F.lit(last) + memory
    day = F.col(ARRIVAL_DAY)
    days = day.isNull() | day.between(F.date_sub(start, 2), F.date_add(end, 2))
    return batch.sparkSession.read.schema(stored).parquet(target).filter(days & F.col(ARRIVAL_COLUMN).between(start, end))


def dedup_rides_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    memory_days: int = 30,
    schema=None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Drop re-delivered records, remembering each record for ``memory_days`` after it was emitted.

    A record (the six feed columns, NULL equal to NULL) is emitted unless a
    copy was emitted within ``memory_days`` of its arrival time; a copy
    arriving later than that is emitted again.  A record without a copy is
    kept however late its file comes.  The emitted table itself is the
    memory: each batch looks up only the days around its own arrival times,
    and a retried batch replaces its own part.  Read the result with
    :func:`deduplicated_rides`.
    """
    rides = ride_stream(spark, source, schema, max_files_per_trigger)
    memory = F.make_dt_interval(hours=F.lit(24 * int(memory_days)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*RIDE_FEED_COLUMNS, ARRIVAL_COLUMN)
        earlier = None
        if any(b < batch_id for b in _complete_batches(batch.sparkSession, target)):
            earlier = _emitted_near(batch, target, memory).filter(F.col("batch_id") < batch_id)
        fresh = _new_arrivals(batch, earlier, memory).withColumn(ARRIVAL_DAY, F.to_date(ARRIVAL_COLUMN))
        fresh.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return _start(rides.writeStream.foreachBatch(write), checkpoint, trigger)


def deduplicated_rides(spark: SparkSession, target: str) -> DataFrame:
    """All records that :func:`dedup_rides_stream` has emitted."""
    return spark.read.parquet(target).drop("batch_id", ARRIVAL_DAY)
