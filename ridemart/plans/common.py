"""Shared building blocks of the reports: days, weather keys and pair counts.

Most reports count pairs of a ride and a weather row of the same day.  They
are computed without materializing the pairs: rides are first counted per
distinct day text (and per any ride-side dimension) with a partial aggregate
in every task, which shrinks billions of rows to a few thousand before the
shuffle; only then is the day parsed, once per text.  The counts are joined
to the broadcast weather rows and summed.  A day reported twice therefore
counts its rides twice, and the NULL day matches the NULL weather day,
exactly as joining the rows would.

Catalyst pushes filters on grouping keys, inferred NOT NULL filters of
equi-joins, and semi or anti joins below an aggregate.  Any of those on the
parsed day would move the parse back onto every ride, so day matches here
are null-safe and filters on the day are written against aggregate results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions import humidity_band, parse_compact_date, parse_us_date
from ridemart.operators.join import pair_by_day
from ridemart.sources.tables import BASES, FEED_LINES, RIDES, WEATHER, load_table


def rides_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rides feed table: one row per pickup record received."""
    return load_table(spark, tables_dir, RIDES)


def weather_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather observations, every measure a string as delivered."""
    return load_table(spark, tables_dir, WEATHER)


def bases_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry of dispatch bases."""
    return load_table(spark, tables_dir, BASES)


def feed_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing files as lines: ``file_name``, ``line_no`` and ``line``."""
    return load_table(spark, tables_dir, FEED_LINES)


def ride_day() -> Column:
    """Ride day of a rides-table row."""
    return parse_us_date(F.col("pickup_date"))


def weather_day() -> Column:
    """Weather day of a weather row."""
    return parse_compact_date(F.col("date"))


def weather_band() -> Column:
    """Humidity band of a weather row."""
    return humidity_band(F.col("hum_avg"))


def count_pairs(
    rides: DataFrame,
    weather: DataFrame,
    ride_dims: dict[str, Column] | None = None,
    weather_dims: dict[str, Column] | None = None,
    ride_day_expr: Column | None = None,
    weather_day_expr: Column | None = None,
    count_col: str = "count",
    pre_aggregate: bool = True,
    weights: Column | None = None,
    raw_columns: list | None = None,
) -> DataFrame:
    """Count (ride, weather row) pairs of the same day, NULL day matching NULL day.

    Groups by the ride-side and weather-side dimensions given as
    ``{name: expression}``.  Rides are pre-aggregated per day and ride
    dimension before the join, so the join and the final aggregate see one
    row per day and dimension instead of one per ride.  Pass
    ``pre_aggregate=False`` when a ride dimension is nearly unique per ride,
    and ``weights`` when each input row already stands for several rides.

    With ``raw_columns`` (names, or cheap expressions with an alias), rides
    are first counted per distinct combination of them, and the day and ride
    dimensions (which must only read those columns) are computed once per
    combination instead of once per ride: the cost of parsing the day then
    follows the number of distinct texts, not the number of rides.
    """
    if raw_columns:
        rides = count_raw(rides, raw_columns)
        weights = F.col("_raw_n")
        pre_aggregate = False
    ride_dims = ride_dims or {}
    weather_dims = weather_dims or {}
    rday = ride_day() if ride_day_expr is None else ride_day_expr
    wday = weather_day() if weather_day_expr is None else weather_day_expr
    weight = F.lit(1).cast("long") if weights is None else weights.cast("long")
    keyed = rides.select(
        rday.alias("_ride_day"), *[c.alias(n) for n, c in ride_dims.items()], weight.alias("_w")
    )
    if pre_aggregate:
        keys = [c for c in keyed.columns if c != "_w"]
        daily = keyed.groupBy(*keys).agg(F.sum("_w").alias("_rides"))
    else:
        # High-cardinality ride dimensions gain nothing from a per-day
        # aggregate; each ride counts once and only the final aggregate shuffles.
        daily = keyed.withColumnRenamed("_w", "_rides")
    wx = weather.select(
        wday.alias("_weather_day"), *[c.alias(n) for n, c in weather_dims.items()]
    )
    joined = pair_by_day(daily, wx, "_ride_day", "_weather_day")
    return joined.groupBy(*ride_dims, *weather_dims).agg(
        F.sum("_rides").cast("long").alias(count_col)
    )


def count_raw(rides: DataFrame, raw_columns: list) -> DataFrame:
    """Rows per distinct combination of stored columns, as ``_raw_n``.

    The partial aggregate in each task collapses repeated texts before the
    shuffle, so a hot value (one base, one airport address) costs one row per
    task rather than one per ride.
    """
    return rides.groupBy(*raw_columns).agg(F.count(F.lit(1)).alias("_raw_n"))


def daily_ride_totals(rides: DataFrame, day_col: str = "pickup_date") -> DataFrame:
    """Rows per ride day (``ride_day``, ``rides``), the NULL day as one group.

    The day text is parsed once per distinct text after a first count.
    """
    texts = count_raw(rides, [day_col])
    return texts.groupBy(parse_us_date(F.col(day_col)).alias("ride_day")).agg(
        F.sum("_raw_n").cast("long").alias("rides")
    )
