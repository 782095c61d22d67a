"""The humidity mart and its splits.

The flagship report counts rides per humidity band of the ride's day.  The
splits (by weekday, base, hour, district, month, temperature, precipitation)
are the same pair count with one more dimension; all of them go through
:func:`ridemart.plans.common.count_pairs`, which never materializes the
pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions import (
    lenient_int_cast,
    month_start,
    normalize_code,
    pickup_district,
    pickup_hour,
    precip_class,
    ten_band,
    trim_space,
    weekday_name,
)
from ridemart.operators.enrich import enrich_rides, enrich_weather
from ridemart.operators.join import pair_by_day
from ridemart.operators.ranking import top_k_with_ties
from ridemart.plans import _sql as q
from ridemart.plans.common import (
    count_pairs,
    ride_day,
    rides_table,
    weather_band,
    weather_day,
    weather_table,
)
from ridemart.sources.export import read_single_csv, write_single_csv
from ridemart.sources.lake import new_run_root
from ridemart.sources.snapshots import snapshot_path, validate_run_date

MART_DATASET = "uberridesbyhumidity"
MART_SCHEMA = "humidity_range INT, count BIGINT"


def today_run_date() -> str:
    """Run date of a job started now (UTC), as ``yyyyMMdd``."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d")


def humidity_mart(
    rides: DataFrame,
    weather: DataFrame,
    ride_day_col: str,
    weather_day_col: str = "date",
    band_col: str = "humidity_range",
) -> DataFrame:
    """Pairs per humidity band from enriched rides and weather (days already parsed)."""
    return count_pairs(
        rides,
        weather,
        weather_dims={"humidity_range": F.col(band_col)},
        ride_day_expr=F.col(ride_day_col),
        weather_day_expr=F.col(weather_day_col),
    )


def export_mart(mart: DataFrame, root: str, run_date: str) -> DataFrame:
    """Write the mart as one CSV file under ``datamart/uberridesbyhumidity/<run_date>``.

    Returns the mart read back from that file.
    """
    folder = snapshot_path(root, "datamart", MART_DATASET, run_date)
    write_single_csv(mart, folder)
    return read_single_csv(mart.sparkSession, folder, MART_SCHEMA)


def rides_by_humidity_mart(
    spark: SparkSession,
    tables_dir: str,
    run_date: str | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """Rides per humidity band of the ride's day, exported as one CSV for ``run_date``."""
    run_date = validate_run_date(run_date or today_run_date())
    root = lake_root or new_run_root(spark, "mart")
    mart = count_pairs(
        rides_table(spark, tables_dir),
        weather_table(spark, tables_dir),
        weather_dims={"humidity_range": weather_band()},
        raw_columns=["pickup_date"],
    )
    return export_mart(mart, root, run_date)


def _split(
    spark, tables_dir, ride_dims=None, weather_dims=None, columns=None, pre_aggregate=True, raw=None
):
    out = count_pairs(
        rides_table(spark, tables_dir),
        weather_table(spark, tables_dir),
        ride_dims=ride_dims,
        weather_dims=weather_dims,
        pre_aggregate=pre_aggregate,
        raw_columns=None if raw is None else ["pickup_date", *raw],
    )
    return out.select(*columns) if columns else out


def rides_by_band_and_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart split by the weekday of the ride's day."""
    return _split(
        spark,
        tables_dir,
        ride_dims={"dayofweek": weekday_name(ride_day())},
        raw=[],
        weather_dims={"humidity_range": weather_band()},
        columns=["humidity_range", "dayofweek", "count"],
    )


def rides_by_base_and_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart split by normalized dispatch base code."""
    return _split(
        spark,
        tables_dir,
        ride_dims={"base_code": normalize_code(F.col("base"))},
        raw=["base"],
        weather_dims={"humidity_range": weather_band()},
        columns=["base_code", "humidity_range", "count"],
    )


def rides_by_hour_and_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart split by pickup hour."""
    return _split(
        spark,
        tables_dir,
        ride_dims={"hour": F.col("hour")},
        raw=[pickup_hour(F.col("pickup_time")).alias("hour")],
        weather_dims={"humidity_range": weather_band()},
        columns=["humidity_range", "hour", "count"],
    )


def rides_by_district_and_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart split by the pickup address's district code."""
    return _split(
        spark,
        tables_dir,
        ride_dims={"district": F.col("district")},
        raw=[pickup_district(F.col("pickup_address")).alias("district")],
        weather_dims={"humidity_range": weather_band()},
        columns=["district", "humidity_range", "count"],
    )


def rides_by_month_and_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart split by calendar month of the ride, to separate season from humidity."""
    return _split(
        spark,
        tables_dir,
        ride_dims={"ride_month": month_start(ride_day())},
        raw=[],
        weather_dims={"humidity_range": weather_band()},
        columns=["ride_month", "humidity_range", "count"],
    )


def rides_by_temperature_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per ten-degree band of the day's average temperature."""
    return _split(
        spark,
        tables_dir,
        weather_dims={"temp_range": ten_band(lenient_int_cast(F.col("temp_avg")))},
        raw=[],
        columns=["temp_range", "count"],
    )


def rides_by_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides on dry, trace, wet and unknown-precipitation days."""
    return _split(
        spark,
        tables_dir,
        weather_dims={"precip_class": precip_class(F.col("precip_sum"))},
        raw=[],
        columns=["precip_class", "count"],
    )


def _before(df: DataFrame, column: str, run_date: str):
    """``column < run_date 00:00:00`` in the column's own timestamp type."""
    day = dt.datetime.strptime(validate_run_date(run_date), "%Y%m%d")
    bound = F.lit(day.strftime("%Y-%m-%d 00:00:00")).cast(df.schema[column].dataType)
    return F.col(column) < bound


def mart_snapshot_diff(
    spark: SparkSession,
    tables_dir: str,
    run_date_a: str = "20180101",
    run_date_b: str = "20190101",
) -> DataFrame:
    """How rows that arrived between two run dates changed each band of the mart.

    Both marts come from one scan: rides are counted per day with one
    conditional count per run date, then paired with weather once.
    """
    rides = rides_table(spark, tables_dir)
    texts = rides.groupBy("pickup_date").agg(
        F.count_if(_before(rides, "received_at", run_date_a)).alias("_a"),
        F.count_if(_before(rides, "received_at", run_date_b)).alias("_b"),
    )
    daily = texts.select(ride_day().alias("_ride_day"), "_a", "_b")
    wx = weather_table(spark, tables_dir).select(
        weather_day().alias("_weather_day"), weather_band().alias("humidity_range")
    )
    per_band = (
        pair_by_day(daily, wx, "_ride_day", "_weather_day")
        .groupBy("humidity_range")
        .agg(F.sum("_a").cast("long").alias("count_a"), F.sum("_b").cast("long").alias("count_b"))
        .where((F.col("count_a") > 0) | (F.col("count_b") > 0))
    )
    return per_band.withColumn("change", F.col("count_b") - F.col("count_a"))


def sampled_humidity_mart(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int | None = 17
) -> DataFrame:
    """Preview of the mart from a Bernoulli sample of rides, scaled up by ``1 / fraction``."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    sample = rides_table(spark, tables_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = count_pairs(
        sample,
        weather_table(spark, tables_dir),
        weather_dims={"humidity_range": weather_band()},
        raw_columns=["pickup_date"],
    )
    return counts.select(
        "humidity_range", F.round(F.col("count") / F.lit(fraction)).cast("long").alias("est_count")
    )


def null_safe_date_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (ride, weather row) pair of the same day, with the ride's day and weekday.

    Enriched rides are joined row by row to the broadcast weather rows; the
    ride side is never shuffled.
    """
    rides = enrich_rides(rides_table(spark, tables_dir), "pickup_date").select(
        "pickup_date", "dayofweek", "pickup_time", "dispatch_no"
    )
    weather = enrich_weather(weather_table(spark, tables_dir)).select(
        F.col("date").alias("_weather_day"), "humidity_range", "temp_avg"
    )
    pairs = pair_by_day(rides, weather, "pickup_date", "_weather_day")
    return pairs.select(
        "pickup_date", "dayofweek", "pickup_time", "dispatch_no", "humidity_range", "temp_avg"
    )


def count_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather rows per humidity band (the NULL band is a group of its own)."""
    weather = enrich_weather(weather_table(spark, tables_dir))
    return weather.groupBy("humidity_range").agg(F.count(F.lit(1)).alias("count"))


def top_addresses_per_band(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` busiest pickup addresses of each band, ties at the cut kept.

    Addresses have high cardinality, so rides are paired with the broadcast
    weather directly (no per-day pre-aggregate) and counted per band and
    address once.
    """
    counts = _split(
        spark,
        tables_dir,
        ride_dims={"address": trim_space(F.col("pickup_address"))},
        weather_dims={"humidity_range": weather_band()},
        pre_aggregate=False,
    ).where(F.col("address").isNotNull())
    ranked = top_k_with_ties(counts, "count", k, group_cols=("humidity_range",))
    return ranked.select("humidity_range", "address", "count", "rank")


def approx_distinct_addresses_by_band(
    spark: SparkSession, tables_dir: str, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct pickup addresses per band, from mergeable HyperLogLog sketches.

    Each task keeps one sketch per band, so the shuffle does not grow with the
    number of days.  With ``lg_config_k = 14`` the relative standard error is
    under 1%.  A day's repeated reports of one band are one pair, as sketches
    count an address once anyway.  Sketches skip empty text, so addresses are
    counted behind a prefix.
    """
    rides = rides_table(spark, tables_dir).select(ride_day().alias("_ride_day"), "pickup_address")
    bands = weather_table(spark, tables_dir).select(
        weather_day().alias("_weather_day"), weather_band().alias("humidity_range")
    ).distinct()
    sketch = F.hll_sketch_agg(F.concat(F.lit("@"), "pickup_address"), lg_config_k)
    return pair_by_day(rides, bands, "_ride_day", "_weather_day").groupBy("humidity_range").agg(
        F.hll_sketch_estimate(sketch).cast("long").alias("distinct_addresses")
    )


def _pairs_sql(ride_dims: dict[str, str], weather_dims: dict[str, str], order=None) -> str:
    rcols = "".join(f", {e} AS {n}" for n, e in ride_dims.items())
    wcols = "".join(f", {e} AS {n}" for n, e in weather_dims.items())
    names = order or (list(ride_dims) + list(weather_dims))
    keys = ", ".join(names)
    count_col = "count"
    return (
        f"WITH r AS (SELECT {q.us_date('pickup_date')} AS _d{rcols} FROM trip_pickups), "
        f"w AS (SELECT {q.compact_date('date')} AS _wd{wcols} FROM weather_obs) "
        f'SELECT {keys}, count(*) AS "{count_col}" FROM r JOIN w ON r._d IS NOT DISTINCT FROM w._wd '
        f"GROUP BY {keys}"
    )


_BAND = {"humidity_range": q.humidity("hum_avg")}

RIDES_BY_HUMIDITY_SQL = _pairs_sql({}, _BAND)
RIDES_BY_BAND_AND_WEEKDAY_SQL = _pairs_sql(
    {"dayofweek": q.weekday(q.us_date("pickup_date"))}, _BAND, ["humidity_range", "dayofweek"]
)
RIDES_BY_BASE_AND_BAND_SQL = _pairs_sql({"base_code": q.code("base")}, _BAND)
RIDES_BY_HOUR_AND_BAND_SQL = _pairs_sql(
    {"hour": q.hour("pickup_time")}, _BAND, ["humidity_range", "hour"]
)
RIDES_BY_DISTRICT_AND_BAND_SQL = _pairs_sql({"district": q.district("pickup_address")}, _BAND)
RIDES_BY_MONTH_AND_BAND_SQL = _pairs_sql(
    {"ride_month": f"CAST(date_trunc('month', {q.us_date('pickup_date')}) AS DATE)"}, _BAND
)
RIDES_BY_TEMPERATURE_BAND_SQL = _pairs_sql({}, {"temp_range": q.band(q.lenient_int("temp_avg"))})
RIDES_BY_PRECIPITATION_SQL = _pairs_sql({}, {"precip_class": q.precip("precip_sum")})

MART_SNAPSHOT_DIFF_SQL = (
    f"WITH r AS (SELECT {q.us_date('pickup_date')} AS _d, received_at FROM trip_pickups), "
    f"w AS (SELECT {q.compact_date('date')} AS _wd, {q.humidity('hum_avg')} AS humidity_range FROM weather_obs), "
    "m AS (SELECT humidity_range, "
    "count(*) FILTER (WHERE received_at < TIMESTAMP '2018-01-01 00:00:00') AS count_a, "
    "count(*) FILTER (WHERE received_at < TIMESTAMP '2019-01-01 00:00:00') AS count_b "
    "FROM r JOIN w ON r._d IS NOT DISTINCT FROM w._wd GROUP BY 1) "
    "SELECT humidity_range, count_a, count_b, count_b - count_a AS change FROM m "
    "WHERE count_a > 0 OR count_b > 0"
)

NULL_SAFE_DATE_JOIN_SQL = (
    f"WITH r AS (SELECT {q.us_date('pickup_date')} AS pickup_date, pickup_time, dispatch_no FROM trip_pickups), "
    f"w AS (SELECT {q.compact_date('date')} AS _wd, {q.humidity('hum_avg')} AS humidity_range, temp_avg FROM weather_obs) "
    f"SELECT r.pickup_date, {q.weekday('r.pickup_date')} AS dayofweek, r.pickup_time, r.dispatch_no, "
    "w.humidity_range, w.temp_avg FROM r JOIN w ON r.pickup_date IS NOT DISTINCT FROM w._wd"
)

COUNT_BY_GROUP_SQL = (
    f'SELECT {q.humidity("hum_avg")} AS humidity_range, count(*) AS "count" FROM weather_obs GROUP BY 1'
)

TOP_ADDRESSES_PER_BAND_SQL = (
    f"WITH r AS (SELECT {q.us_date('pickup_date')} AS _d, {q.trim_ws('pickup_address')} AS address FROM trip_pickups), "
    f"w AS (SELECT {q.compact_date('date')} AS _wd, {q.humidity('hum_avg')} AS humidity_range FROM weather_obs), "
    "c AS (SELECT humidity_range, address, count(*) AS \"count\" FROM r JOIN w ON r._d IS NOT DISTINCT FROM w._wd "
    "WHERE address IS NOT NULL GROUP BY 1, 2), "
    "k AS (SELECT *, CAST(rank() OVER (PARTITION BY humidity_range ORDER BY \"count\" DESC) AS INTEGER) AS rank FROM c) "
    "SELECT humidity_range, address, \"count\", rank FROM k WHERE rank <= 3"
)

APPROX_DISTINCT_EXACT_SQL = (
    f"WITH r AS (SELECT {q.us_date('pickup_date')} AS _d, pickup_address FROM trip_pickups), "
    f"w AS (SELECT {q.compact_date('date')} AS _wd, {q.humidity('hum_avg')} AS humidity_range FROM weather_obs) "
    "SELECT humidity_range, count(DISTINCT pickup_address) AS distinct_addresses "
    "FROM r JOIN w ON r._d IS NOT DISTINCT FROM w._wd GROUP BY 1"
)
