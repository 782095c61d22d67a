"""Enrichment of the two feeds, and the registry that picks one by dataset id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import humidity_band, parse_compact_date, parse_us_date, weekday_name

# Day column of the rides feed as landed from CSV, and as stored in the rides table.
RIDE_DAY_COLUMNS = ("DATE", "pickup_date")


def _ride_day_column(df: DataFrame, day_col: str | None) -> str:
    if day_col is not None:
        return day_col
    for name in RIDE_DAY_COLUMNS:
        if name in df.columns:
            return name
    raise ValueError(f"rides table has none of the day columns {RIDE_DAY_COLUMNS}")


def enrich_rides(df: DataFrame, day_col: str | None = None) -> DataFrame:
    """Parse the ride day in place and append its weekday name as ``dayofweek``.

    Every row is kept; a malformed day becomes NULL.  The day is parsed in a
    step of its own so the weekday is computed from the parsed date.
    """
    day = _ride_day_column(df, day_col)
    parsed = df.withColumn(day, parse_us_date(F.col(day)))
    return parsed.withColumn("dayofweek", weekday_name(F.col(day)))


def enrich_weather(
    df: DataFrame, day_col: str = "date", humidity_col: str = "hum_avg"
) -> DataFrame:
    """Parse the weather day in place, then append ``dayofweek`` and ``humidity_range``.

    ``humidity_range`` is the ten-point band of the average humidity read
    leniently (``'74.9'`` is 74; ``'T'`` is NULL).  Every row is kept.
    """
    parsed = df.withColumn(day_col, parse_compact_date(F.col(day_col)))
    return parsed.withColumns(
        {
            "dayofweek": weekday_name(F.col(day_col)),
            "humidity_range": humidity_band(F.col(humidity_col)),
        }
    )


# Enrichment registered under each dataset id; ids match exactly.
TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "uberdata": enrich_rides,
    "weatherdata": enrich_weather,
}


def transform_for(dataset_id: str) -> Callable[[DataFrame], DataFrame]:
    """The enrichment registered under ``dataset_id``; ValueError for any other id."""
    try:
        return TRANSFORMS[dataset_id]
    except (KeyError, TypeError):
        raise ValueError(
            f"unknown dataset id {dataset_id!r}; expected one of {sorted(TRANSFORMS)}"
        ) from None


def transform_by_dataset(df: DataFrame, dataset_id: str) -> DataFrame:
    """Apply the enrichment registered under ``dataset_id`` to ``df``."""
    return df.transform(transform_for(dataset_id))
