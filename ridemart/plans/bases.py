"""Rides by dispatch base, matched to the base registry by normalized code.

Ride base codes arrive in several spellings (lower case, padded); both sides
are normalized before matching.  Rides are counted per code first, so the
registry join sees one row per code whatever the ride volume, and one base
sending a large share of rides only makes its partial counts larger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions import normalize_code, trim_space
from ridemart.functions.text import ascii_upper
from ridemart.plans import _sql as q
from ridemart.plans.common import bases_table, count_raw, ride_day, rides_table


def registry(bases: DataFrame) -> DataFrame:
    """One row per normalized registry code with its trimmed name and status.

    Should two registry rows normalize to one code, the smallest name and
    status are kept so a ride is never counted twice.
    """
    return (
        bases.select(
            normalize_code(F.col("base_code")).alias("_code"),
            trim_space(F.col("base_name")).alias("base_name"),
            ascii_upper(trim_space(F.col("license_status"))).alias("license_status"),
        )
        .where(F.col("_code").isNotNull())
        .groupBy("_code")
        .agg(F.min("base_name").alias("base_name"), F.min("license_status").alias("license_status"))
    )


def rides_by_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per normalized base code with the registry's name and status."""
    per_code = rides_table(spark, tables_dir).groupBy(
        normalize_code(F.col("base")).alias("base_code")
    ).agg(F.count(F.lit(1)).alias("rides"))
    reg = registry(bases_table(spark, tables_dir))
    joined = per_code.join(reg, per_code["base_code"] == reg["_code"], "left")
    return joined.select("base_code", "base_name", "license_status", "rides")


def rides_by_base_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per pickup day and licence status of the sending base.

    ``UNKNOWN`` marks a registered base without a status and ``UNREGISTERED``
    a missing code or one absent from the registry.
    """
    texts = count_raw(rides_table(spark, tables_dir), ["pickup_date", "base"])
    reg = registry(bases_table(spark, tables_dir))
    # One registry lookup per distinct (day text, base text), then one aggregate.
    joined = texts.join(reg, normalize_code(texts["base"]) == reg["_code"], "left")
    status = (
        F.when(F.col("_code").isNull(), F.lit("UNREGISTERED"))
        .when(F.col("license_status").isNull(), F.lit("UNKNOWN"))
        .otherwise(F.col("license_status"))
    )
    return joined.groupBy(ride_day().alias("ride_day"), status.alias("status")).agg(
        F.sum("_raw_n").cast("long").alias("rides")
    )


def orphan_base_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides whose normalized base code is missing from the registry (NULL code included)."""
    per_code = rides_table(spark, tables_dir).groupBy(
        normalize_code(F.col("base")).alias("base_code")
    ).agg(F.count(F.lit(1)).alias("rides"))
    reg = registry(bases_table(spark, tables_dir)).select("_code")
    return per_code.join(reg, per_code["base_code"] == reg["_code"], "left_anti")


_REGISTRY_SQL = (
    f"reg AS (SELECT {q.code('base_code')} AS code, min({q.trim_ws('base_name')}) AS base_name, "
    f"min(translate({q.trim_ws('license_status')}, '{q.LOWER}', '{q.UPPER}')) AS license_status "
    "FROM dispatch_bases GROUP BY 1 HAVING code IS NOT NULL)"
)
RIDES_BY_BASE_SQL = (
    f"WITH r AS (SELECT {q.code('base')} AS base_code, count(*) AS rides FROM trip_pickups GROUP BY 1), "
    + _REGISTRY_SQL
    + " SELECT r.base_code, reg.base_name, reg.license_status, r.rides FROM r "
    "LEFT JOIN reg ON r.base_code = reg.code"
)
RIDES_BY_BASE_STATUS_SQL = (
    f"WITH r AS (SELECT {q.us_date('pickup_date')} AS ride_day, {q.code('base')} AS base_code FROM trip_pickups), "
    + _REGISTRY_SQL
    + " SELECT ride_day, CASE WHEN reg.code IS NULL THEN 'UNREGISTERED' "
    "WHEN reg.license_status IS NULL THEN 'UNKNOWN' ELSE reg.license_status END AS status, "
    "count(*) AS rides FROM r LEFT JOIN reg ON r.base_code = reg.code GROUP BY 1, 2"
)
ORPHAN_BASE_RIDES_SQL = (
    f"WITH r AS (SELECT {q.code('base')} AS base_code, count(*) AS rides FROM trip_pickups GROUP BY 1), "
    + _REGISTRY_SQL
    + " SELECT base_code, rides FROM r WHERE NOT EXISTS (SELECT 1 FROM reg WHERE reg.code = r.base_code)"
)
