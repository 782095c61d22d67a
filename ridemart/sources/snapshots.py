"""Dated snapshots: ``<root>/<layer>/<dataset>/<yyyyMMdd>``.

Each run of the daily job writes one snapshot per layer and dataset.  The
snapshot date is the run date, not a property of the data, so every snapshot
is a full recomputation: read exactly one run date, never several.  A rerun
overwrites that date's folder as a whole (an empty rerun leaves an empty
table, not the old rows) and leaves other dates alone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("ingest", "transform", "datamart")
_RUN_DATE = re.compile(r"[0-9]{8}")
_DATASET = re.compile(r"[A-Za-z0-9_]+")


def validate_run_date(run_date: str) -> str:
    """Return ``run_date`` when it is ``yyyyMMdd`` naming a real day, else raise ValueError."""
    if not isinstance(run_date, str) or not _RUN_DATE.fullmatch(run_date):
        raise ValueError(f"run_date must be yyyyMMdd, got {run_date!r}")
    try:
        dt.datetime.strptime(run_date, "%Y%m%d")
    except ValueError:
        raise ValueError(f"run_date {run_date!r} is not a calendar day") from None
    return run_date


def snapshot_path(root: str, layer: str, dataset: str, run_date: str) -> str:
    """Folder of one snapshot; every part is validated so a write never aims higher."""
    if not root or not root.strip("/"):
        raise ValueError("snapshot root must not be empty")
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    if not isinstance(dataset, str) or not _DATASET.fullmatch(dataset):
        raise ValueError(f"dataset id must be a plain name, got {dataset!r}")
    return f"{root.rstrip('/')}/{layer}/{dataset}/{validate_run_date(run_date)}"


def write_snapshot(
    df: DataFrame, root: str, layer: str, dataset: str, run_date: str
) -> str:
    """Store ``df`` as the Parquet snapshot of ``run_date``, replacing it whole."""
    path = snapshot_path(root, layer, dataset, run_date)
    df.write.mode("overwrite").parquet(path)
    return path


def read_snapshot(
    spark: SparkSession, root: str, layer: str, dataset: str, run_date: str
) -> DataFrame:
    """Read one run date's Parquet snapshot with its stored schema."""
    return spark.read.parquet(snapshot_path(root, layer, dataset, run_date))
