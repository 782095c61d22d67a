"""Where tables come from and where they go: feeds, snapshots and exports."""
from ridemart.sources.feeds import read_csv_feed
from ridemart.sources.lake import new_run_root, shared_dir
from ridemart.sources.snapshots import (
    read_snapshot,
    snapshot_path,
    validate_run_date,
    write_snapshot,
)
from ridemart.sources.tables import load_table, write_new_parquet

__all__ = [
    "load_table",
    "new_run_root",
    "read_csv_feed",
    "read_snapshot",
    "shared_dir",
    "snapshot_path",
    "validate_run_date",
    "write_new_parquet",
    "write_snapshot",
]
