"""Track vehicle history from full snapshots, one per load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.operators.history import get_new_versions, build_validity_ranges
from tripmart.sinks.dataset import Dataset

HISTORY_TABLE = "vehicle_history"

_KEY_COLUMNS = ("vehicle_id",)
_TRACKED_COLUMNS = ("plate", "garage", "vehicle_status", "seats")
_HISTORY_SCHEMA = "vehicle_id bigint, version_no int, load_no int, plate string, garage string, vehicle_status string, seats int"


def read_vehicle_history(dataset: Dataset) -> DataFrame:
    """Read all vehicle versions, creating the history table if it does not exist."""
    dataset.create_if_absent(HISTORY_TABLE, StructType.fromDDL(_HISTORY_SCHEMA))
    return dataset.read(HISTORY_TABLE)


def append_versions(snapshot_df: DataFrame, dataset: Dataset, load_no: int) -> int:
    """Append new and changed vehicles from a snapshot, and return the number of rows appended.

    The table is append-only. Reloading a snapshot is a no-op, even after later snapshots have been loaded.
    """
    if dataset.has_load(HISTORY_TABLE, load_no):
        return 0
    new_versions_df = get_new_versions(
        snapshot_df, read_vehicle_history(dataset), _KEY_COLUMNS, _TRACKED_COLUMNS
    )
    return dataset.append(
        HISTORY_TABLE, new_versions_df.withColumn("load_no", F.lit(load_no)), load_no
    )


def build_vehicle_dimension(snapshots_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension in which the rows valid at a given load reproduce that load's snapshot."""
    return build_validity_ranges(
        snapshots_df, _KEY_COLUMNS, _TRACKED_COLUMNS, "load_no"
    )
