"""Build the raw trip tables from a public archive's yearly tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import Service
from tripmart.sinks.dataset import Dataset


def get_archive_column_mapping(service: Service) -> dict[str, str]:
    """Return a mapping from archive column names to the names the models expect."""
    return {
        "vendor_id": "vendorid",
        "pickup_datetime": service.pickup,
        "dropoff_datetime": service.dropoff,
        "rate_code": "ratecodeid",
        "imp_surcharge": "improvement_surcharge",
        "pickup_location_id": "pulocationid",
        "dropoff_location_id": "dolocationid",
    }


def import_archive(
    archive_df: DataFrame, dataset: Dataset, service: Service, years: Sequence[int]
) -> DataFrame:
    """Overwrite the service's table with the first given ``archive_year``, append the rest, and return the table.

    Columns are renamed but values are unchanged. The initial overwrite makes the import idempotent.
    """
    trips_df = archive_df.filter(F.col("service") == service.name).withColumnsRenamed(
        get_archive_column_mapping(service)
    )
    dataset.replace(
        service.table, trips_df.filter(F.col("archive_year").isin(list(years[:1])))
    )
    for year in years[1:]:
        dataset.append(service.table, trips_df.filter(F.col("archive_year") == year))
    return dataset.read(service.table)
