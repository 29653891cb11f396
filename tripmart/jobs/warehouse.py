"""Build, test and refresh the warehouse: staging views, then dimension, fact and mart tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tripmart.functions.times import truncate_to_month
from tripmart.jobs.monthly_load import WAREHOUSE, LoadReport, TripLoader
from tripmart.operators.filters import filter_months
from tripmart.plans.checks import (
    ACCEPTED_PAYMENT_TYPES,
    build_check_report,
    build_model_checks,
)
from tripmart.plans.core import (
    dim_zones,
    fact_trips,
    monthly_zone_revenue,
    union_services,
)
from tripmart.plans.revenue import diff_marts
from tripmart.plans.staging import (
    deduplicate_trips,
    stage_trips,
    staging_view_name,
    with_decimal_amounts,
)
from tripmart.schemas import MONEY_TYPE, SERVICES, Service
from tripmart.scratch import materialize, get_scratch_root
from tripmart.session import run_concurrently
from tripmart.sinks.dataset import Dataset
from tripmart.sinks.layout import TimePartitioning
from tripmart.sources.files import detect_file_format, read_csv_or_parquet, read_seed

log = logging.getLogger(__name__)

LOOKUP = "zone_lookup"
ZONES = "dim_zones"
FACT = "fact_trips"
MART = "monthly_zone_revenue"
STAGING_MODELS = {staging_view_name(service): service for service in SERVICES.values()}
MODELS = (*STAGING_MODELS, ZONES, FACT, MART)

# The fact and mart tables are partitioned by service and month. A refresh overwrites whole partitions.
MONTH_COLUMN = "pickup_month"
_PARTITIONING_BY_MODEL = {
    model: TimePartitioning(MONTH_COLUMN, time_column, "month", within=["service_type"])
    for model, time_column in ((FACT, "pickup_datetime"), (MART, "revenue_month"))
}
_RAW_PARTITION_COLUMNS = ("pickup_day", "pickup_month")

MODEL_REPORT_SCHEMA = "model string, materialization string, status string, row_count bigint, warnings bigint, errors bigint"


class DataTestError(RuntimeError):
    """Raised when a data test reports an error. The stored models are left unchanged."""


class ModelReport(NamedTuple):
    """Row count and data test warning and error counts for a model. Counts are null if it was skipped."""

    model: str
    materialization: Literal["view", "table"]
    status: Literal["built", "skipped"]
    row_count: int | None = None
    warnings: int | None = None
    errors: int | None = None


@dataclass(frozen=True)
class BuildReport:
    """Build status of each selected model and the result of each data test that ran."""

    models: Sequence[ModelReport]
    checks: Sequence[Row]

    @property
    def failed(self) -> bool:
        return bool(_list_check_errors(self.checks))


@dataclass(frozen=True)
class Warehouse:
    """Models built from each service's ``raw`` trips and the zone ``lookup``, stored in ``dataset``.

    ``payment_types`` are the codes that the data tests accept.
    """

    dataset: Dataset
    raw: Mapping[Service, DataFrame]
    lookup: DataFrame
    payment_types: Sequence[int] = ACCEPTED_PAYMENT_TYPES

    def build(
        self,
        select: Collection[str] = MODELS,
        test_run: bool = False,
        stop_on_error: bool = True,
    ) -> BuildReport:
        """Build the selected models in dependency order and run their data tests.

        Unselected upstream models are computed but not stored. If a staging test reports ``error``, the
        fact and mart tables are skipped and keep their existing rows, unless ``stop_on_error`` is False.
        ``test_run`` limits staging to 100 trips per service.
        """
        if unknown := set(select) - set(MODELS):
            raise ValueError(f"unknown models: {', '.join(sorted(unknown))}")
        views = {
            model: service
            for model, service in STAGING_MODELS.items()
            if model in select
        }
        for service in views.values():
            create_staging_view(self.raw[service], service, test_run)
        trips = {
            service: deduplicate_trips(df, service, test_run)
            for service, df in self.raw.items()
        }
        with (
            self._staged_once(trips)
            if views and {FACT, MART} & set(select)
            else nullcontext(trips)
        ) as staged:
            checks = self._test(
                {model: staged[service] for model, service in views.items()}
            )
            row_counts = {check.model: check.rows_checked for check in checks}
            skip_downstream = stop_on_error and _list_check_errors(checks)

            zones_df = dim_zones(self.lookup)
            if ZONES in select:
                row_counts[ZONES] = self._store(
                    ZONES, dim_zones(self.dataset.replace(LOOKUP, self.lookup))
                )
                zones_df = self.dataset.read(ZONES)
            if FACT in select and not skip_downstream:
                row_counts[FACT] = self._store(
                    FACT, with_decimal_amounts(fact_trips(staged, zones_df))
                )
            if MART in select and not skip_downstream:
                fact_df = (
                    self.read(FACT) if FACT in select else fact_trips(staged, zones_df)
                )
                row_counts[MART] = self._store(MART, monthly_zone_revenue(fact_df))
                checks += self._test({MART: self.read(MART)})
        return BuildReport(
            [
                _build_model_report(model, row_counts, checks)
                for model in MODELS
                if model in select
            ],
            checks,
        )

    def refresh(
        self, new_trips: Mapping[Service, DataFrame], stop_on_error: bool = True
    ) -> DataFrame:
        """Incrementally refresh the mart, and the fact table if it exists, with the raw rows in ``new_trips``.

        ``raw`` must already include those rows. A new row can only replace a trip with the same pickup time, so
        only the affected pickup months are read, tested and overwritten. If a data test reports ``error``,
        nothing changes and :class:`DataTestError` is raised, unless ``stop_on_error`` is False.
        Returns the diff between the previous and the refreshed mart.
        """
        pickups_df = union_services(
            {
                s: df.select(truncate_to_month(s.pickup).alias("month"))
                for s, df in new_trips.items()
            }
        )
        affected = pickups_df.distinct().collect()
        trips = {}
        for service, df in self.raw.items():
            months = [month for month, label in affected if label == service.label]
            partition_column = next(
                (name for name in _RAW_PARTITION_COLUMNS if name in df.columns), None
            )
            trips[service] = deduplicate_trips(
                filter_months(df, service.pickup, months, partition_column), service
            )

        def validate_models(models: Mapping[str, DataFrame]) -> None:
            if (errors := _list_check_errors(self._test(models))) and stop_on_error:
                raise DataTestError(", ".join(errors))

        old_mart_df = self.read(MART)
        partitions = {
            _PARTITIONING_BY_MODEL[MART].folder(month, label)
            for month, label in affected
        }
        with self._staged_once(trips) as staged, self.dataset.load() as load:
            validate_models(
                {staging_view_name(service): df for service, df in staged.items()}
            )
            fact_df = fact_trips(staged, self.lookup)
            if self.dataset.has_table(FACT):
                load.replace_partitions(FACT, with_decimal_amounts(fact_df), partitions)
            load.replace_partitions(MART, monthly_zone_revenue(fact_df), partitions)
            validate_models({MART: load.written(MART)})
        return diff_marts(old_mart_df, self.read(MART))

    def read(self, model: str) -> DataFrame:
        """Read a stored model, dropping the month partition column."""
        return self.dataset.read(model).drop(MONTH_COLUMN)

    @contextmanager
    def _staged_once(
        self, trips: Mapping[Service, DataFrame]
    ) -> Iterator[dict[Service, DataFrame]]:
        """Materialize the deduplicated trips so the tests and the fact table do not repeat the largest shuffle."""
        spark = self.dataset.spark
        with get_scratch_root(spark).temporary_folder("staging") as folder:
            staged = run_concurrently(
                spark,
                lambda service: materialize(trips[service], folder / service.name),
                trips,
            )
            yield dict(zip(trips, staged, strict=True))

    def _store(self, model: str, df: DataFrame) -> int:
        with self.dataset.load() as load:
            return load.replace(model, df, _PARTITIONING_BY_MODEL.get(model))

    def _test(self, models: Mapping[str, DataFrame]) -> list[Row]:
        checks = (
            build_check_report(
                models, build_model_checks(self.lookup, self.payment_types)
            ).collect()
            if models
            else []
        )
        for check in checks:
            level = {
                "pass": logging.INFO,
                "warn": logging.WARNING,
                "error": logging.ERROR,
            }[check.status]
            log.log(
                level,
                "%s.%s %s: %d failures",
                check.model,
                check.column_name,
                check.check_name,
                check.failures,
            )
        return checks


def _list_check_errors(checks: Sequence[Row]) -> list[str]:
    return [
        f"{check.model}.{check.column_name} {check.check_name}"
        for check in checks
        if check.status == "error"
    ]


def _build_model_report(
    model: str, row_counts: Mapping[str, int], checks: Sequence[Row]
) -> ModelReport:
    materialization = "view" if model in STAGING_MODELS else "table"
    if model not in row_counts:
        return ModelReport(model, materialization, "skipped")
    statuses = [check.status for check in checks if check.model == model]
    return ModelReport(
        model,
        materialization,
        "built",
        row_counts[model],
        statuses.count("warn"),
        statuses.count("error"),
    )


def create_staging_view(
    raw_df: DataFrame, service: Service, test_run: bool = False
) -> DataFrame:
    """Register the service's staged trips as a temporary view named after the model. No data is written."""
    stage_trips(raw_df, service, test_run).createOrReplaceTempView(
        staging_view_name(service)
    )
    return raw_df.sparkSession.table(staging_view_name(service))


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from CSV, with a numeric location id, or from a Parquet copy."""
    is_csv = detect_file_format(path) == "csv"
    return (
        read_seed(spark, path, {"locationid": MONEY_TYPE.simpleString()})
        if is_csv
        else read_csv_or_parquet(spark, path)
    )


def build_from_files(
    folder: str, lookup_df: DataFrame, dataset: Dataset
) -> tuple[list[LoadReport], BuildReport]:
    """Load new monthly CSV files from ``folder``, then build and test every model.

    Failed data tests are reported but do not stop the build. The job is idempotent.
    """
    loaders = {
        service: TripLoader(dataset, service, WAREHOUSE)
        for service in SERVICES.values()
    }
    load_reports = run_concurrently(
        dataset.spark, lambda loader: loader.backfill(folder), loaders.values()
    )
    raw_trips = {service: loader.trips() for service, loader in loaders.items()}
    return load_reports, Warehouse(dataset, raw_trips, lookup_df).build(
        stop_on_error=False
    )
