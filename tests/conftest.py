from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from tripmart.scratch import get_scratch_root
from tripmart.session import build_session
from tripmart.sinks.dataset import Dataset
from tripmart.storage import StoragePath

pytest.register_assert_rewrite("tests.support")

hypothesis.settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test inputs are tiny, so rendering query plans and compiling generated code dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    # Retry each failed task once to mimic task retries on a cluster.
    session = build_session("tripmart tests", "local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def dataset(spark: SparkSession, tmp_path: Path) -> Dataset:
    return Dataset(spark, tmp_path / "dataset")


@pytest.fixture
def scratch_folders(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> list[StoragePath]:
    """Track the scratch folders a test creates. Listing the root would also include other applications' folders."""
    created_folders = []
    root_uri = get_scratch_root(spark).uri
    original_new_folder = StoragePath._new_folder

    def record_new_folder(parent: StoragePath, prefix: str) -> StoragePath:
        folder = original_new_folder(parent, prefix)
        if parent.uri == root_uri:
            created_folders.append(folder)
        return folder

    monkeypatch.setattr(StoragePath, "_new_folder", record_new_folder)
    return created_folders


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, object]], None]]:
    """Override Spark SQL settings for the current test and restore them on teardown."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: Mapping[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
