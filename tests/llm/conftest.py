import pytest

from tests.support import data_dir, run_duckdb


@pytest.fixture(autouse=True)
def few_tasks(configure):
    """Use two partitions, which is enough to test partitioning. More would only add Python worker overhead."""
    configure(
        {"spark.sql.shuffle.partitions": 2, "spark.sql.leafNodeDefaultParallelism": 2}
    )


@pytest.fixture(scope="session")
def tables():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def corpus(tables):
    """Return the sample corpus as a mapping from document id to text."""
    return dict(run_duckdb(tables, "SELECT doc_id, text FROM documents")[1])
