from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from cohortline import StudyStore, open_session
from cohortline.operators.skew import HOT_KEY_THRESHOLD_CONF
from cohortline.queries import catalog
from tests.awkward import make_edge_case_tables
from tests.members import write_members
from tests.support import arrow_table, sorted_rows, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = open_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables (about 7,000 members)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with many boundary cases, ties, nulls and duplicates."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds an input DataFrame from partial records."""
    return lambda name, *records: spark.createDataFrame(arrow_table(name, records))


@pytest.fixture
def result(spark: SparkSession, tmp_path) -> Callable[..., list[tuple]]:
    """Return a function that runs a query on per-member record lists and returns sorted rows with rounded floats."""

    def run_query(name: str, providers=(), **members) -> list[tuple]:
        rows = sorted_rows(
            catalog()[name](spark, write_members(tmp_path, providers, **members))
        )
        return [
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> StudyStore:
    return StudyStore(spark, str(tmp_path / "study"))


@pytest.fixture
def as_at_scale(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths by disabling auto-broadcast joins and lowering the hot-key threshold."""
    with session_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_THRESHOLD_CONF: "8"},
    ):
        yield
