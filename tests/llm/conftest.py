from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from cohortline.llm.joins import BROADCAST_BYTES_SETTING
from tests.support import get_query_plan, session_settings


@pytest.fixture
def shuffled_joins(spark: SparkSession) -> Iterator[None]:
    """Force shuffle joins by disabling the broadcast size thresholds."""
    with session_settings(
        spark,
        {BROADCAST_BYTES_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request: pytest.FixtureRequest) -> None:
    """Run a test twice: once with broadcast joins enabled and once with `shuffled_joins`."""
    if request.param == "shuffled":
        request.getfixturevalue("shuffled_joins")


@pytest.fixture
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Spread small inputs over many tasks and Arrow batches."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the query plan of every DataFrame written as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
