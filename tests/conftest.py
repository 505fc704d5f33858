"""Shared fixtures: a local SparkSession and the test datasets."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.awkward import write_edge_case_tables
from tillwatch.runtime import build_session
from tillwatch.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, which would merge small shuffles and hide bugs at partition boundaries."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def hidden_plans(spark, monkeypatch) -> list[DataFrame]:
    """Capture every checkpointed or written DataFrame, since its query plan is not visible in the job's result."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def capture(df: DataFrame) -> DataFrame:
        captured_dfs.append(df)
        return df

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(capture(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(capture(df)))
    )
    return captured_dfs


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def workspace(spark, tiny_dir, tmp_path) -> Workspace:
    return Workspace(
        spark, tiny_dir, str(tmp_path / "output"), datetime(2026, 3, 12, 6)
    )


@pytest.fixture
def blank_workspace(spark, tmp_path) -> Workspace:
    """Return a workspace with an empty data directory for the test to populate."""
    (tmp_path / "data").mkdir()
    return Workspace(
        spark,
        str(tmp_path / "data"),
        str(tmp_path / "output"),
        datetime(2026, 3, 12, 6),
    )
