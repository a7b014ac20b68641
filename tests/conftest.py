import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallycast.plans import joins
from tallycast.session import build_session
from tallycast.sources.storage import RunFolder
from tests.awkward_tables import write_edge_case_tables
from tests.support import cluster_like_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    with cluster_like_plans(spark):
        yield


@pytest.fixture
def with_large_lookups(as_on_a_cluster, monkeypatch) -> None:
    """Treat every lookup table as too large to broadcast, with two hot keys."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return a directory of tables with enough series and labelled rows for models to beat their baselines."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def run(spark, tmp_path) -> RunFolder:
    return RunFolder.create(spark, "test", str(tmp_path / "run"))
