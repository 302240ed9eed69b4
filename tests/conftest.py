import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from loanloom.operators import skew
from loanloom.runtime.session import build_session, temporary_settings
from tests.made_up_tables import generate_edge_case_tables, write_tables
from tests.support import write_csv_files


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Tables with 200 applications."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Tables with 2,000 applications, enough to train the models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def csv_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The tables of ``small_dir`` as CSV files."""
    return write_csv_files(small_dir, tmp_path_factory.mktemp("csv"))


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Simulate large tables by disabling partition coalescing and broadcast joins and lowering the hot key threshold."""
    monkeypatch.setattr(skew, "MOST_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "HOT_ROWS", 10)
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Synthetic tables of edge-case rows, each split across several files."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1), n_files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Tables without any rows."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
