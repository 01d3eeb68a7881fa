import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablelearn.session import build_session
from tablelearn.sources.folders import StorageFolder
from tablelearn.sources.tables import create_local_df
from tests import datasets


def sample_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # Allow two attempts per task so that tests can inject a failure into the first.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tablelearn-tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, Iterable], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and tuples, or scalars for a single column."""

    def create_df(ddl: str, rows: Iterable) -> DataFrame:
        column_names = StructType.fromDDL(ddl).names
        tuples = (row if isinstance(row, tuple) else (row,) for row in rows)
        return create_local_df(
            spark, (dict(zip(column_names, row, strict=True)) for row in tuples), ddl
        )

    return create_df


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> StorageFolder:
    return StorageFolder(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a dataset large enough to train meaningful models."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a dataset large enough for the claim models to reach full predictive performance."""
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_adversarial_tables(
        tiny_dir, tmp_path_factory.mktemp("hostile")
    )


@pytest.fixture(scope="session")
def empty_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_empty_tables(tiny_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small tables are shuffled across many tasks, like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
