"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator, Mapping

import pytest
from pyspark.sql import DataFrame, SparkSession

from sparkspread.session import build_session
from sparkspread.sinks.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a non-UTC time zone with daylight saving, to expose any dependence on the session zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function that resolves the sample data directory for a scale factor such as 'sf0.01'."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return lambda scale: f"{root}/{scale}"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(
    request: pytest.FixtureRequest, sample_dir: Callable[[str], str], awkward_dir: str
) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return sample_dir("sf0.01") if request.param == "sample" else awkward_dir


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds an input DataFrame from dicts, filling missing columns with null."""
    return lambda name, *rows: spark.createDataFrame(arrow_table(name, rows))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings: dict[str, str] = {}

    def override_settings(settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
