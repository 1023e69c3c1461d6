"""Shared fixtures."""

import os

import pytest

from delayline.session import build_session
from tests import datasets

# The tests run thousands of tiny jobs, so compilation and file creation dominate the run time.
SHORT_RUN_JVM = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseSerialGC",
    "-Djdk.lang.Process.launchMechanism=vfork",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in an unusual time zone to expose results that depend on it."""
    session = build_session(
        "delayline-tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": " ".join(SHORT_RUN_JVM),
            "spark.driver.memory": "3g",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic ten-day dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small edge-case dataset of mostly ties, nulls, duplicates and boundary values."""
    return datasets.write_dataset(
        tmp_path_factory.mktemp("awkward"), datasets.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset of empty tables."""
    return datasets.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the non-empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a DDL schema and tuples."""
    return lambda schema, rows: datasets.create_dataframe(spark, schema, rows)


@pytest.fixture
def table(spark):
    """Build a dataset table from dictionaries; omitted columns are null."""
    return lambda name, rows: spark.createDataFrame(datasets.arrow_table(name, rows))


@pytest.fixture
def settings(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
