"""Fixtures for all tests. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from collections.abc import Iterable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bankstrata.feeds import Feed
from bankstrata.runtime import CHECKPOINT_DIR_KEY, session_builder
from tests.archives import archive_table, write_archive, write_edge_case_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone far from UTC to expose time zone dependencies."""
    session = (
        session_builder("bankstrata-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_conf(spark):
    """Override session config for the duration of a test. A value of None unsets the key."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, str(value))

    yield apply_settings
    apply_settings(original_settings)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and tuples."""

    def create_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
        spark_schema = StructType.fromDDL(schema)
        records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
        )

    return create_df


@pytest.fixture(scope="session")
def feed_rows(spark):
    """Return a factory that builds a feed's archive DataFrame from dicts containing only the relevant columns."""

    def create_df(feed: Feed, *rows: dict) -> DataFrame:
        return spark.createDataFrame(
            archive_table(feed, rows), StructType.fromDDL(feed.archive_schema)
        )

    return create_df


def _sample_archive(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_archive() -> str:
    return _sample_archive("sf0.001")


@pytest.fixture(scope="session")
def medium_archive() -> str:
    return _sample_archive("sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "awkward", "empty"])
def any_archive(request) -> str:
    """Parametrize a test over the realistic, edge-case and empty archives."""
    return request.getfixturevalue(f"{request.param}_archive")
