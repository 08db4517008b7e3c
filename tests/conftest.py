"""Shared fixtures: a local Spark session and the test datasets."""

import os
from contextlib import nullcontext

import pytest

from immolake.session import build_session, temporary_settings
from immolake.sources.sizing import SMALL_TABLE_SETTING
from immolake.sources.store import Store
from tests import rough_tables

# Disable small-table optimizations, so that tiny inputs exercise the large-table code paths.
LARGE_TABLE_CONF = {
    SMALL_TABLE_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Maps each variant to its data directory fixture and the Spark settings used to read it.
DATASET_VARIANTS = {
    "usual": ("data_dir", {}),
    "rough": ("rough_dir", {}),
    "rough as if large": ("rough_dir", LARGE_TABLE_CONF),
    "empty": ("empty_dir", {}),
}

# Tests run many short queries, for which the JVM's optimizing JIT compiler only adds overhead.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Allow two attempts per task, so that tests can inject a task failure.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    return rough_tables.write_dataset(
        tmp_path_factory.mktemp("rough"), **rough_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return rough_tables.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a factory that writes a dataset from rows keyed by table name; other tables are empty."""
    return lambda **tables: rough_tables.write_dataset(
        tmp_path_factory.mktemp("tables"), **tables
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(spark, request):
    """Run a test twice: with and without small-table optimizations."""
    with (
        temporary_settings(spark, LARGE_TABLE_CONF)
        if request.param == "large"
        else nullcontext()
    ):
        yield


@pytest.fixture
def table(spark, tmp_path_factory):
    """Return a factory that builds a three-file Parquet table from a schema string and tuples."""

    def create_table(schema, rows):
        column_types = dict(column.split(" ", 1) for column in schema.split(", "))
        table_dir = tmp_path_factory.mktemp("table")
        rough_tables.write_table(
            table_dir, column_types, [dict(zip(column_types, row)) for row in rows]
        )
        return spark.read.schema(schema).parquet(str(table_dir))

    return create_table
