"""Shared pytest fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from spendlens.session import session_builder
from tests.awkward import generate_edge_case_tables
from tests.inputs import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("spendlens tests")
        # Retry a failed task once, to mimic a cluster.
        .master("local[*, 2]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-Xms2g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.sql.ui.retainedExecutions", 10)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(
            "spark.hadoop.fs.viewfs.mounttable.store.link./tests",
            tmp_path_factory.getbasetemp().as_uri(),
        )
        # A large UTC offset and daylight saving time expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Realistic tables for 20 advertisers."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Realistic tables for 200 advertisers, enough to measure model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small edge-case tables with many nulls, duplicates, ties and unusual strings."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=11)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """An empty version of every input table."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """An input folder, parametrized over the realistic and edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output_dir(tmp_path) -> Path:
    """An output folder with a space in its name, as is common in user-supplied paths."""
    return tmp_path / "weekly output"


@pytest.fixture(scope="session")
def on_store(tmp_path_factory):
    """A function that maps a temporary folder to a ViewFS URI that only Spark can open."""
    return (
        lambda folder: f"viewfs://store/tests/{Path(folder).relative_to(tmp_path_factory.getbasetemp())}"
    )


@pytest.fixture(scope="session", params=["mounted", "store"])
def address(request, on_store):
    """A function that resolves a temporary folder, parametrized over local paths and ViewFS URIs."""
    return on_store if request.param == "store" else str


@pytest.fixture
def configure(spark):
    """Override Spark session configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
