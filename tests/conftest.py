"""Shared fixtures for Spark sessions and test data folders."""

import os
from pathlib import Path

import pytest

from plantbook.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import make_table, make_tables, make_stress_session, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving time to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Rome",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    return make_stress_session(spark, partitions=3)


@pytest.fixture(scope="session")
def on(spark):
    """Return a function that runs a query on rows passed by table name. Other tables are empty."""
    empty_tables = make_tables(spark)
    return lambda query, **rows: query(
        spark,
        empty_tables | {name: make_table(spark, name, rows[name]) for name in rows},
    )


@pytest.fixture(scope="session")
def sample_folder():
    """Return a function that maps a scale factor, such as "sf0.01", to its sample data folder."""
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "awkward"])
def setting(request, spark, strained, sample_folder, awkward_folder):
    """Return (session, folder): the default session with sample data, or the stress session with edge-case data."""
    return (
        (spark, sample_folder("sf0.001"))
        if request.param == "sample"
        else (strained, awkward_folder)
    )


@pytest.fixture(params=["large", "awkward"])
def large_or_awkward(request, sample_folder, awkward_folder):
    """Return a data folder for estimates and models: a sample large enough to measure accuracy, or edge-case data."""
    return sample_folder("sf0.1") if request.param == "large" else awkward_folder
