"""Shared fixtures for the Spark session and test data folders."""

import os

import pyarrow.parquet
import pytest

from clustercost.session import build_session
from clustercost.sources import schemas
from clustercost.sources.tables import table_path
from tests import awkward_tables, building


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a small local session. Its time zone is far from UTC and must not affect results."""
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tests", "local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the folder containing the sample tables at three scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_data(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Provide synthetic tables with many ties, nulls, duplicates and malformed strings."""
    return awkward_tables.write_input_tables(str(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Provide a populated catalog with empty log, job and quote tables."""
    folder = awkward_tables.write_input_tables(str(tmp_path_factory.mktemp("empty")))
    for name in ("torque_log", "sge_log", "slurm_sacct", "job_history", "spot_quotes"):
        empty_table = building.arrow_table([], schemas.TABLES[name])
        pyarrow.parquet.write_table(empty_table, table_path(folder, name))
    return folder
