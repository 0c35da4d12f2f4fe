import os
from contextlib import ExitStack

import pytest

from routeloom.execution import overridden
from routeloom.session import build_session
from routeloom.sources.storage import OutputLayout
from tests.building import write_tables
from tests.messy_data import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables that resemble real source data."""
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Write small tables with many data quality issues and return their directory."""
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(params=["sample", "messy"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def layout(tmp_path) -> OutputLayout:
    return OutputLayout(str(tmp_path / "output"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overridden(spark, settings))
