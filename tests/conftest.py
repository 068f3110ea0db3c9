import os
from pathlib import Path

import pytest

from playshelf.session import build_session
from playshelf.sources.folders import Folder
from tests import awkward
from tests.support import write_tables

TEST_SETTINGS = {
    "spark.driver.memory": "4g",
    # The suite runs thousands of tiny jobs that finish before the optimising JIT compiler would pay off.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "8",
    # Deliberately not UTC, so that jobs relying on the session time zone fail their tests.
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to a realistic dataset with a few hundred accounts."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Write a small dataset with frequent ties, duplicates and malformed values, and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("awkward data"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path / "out")
