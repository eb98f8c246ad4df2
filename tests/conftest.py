import os
from pathlib import Path

import pytest

from chainsift.session import build_session
from chainsift.sources.folders import Folder
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Disable the optimizing JIT compiler: its overhead isn't worth it for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Marquesas",
    }
    session = build_session("chainsift-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), saved_models=awkward.saved_models()
    )


@pytest.fixture(scope="module", params=["sample_data", "awkward_data", "empty_data"])
def data(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))
