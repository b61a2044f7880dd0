import os
from pathlib import Path

import pytest

from barlake.session import build_session
from barlake.sources.versioned import VersionedTable
from barlake.streaming.medallion import Lake
from tests.awkward_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "barlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # A large UTC offset and daylight saving time expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(generate_edge_case_tables(), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory in which every table except `gold_commits` is empty."""
    return write_tables(
        {"gold_commits": generate_edge_case_tables()["gold_commits"]},
        tmp_path_factory.mktemp("empty"),
    )


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake.under(str(tmp_path))


@pytest.fixture
def gold(spark, lake) -> VersionedTable:
    return VersionedTable(spark, lake.gold)
