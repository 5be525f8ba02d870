"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest

from clinisort.operators import sizing
from clinisort.session import build_session
from clinisort.sources.warehouse import Warehouse
from tests import datasets
from tests.sessions import configured


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.sql.codegen.cache.maxEntries": "1000",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Realistic tables with a few thousand records."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Small tables in which nearly every row is an edge case."""
    return datasets.write_data_folder(
        tmp_path_factory.mktemp("awkward"), **datasets.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Empty tables, plus a lexicon and a model."""
    return datasets.write_data_folder(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(datasets.EDGE_CASE_TABLES, [])
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    tmp_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    tmp_warehouse.create_tables()
    return tmp_warehouse


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Lower the size thresholds and disable automatic broadcast joins to force the large-data code paths."""
    monkeypatch.setattr(sizing, "SMALL_ROWS", 0)
    monkeypatch.setattr(sizing, "BROADCAST_IDS", 0)
    monkeypatch.setattr(sizing, "SALT_BITS", 1)
    monkeypatch.setattr(sizing, "HOT_KEY_ROWS", 18)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_partitions(spark):
    """Prevent adaptive query execution from coalescing small test data into a single partition."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
