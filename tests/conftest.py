"""Shared fixtures for the Spark session and the test data directory."""

import os
from pathlib import Path

import pytest

from codeloom.session import build_session
from codeloom.sources.tables import TABLE_SCHEMAS
from tests.support.awkward_rows import awkward_tables
from tests.support.tables import load_rows, save_rows


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # An unusual UTC offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("codeloom-tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples, tmp_path_factory) -> str:
    """Return the path to the smallest sample plus edge-case rows, or to the sample named by ``TEST_SAMPLE``."""
    if "TEST_SAMPLE" in os.environ:
        return str(samples / os.environ["TEST_SAMPLE"])
    tables_dir = tmp_path_factory.mktemp("tables")
    edge_case_tables = awkward_tables(seed=1)
    for name in TABLE_SCHEMAS:
        save_rows(
            tables_dir,
            name,
            load_rows(samples / "sf0.001", name) + edge_case_tables[name],
            files=3,
        )
    return str(tables_dir)


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force small inputs through the large-data code paths by disabling broadcasts and shrinking chunk sizes."""
    monkeypatch.setattr("codeloom.plans.skew.ROWS_PER_PIECE", 5)
    monkeypatch.setattr("codeloom.plans.skew.TILE_SIDE", 3)
    monkeypatch.setattr("codeloom.plans.blocks.ROWS_PER_BLOCK", 50)
    monkeypatch.setattr("codeloom.sources.stores.REWRITE_SHARE", 1000)
    monkeypatch.setattr("codeloom.plans.ordering.CHUNK_WIDTH", 4)
    monkeypatch.setattr("codeloom.plans.traversal.TILING_THRESHOLD", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
