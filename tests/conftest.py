import os
from pathlib import Path

import pytest

from sluiceway.plans.pieces import MIN_CHUNK_ROWS_SETTING
from sluiceway.session import build_session, session_settings
from sluiceway.storage import SHARED_FOLDER_SETTING
from sluiceway.streaming.runs import LARGE_STATE_SETTINGS, LOCAL_DISK_SETTINGS
from tests.awkward_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so run the tests in one with an unusual offset.
        "spark.sql.session.timeZone": "America/St_Johns",
        **LOCAL_DISK_SETTINGS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def tiny_pieces(spark):
    """Lower the minimum chunk size so that a key with only a few rows is treated as a hot key."""
    with session_settings(spark, {MIN_CHUNK_ROWS_SETTING: 3}):
        yield


@pytest.fixture(params=["heap", "rocksdb"])
def either_store(request, spark):
    """Run a test against both state stores: on-heap (used for small inputs) and RocksDB (used for large inputs)."""
    store_settings = LARGE_STATE_SETTINGS if request.param == "rocksdb" else {}
    row_count_settings = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    with session_settings(
        spark,
        {**store_settings, **row_count_settings, "spark.sql.shuffle.partitions": 3},
    ):
        yield


@pytest.fixture(scope="session")
def stored_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to run the tests on stored tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
