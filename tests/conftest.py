import os
from pathlib import Path

import pytest

from dipstick.session import SCRATCH_DIR_CONFIG_KEY, create_session_builder
from tests.awkward_fleet import write_edge_case_fleet
from tests.support import force_skew_splitting, force_large_table_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    test_settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This zone has a DST gap within the test data. Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = (
        create_session_builder("dipstick tests")
        .master("local[*]")
        .config(map=test_settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(SCRATCH_DIR_CONFIG_KEY, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet(data_root) -> str:
    """Return the path to a realistic fleet dataset of about thirty sites."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory) -> str:
    """Write a small fleet dataset with many nulls, ties, boundary values and malformed strings."""
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def thin_slices():
    with force_skew_splitting():
        yield


@pytest.fixture
def rows_per_task(monkeypatch) -> int:
    """Lower ROWS_PER_TASK so that small test inputs are split across many tasks."""
    monkeypatch.setattr("dipstick.operators.slicing.ROWS_PER_TASK", 2000)
    return 2000


@pytest.fixture
def nothing_small(spark):
    with force_large_table_plans(spark):
        yield
