import datetime as dt
import os

import pytest
from feed_fixtures import DAY1, DAY2_EXTRA, STORES

from kassaflow.schemas import STORE_SCHEMA
from kassaflow.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "kassaflow-tests",
        master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def day_files():
    return [
        ("till-1/transactions_20240305.csv", dt.datetime(2024, 3, 5, 3, 0), DAY1),
        ("till-1/transactions_20240308.csv", dt.datetime(2024, 3, 8, 3, 0), DAY1 + DAY2_EXTRA),
    ]


@pytest.fixture
def stores(spark):
    return spark.createDataFrame(STORES, STORE_SCHEMA)
