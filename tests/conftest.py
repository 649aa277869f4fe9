import os
import tempfile

import duckdb
import pytest

from tertulia.session import local_session

RAW_TABLES = ["users", "chats", "members", "messages", "reactions", "bookings", "booking_events", "reaction_changes",
              "user_requests", "connection_events", "metric_samples", "log_lines"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session("tertulia-tests", cores=8, checkpoint_dir=checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def duck(small):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small}/{t}.parquet')")
    return con


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
