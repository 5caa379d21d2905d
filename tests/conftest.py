import os
import tempfile

import duckdb
import pytest

from claimcost.session import local_session
from claimcost.sources.tables import TABLE_SCHEMAS


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    store = tempfile.mkdtemp(prefix="claimcost-test-store-", dir="/tmp")
    session = local_session("claimcost-tests", shuffle_partitions=8, checkpoint_dir=store,
                            extra={"spark.ui.showConsoleProgress": "false"})
    yield session


@pytest.fixture(scope="session")
def duck():
    connections = {}

    def connect(folder: str):
        if folder not in connections:
            con = duckdb.connect()
            for table in TABLE_SCHEMAS:
                con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
            connections[folder] = con
        return connections[folder]
    return connect
