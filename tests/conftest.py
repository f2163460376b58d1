import os

import duckdb
import pytest

from tests import plain_scores
from zonescore.session import build_session

RAW_TABLES = ["place_sightings", "cell_contours", "place_catalogue", "probe_requests",
              "search_responses", "search_areas"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="zonescore-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    """The scale the correctness tests run at."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    plain_scores.register(con)
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duck_for(sf_dir)
    yield con
    con.close()
