import os

import pytest

from flightlog.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session("local[4]", shuffle_partitions=8, app="flightlog-tests",
                            conf={"spark.sql.warehouse.dir": warehouse})
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return data("sf0.001")
