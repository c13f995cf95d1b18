import os
import tempfile

import pytest

from rillflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="rillflow-test-")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": ckpt,
                                   "spark.sql.streaming.stateStore.providerClass":
                                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"})
    session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
