import os
import sys
import tempfile
import uuid

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from quaysight.session import build_session

    session = build_session("local[4]", shuffle_partitions=8, app="quaysight-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="quaysight-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def own_copy(spark, data_root):
    """A folder of the small tables of its own, so that no other test's runs count."""
    from quaysight.session import storage_root

    base, folder = os.path.join(data_root, "sf0.001"), f"{storage_root(spark)}/inputs-{uuid.uuid4().hex}"
    for name in os.listdir(base):
        if not name.startswith(("documents", "pages", "embeddings", "lineitem", "orders")):
            spark.read.parquet(os.path.join(base, name)).write.parquet(f"{folder}/{name}")
    return folder
