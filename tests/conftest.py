import os
import tempfile

import pytest

from starhouse.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run in local mode, so they set their own checkpoint folder.
    session = build_session(
        app_name="starhouse-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="starhouse-test-"),
                    "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="starhouse-test-sql-")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="starhouse-case-")
