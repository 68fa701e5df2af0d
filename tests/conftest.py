import os
import sys
import tempfile

import pytest
from frames import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from vicinity.session import build_session

    s = build_session(
        "local[4]",
        spark_sql_shuffle_partitions="8",
        spark_driver_memory="6g",
        spark_sql_warehouse_dir=tempfile.mkdtemp(prefix="vicinity-warehouse-"),
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vicinity-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return data_dir("sf0.001")
