"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests import reference as R

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("postwire-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys, beside the scale folders."""
    return f"{DATA_DIR}/odd"


@pytest.fixture(scope="module", params=["sf001", "odd"])
def landed(request):
    """A landed topic read in plain Python: its rows, one row per position, and their decoded records."""
    folder = request.getfixturevalue(request.param)
    rows = pq.read_table(f"{folder}/raw_topic.parquet").to_pylist()
    distinct = {}
    for row in rows:
        distinct.setdefault((row["topic"], row["partition"], row["offset"]), row)
    decoded = {pos: R.record(row["value"]) for pos, row in distinct.items()}
    return folder, rows, distinct, decoded
