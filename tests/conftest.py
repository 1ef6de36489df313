from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from adlantern.schemas import EVENTS, IMPRESSIONS
from adlantern.session import local_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = local_session(cores=8, shuffle_partitions=8, app="adlantern-tests")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adlantern-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables."""
    return os.environ["TEST_DATA_DIR"]


def make_events(spark: SparkSession, rows: list[tuple]):
    return spark.createDataFrame(rows, EVENTS)


def make_impressions(spark: SparkSession, rows: list[tuple]):
    return spark.createDataFrame(rows, IMPRESSIONS)
