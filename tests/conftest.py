"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hearthline.operators import joins
from hearthline.session import build_session, settings
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmx4g"
    os.environ.setdefault("_JAVA_OPTIONS", jvm_options)
    session = build_session("local[*]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def nothing_fits_a_broadcast(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force the join strategy for two large tables, where only the hot keys can be broadcast."""
    monkeypatch.setattr(joins, "TRUSTED_ESTIMATE_BYTES", -1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
