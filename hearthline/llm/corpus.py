"""Helpers to read corpus tables, build document keys and materialize intermediate results."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from hearthline.operators.joins import estimate_size_bytes
from hearthline.session import settings
from hearthline.sources.tables import get_table_path
from hearthline.sources.workspace import materialize, scratch_scope

# Below this size per core, a table may have too few row groups to keep all cores busy.
SMALL_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores. Tiny and large ones are left unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    should_repartition = (
        SMALL_BYTES_PER_CORE < size_bytes < num_cores * SMALL_BYTES_PER_CORE
    )
    return rows.repartition(num_cores) if should_repartition else rows


def document_key() -> Column:
    """Build a composite key that tolerates null or duplicate ids. Keys sort by id, nulls first."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add ``key`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its upstream shuffle files.

    The result survives executor loss and has known size statistics. Spark broadcasts it in a join
    only if it is small, and otherwise splits skewed keys, which it cannot do directly after an
    aggregation.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with settings(rows.sparkSession, cleanup_conf):
        return materialize(rows)


def materialize_result(spark: SparkSession, work: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``work`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(store, work())
