"""Scratch space on storage shared by all cluster nodes."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hearthline.session import is_local
from hearthline.sources.files import join_path, resolve_hadoop_path, unique_name

log = logging.getLogger(__name__)

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="hearthline-"))
    return spark_context.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared folder."""
    return join_path(get_shared_folder(spark), "hearthline", unique_name(purpose))


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if provided, otherwise generate a new output path for the job."""
    if output_dir is not None:
        return str(output_dir)
    folder = new_folder_path(spark, job_name)
    log.info("Writing to %s", folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table that survives executor loss.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics.
    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    spark = rows.sparkSession
    path = new_folder_path(spark, "scratch")
    rows.write.mode("errorifexists").parquet(path)
    scratch_paths = _scoped_tables.get()
    if scratch_paths is None:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
    else:
        scratch_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables materialized in this block so streams do not accumulate them."""
    scratch_paths: list[str] = []
    token = _scoped_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
