"""Helpers for small JSON documents and file listings on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

MAX_REPORT_ROWS = 100_000


def join_path(base_path: str, *segments: str) -> str:
    """Join path segments, preserving the URI scheme."""
    return "/".join(
        [str(base_path).rstrip("/"), *(segment.strip("/") for segment in segments)]
    )


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path."""
    target = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = target.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(target)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, target = resolve_hadoop_path(spark, path)
    return file_system.exists(target)


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """List a directory's entry names non-recursively, or return an empty list if it is missing."""
    file_system, target = resolve_hadoop_path(spark, directory)
    if not file_system.exists(target):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(target)]


def unique_name(stem: str) -> str:
    """Generate a unique file or directory name by appending a UUID to ``stem``."""
    return f"{stem}-{uuid.uuid4().hex}"


@contextmanager
def written_once(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory, then rename it to ``path`` unless that already exists.

    Readers never see partial output, and output committed by an earlier attempt is preserved.
    """
    file_system, target = resolve_hadoop_path(spark, path)
    _, staging_dir = resolve_hadoop_path(
        spark, join_path(target.getParent().toString(), unique_name("_draft"))
    )
    try:
        yield staging_dir.toString()
        if not file_system.exists(target) and not file_system.rename(
            staging_dir, target
        ):
            raise OSError(f"Could not put {path} in place")
    finally:
        file_system.delete(staging_dir, True)


def write_json_document(spark: SparkSession, path: str, document: dict) -> None:
    """Write a dictionary to a single JSON file, serializing timestamps as strings.

    The file is staged and then renamed into place, so readers never see a partial write.
    """
    file_system, target = resolve_hadoop_path(spark, path)
    _, staging_file = resolve_hadoop_path(
        spark, join_path(target.getParent().toString(), unique_name("_draft"))
    )
    content = json.dumps(document, indent=2, default=str).encode()
    stream = file_system.create(staging_file, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    # Some file systems only support rename with overwrite through the FileContext API.
    if not file_system.rename(staging_file, target):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            target.toUri(), file_system.getConf()
        )
        context.rename(staging_file, target, options)


def read_json_document(spark: SparkSession, path: str) -> dict:
    """Load a single JSON file."""
    file_system, target = resolve_hadoop_path(spark, path)
    if not file_system.exists(target):
        raise FileNotFoundError(f"There is no document at {path}")
    stream = file_system.open(target)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write a small report to a JSON file and return the rows that were written."""
    rows = report.limit(MAX_REPORT_ROWS + 1).toArrow()
    if len(rows) > MAX_REPORT_ROWS:
        raise ValueError(
            f"A report of more than {MAX_REPORT_ROWS:,} rows belongs in a table"
        )
    write_json_document(report.sparkSession, path, {"rows": rows.to_pylist()})
    return report.sparkSession.createDataFrame(rows, report.schema)


def list_objects(spark: SparkSession, store: str, prefix: str = "") -> DataFrame:
    """List the files under a store prefix, using the ``stored_objects`` schema without ``body``.

    Only file metadata is read. The ``project`` column is set to the store path.
    """
    directory = join_path(store, prefix)
    if exists(spark, directory):
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(directory)
        )
    else:
        files = spark.createDataFrame(
            [], "path string, length bigint, modificationTime timestamp"
        )
    root = resolve_hadoop_path(spark, store)[1].toString().rstrip("/") + "/"
    return files.select(
        lit(str(store)).alias("project"),
        substr("path", lit(len(root) + 1)).alias("object_key"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_ts"),
    )
