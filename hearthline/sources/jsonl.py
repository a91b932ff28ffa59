"""Read and write the JSON Lines backups used to rebuild the log tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    instr,
    monotonically_increasing_id,
    substr,
    substring_index,
)

from hearthline.operators.joins import lookup_join
from hearthline.schemas import BACKUP_LINES
from hearthline.sources.files import (
    join_path,
    exists,
    resolve_hadoop_path,
    written_once,
)
from hearthline.sources.frames import create_local_dataframe
from hearthline.sources.workspace import materialize

_UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_backup(
    records: DataFrame, backup_dir: str, log_type: str, delivery_id: str | int
) -> None:
    """Idempotently append a batch to a log's backup, omitting null fields such as ``db_error``."""
    path = join_path(backup_dir, log_type, f"delivery-{delivery_id}")
    if exists(records.sparkSession, path):
        return
    with written_once(records.sparkSession, path) as staging_dir:
        records.write.options(ignoreNullFields=True, **_UTC_TIMESTAMP_OPTIONS).json(
            staging_dir
        )


def read_backup_lines(spark: SparkSession, backup_dir: str) -> DataFrame:
    """Read the files under ``<backup_dir>/<log type>/`` as numbered ``backup_lines`` rows.

    Each file is treated as one instance. Large files are read in parallel blocks, and only the
    per-block line counts are sorted. Returns an empty DataFrame if the directory does not exist.
    """
    if not exists(spark, backup_dir):
        return create_local_dataframe(spark, [], BACKUP_LINES)
    root = (
        resolve_hadoop_path(spark, backup_dir)[1].toUri().getRawPath().rstrip("/") + "/"
    )
    file_path = col("_metadata.file_path")
    lines = materialize(
        spark.read.text(backup_dir, recursiveFileLookup=True).select(
            substr(file_path, instr(file_path, root) + len(root)).alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("file").orderBy("block"))
    offsets = (
        lines.groupBy("file", "block")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file", "block", (cumulative_lines - col("last_serial")).alias("offset")
        )
    )
    return lookup_join(lines, offsets, ["file", "block"]).select(
        substr("file", instr("file", "/") + 1).alias("instance"),
        substring_index("file", "/", 1).alias("log_type"),
        (col("serial") + col("offset")).alias("line_no"),
        "line",
    )
