"""Streaming ingestion of backup files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from hearthline.operators.backups import FILE_KEYS
from hearthline.operators.documents import with_validated_json_fields
from hearthline.schemas import BACKUP_RECORDS, LONG, STRING, build_struct
from hearthline.session import run_concurrently
from hearthline.sources.files import join_path
from hearthline.sources.tables import DeliveryTable
from hearthline.sources.workspace import materialize, resolve_output_folder
from hearthline.streaming.runner import StreamJob, replay_table

_ANY_RECORD = build_struct(
    **{f.name: f.dataType for fields in BACKUP_RECORDS.values() for f in fields}
)
_TALLIES = build_struct(
    instance=STRING,
    log_type=STRING,
    n_lines=LONG,
    last_line_no=LONG,
    n_records=LONG,
    n_refused=LONG,
    last_refusal=build_struct(line_no=LONG, db_error=STRING),
)


def get_record_table(spark: SparkSession, folder: str, log_type: str) -> DeliveryTable:
    """Return the table of ingested, typed records for a log type."""
    schema = StructType(
        [*build_struct(instance=STRING, line_no=LONG), *BACKUP_RECORDS[log_type]]
    )
    return DeliveryTable(spark, join_path(folder, f"{log_type}_records"), schema)


def _aggregate_file_counts(counts_df: DataFrame) -> DataFrame:
    """Aggregate per-line or per-batch counts into per-file totals."""
    return counts_df.groupBy(*FILE_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("n_lines", "n_records", "n_refused")),
        *(F.max(name).alias(name) for name in ("last_line_no", "last_refusal")),
    )


def _to_line_counts(parsed_df: DataFrame) -> DataFrame:
    has_db_error = col("db_error").isNotNull()
    return parsed_df.select(
        *FILE_KEYS,
        lit(1).alias("n_lines"),
        col("line_no").alias("last_line_no"),
        col("is_record").cast("int").alias("n_records"),
        has_db_error.cast("int").alias("n_refused"),
        when(has_db_error, struct("line_no", "db_error")).alias("last_refusal"),
    )


def build_ingest_job(lines: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends records to one table per log type and tracks per-file line counts.

    Each line is parsed once. Every batch writes its own counts, which are aggregated on read.
    """
    spark = lines.sparkSession
    counts_table = DeliveryTable(spark, join_path(folder, "file_tallies"), _TALLIES)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            with_validated_json_fields(batch_df, "line", _ANY_RECORD).drop("line")
        )
        writes = [
            partial(
                counts_table.write,
                _aggregate_file_counts(_to_line_counts(parsed_df)),
                batch_id,
            )
        ]
        for log_type in BACKUP_RECORDS:
            records_df = parsed_df.where(
                col("is_record") & (col("log_type") == log_type)
            )
            writes.append(
                partial(
                    get_record_table(spark, folder, log_type).write,
                    records_df,
                    batch_id,
                )
            )
        run_concurrently(batch_df.sparkSession, writes)

    def read_file_counts() -> DataFrame:
        return _aggregate_file_counts(counts_table.read()).select(
            *FILE_KEYS,
            "n_lines",
            "last_line_no",
            "n_records",
            (col("n_lines") - col("n_records")).alias("n_malformed"),
            "n_refused",
            col("last_refusal.db_error").alias("last_error"),
        )

    return StreamJob(lines, folder, "backup_ingest", ingest_batch, read_file_counts)


def stream_backup_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the backup lines through the ingest job; return each file's counts."""
    folder = resolve_output_folder(spark, output_dir, "stream")
    return build_ingest_job(
        replay_table(spark, data_dir, "backup_lines"), folder
    ).catch_up()
