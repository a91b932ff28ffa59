"""Transformations for JSON Lines log backups loaded with the ``backup_lines`` schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    from_json,
    isnull,
    row_number,
    sha2,
    struct,
    trim,
    when,
)

from hearthline.operators.documents import flag_valid_json, with_validated_json_fields
from hearthline.operators.feedback import ORPHAN, flag_orphans
from hearthline.operators.joins import lookup_join
from hearthline.operators.ranking import get_top_n_per_group
from hearthline.schemas import (
    BACKUP_RECORDS,
    FEEDBACK_BACKUP,
    PREDICTION_BACKUP,
    STRING,
    build_struct,
)
from hearthline.sources.workspace import materialize

RESTORED = "restored"
DUPLICATE = "duplicate"
INVALID = "invalid"

FILE_KEYS = ("instance", "log_type")


def line_digest() -> Column:
    """Return the SHA-256 hash of the trimmed line, used as a deduplication key across files."""
    return sha2(trim("line"), 256)


def parse_records(lines: DataFrame, log_type: str) -> DataFrame:
    """Parse one log type's lines into fields, skipping empty, truncated and concatenated lines."""
    log_lines = lines.where(col("log_type") == log_type)
    parsed = with_validated_json_fields(log_lines, "line", BACKUP_RECORDS[log_type])
    return parsed.where("is_record").drop("is_record")


def tail_files(lines: DataFrame, n: int) -> DataFrame:
    """Return valid records in each file's last ``n`` lines, with an oldest-first ``position``."""
    last_lines = get_top_n_per_group(lines, FILE_KEYS, [desc("line_no")], n)
    records = flag_valid_json(last_lines, "line").where("is_record")
    position = row_number().over(Window.partitionBy(*FILE_KEYS).orderBy("line_no"))
    return records.select(*FILE_KEYS, "line_no", position.alias("position"), "line")


def find_missing_predictions(lines: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return backed-up predictions missing from the log, deduplicated by ``line_digest``."""
    records = materialize(
        parse_records(lines, PREDICTION_BACKUP)
        .dropna(subset=["variant", "ts"])
        .select(
            *BACKUP_RECORDS[PREDICTION_BACKUP].names, line_digest().alias("line_digest")
        )
    )
    missing = flag_orphans(records, predictions).where(
        col("is_orphan") | isnull("prediction_id")
    )
    return missing.drop("prediction_id", "db_error", "is_orphan").dropDuplicates(
        ["line_digest"]
    )


def find_rejected_feedback(lines: DataFrame) -> DataFrame:
    """Return feedback records that have a ``db_error``, adding ``line_digest`` and ``is_invalid``."""
    # Parse the fields as strings so they are populated regardless of their JSON type.
    raw_fields = from_json(
        "line", build_struct(prediction_id=STRING, feedback_value=STRING)
    )

    def has_type_mismatch(name: str) -> Column:
        return raw_fields[name].isNotNull() & col(name).isNull()

    is_invalid = (
        isnull("feedback_type")
        | has_type_mismatch("prediction_id")
        | has_type_mismatch("feedback_value")
    )
    rejected = parse_records(lines, FEEDBACK_BACKUP).dropna(subset="db_error")
    return rejected.withColumns(
        {"line_digest": line_digest(), "is_invalid": is_invalid}
    )


def classify_rejected_feedback(
    rejected: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Assign each rejected record a ``status``. Repeats of a line are marked as duplicates."""
    position = struct("instance", "line_no")
    duplicates = (
        rejected.groupBy("line_digest")
        .agg(F.min(position).alias("first_place"), count("*").alias("copies"))
        .where("copies > 1")
    )
    status = (
        when(position > col("first_place"), DUPLICATE)
        .when(col("is_invalid"), INVALID)
        .when(col("is_orphan"), ORPHAN)
        .otherwise(RESTORED)
    )
    flagged = lookup_join(
        flag_orphans(rejected, predictions), duplicates, ["line_digest"]
    )
    return flagged.select(*rejected.columns, status.alias("status"))
