"""Input table schemas. Prices are in lakhs and timestamps are in UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


RAW_LISTINGS = build_struct(
    listing_id=LONG,
    location=STRING,
    size=STRING,
    total_sqft=STRING,
    bath=DOUBLE,
    price=DOUBLE,
    note=STRING,
)

TRAINING_LISTINGS = build_struct(
    listing_id=LONG,
    location=STRING,
    total_sqft=DOUBLE,
    bath=DOUBLE,
    price=DOUBLE,
    bhk=INT,
)

MODEL_BUNDLES = build_struct(
    variant=STRING,
    model_role=STRING,
    model_version=LONG,
    saved_ts=TIMESTAMP,
    data_columns=ArrayType(STRING),
    weights=ArrayType(DOUBLE),
    intercept=DOUBLE,
    metadata=STRING,
)

PREDICTION_REQUESTS = build_struct(
    request_id=LONG,
    ts=TIMESTAMP,
    service=STRING,
    total_sqft=STRING,
    location=STRING,
    bhk=STRING,
    bath=STRING,
    session_id=STRING,
    user_ip=STRING,
)

FEEDBACK_REQUESTS = build_struct(
    request_id=LONG,
    ts=TIMESTAMP,
    service=STRING,
    prediction_id=LONG,
    feedback_type=STRING,
    feedback_value=DOUBLE,
    feedback_text=STRING,
    session_id=STRING,
    user_ip=STRING,
)

PREDICTION_LOGS = build_struct(
    id=LONG,
    ts=TIMESTAMP,
    variant=STRING,
    location=STRING,
    sqft=DOUBLE,
    bhk=INT,
    bath=INT,
    prediction=DOUBLE,
    prediction_time_ms=DOUBLE,
    session_id=STRING,
    user_ip=STRING,
)

USER_FEEDBACK = build_struct(
    id=LONG,
    prediction_id=LONG,
    feedback_type=STRING,
    feedback_value=DOUBLE,
    feedback_text=STRING,
    feedback_ts=TIMESTAMP,
    user_ip=STRING,
)

FEATURE_LOGS = build_struct(id=LONG, prediction_id=LONG, features=STRING, ts=TIMESTAMP)

BACKUP_LINES = build_struct(instance=STRING, log_type=STRING, line_no=LONG, line=STRING)

METRIC_SAMPLES = build_struct(
    instance=STRING,
    metric=STRING,
    variant=STRING,
    label=STRING,
    ts=TIMESTAMP,
    value=DOUBLE,
)

STORED_OBJECTS = build_struct(
    project=STRING,
    object_key=STRING,
    size_bytes=LONG,
    modified_ts=TIMESTAMP,
    body=STRING,
)

_NAME_VALUE_ENTRIES = ArrayType(build_struct(name=STRING, value=STRING))

TRAINING_RUNS = build_struct(
    run_id=LONG,
    experiment_id=LONG,
    model_type=STRING,
    started_ts=TIMESTAMP,
    tuned_params=_NAME_VALUE_ENTRIES,
    all_params=_NAME_VALUE_ENTRIES,
    metrics=_NAME_VALUE_ENTRIES,
)

TABLES = {
    "raw_listings": RAW_LISTINGS,
    "training_listings": TRAINING_LISTINGS,
    "model_bundles": MODEL_BUNDLES,
    "prediction_requests": PREDICTION_REQUESTS,
    "feedback_requests": FEEDBACK_REQUESTS,
    "prediction_logs": PREDICTION_LOGS,
    "user_feedback": USER_FEEDBACK,
    "feature_logs": FEATURE_LOGS,
    "backup_lines": BACKUP_LINES,
    "metric_samples": METRIC_SAMPLES,
    "stored_objects": STORED_OBJECTS,
    "training_runs": TRAINING_RUNS,
}

# Event-time column of each log table.
LOG_TIME_COLUMNS = {
    "prediction_logs": "ts",
    "user_feedback": "feedback_ts",
    "feature_logs": "ts",
}

PREDICTION_BACKUP = "predictions"
FEEDBACK_BACKUP = "feedback"

# Backup record schemas by log type. db_error is set only on records that a log table rejected.
BACKUP_RECORDS = {
    PREDICTION_BACKUP: build_struct(
        prediction_id=LONG,
        **{
            field.name: field.dataType
            for field in PREDICTION_LOGS
            if field.name != "id"
        },
        db_error=STRING,
    ),
    FEEDBACK_BACKUP: build_struct(
        ts=TIMESTAMP,
        prediction_id=LONG,
        feedback_type=STRING,
        feedback_value=DOUBLE,
        feedback_text=STRING,
        user_ip=STRING,
        db_error=STRING,
    ),
}
