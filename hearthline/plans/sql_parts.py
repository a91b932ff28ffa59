"""Shared SQL fragments for the DuckDB reference queries that reproduce the jobs' results.

The queries compute each result as simply as possible and share no code with the jobs. They run
against views named after the input tables and return timezone-naive UTC timestamps.
"""

AS_OF = "TIMESTAMP '2024-01-31 00:00:00'"

MISSING_TOKENS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""


def to_utc(ts: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({ts}))"


def finite(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_decimal(text: str) -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    pattern = r"^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$"
    return finite(f"try_cast(regexp_extract({text}, '{pattern}', 1) AS DOUBLE)")


def parse_integer(text: str) -> str:
    """Return SQL that parses a string as a 32-bit integer, or null if invalid."""
    return (
        rf"try_cast(regexp_extract({text}, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)"
    )


def strip_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')"


def json_object(text: str) -> str:
    """Return SQL that yields the string if it is a single JSON object, otherwise null."""
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT' THEN {text} END"


def json_text(document: str, key: str) -> str:
    """Return SQL that extracts a top-level JSON string field."""
    return f"CASE WHEN json_type({document}, '$.{key}') = 'VARCHAR' THEN {document}->>'$.{key}' END"


def json_integer(document: str, key: str, data_type: str = "BIGINT") -> str:
    """Return SQL that extracts a top-level JSON integer field."""
    is_integer = f"json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast({document}->>'$.{key}' AS {data_type}) END"


def json_number(document: str, key: str) -> str:
    """Return SQL that extracts a top-level JSON numeric field as a finite double."""
    is_number = f"json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return finite(
        f"CASE WHEN {is_number} THEN try_cast({document}->>'$.{key}' AS DOUBLE) END"
    )


def json_time(document: str, key: str) -> str:
    """Return SQL that parses a top-level JSON string field as a UTC timestamp."""
    pattern = r"^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$"
    return f"try_cast(regexp_extract({json_text(document, key)}, '{pattern}') AS TIMESTAMP)"


def location_weight(bundle_alias: str, location: str) -> str:
    """Return SQL for a bundle's location weight, or null if the location is unknown."""
    return f"{bundle_alias}.weights[3 + list_position({bundle_alias}.data_columns[4:], lower({location}))]"


def estimate(bundle_alias: str, area_column: str) -> str:
    """Return SQL for a bundle's unrounded price from area, ``bath``, ``bhk`` and ``location``."""
    weights = f"{bundle_alias}.weights"
    return f"""({bundle_alias}.intercept + {weights}[1] * {area_column} + {weights}[2] * bath
        + {weights}[3] * bhk + coalesce({location_weight(bundle_alias, "location")}, 0))"""


def r2(actual: str, error: str) -> str:
    """Return a SQL aggregate for R-squared, which is null if all actual values are equal."""
    return f"""CASE WHEN min({actual}) < max({actual})
        THEN 1 - avg({error} * {error}) / var_pop({actual}) END"""


def drift_percentage(reference: str, current: str) -> str:
    """Return SQL for the absolute change in a mean as a percentage of the reference mean."""
    return f"""CASE WHEN {current} IS NULL THEN NULL WHEN {reference} = 0 THEN 0
        ELSE abs({current} - {reference}) / {reference} * 100 END"""


LATEST_BUNDLES = """(
    SELECT * FROM model_bundles
    QUALIFY model_version = max(model_version) OVER (PARTITION BY model_role))"""

PREDICTIONS = f"""(
    SELECT * REPLACE ({to_utc("ts")} AS ts, {finite("sqft")} AS sqft,
        {finite("prediction")} AS prediction, {finite("prediction_time_ms")} AS prediction_time_ms)
    FROM prediction_logs)"""

# Feedback joined to its prediction; rows without a matching prediction are dropped.
FEEDBACK = f"""(
    SELECT p.*, f.id AS feedback_id, feedback_type, {to_utc("feedback_ts")} AS feedback_ts,
        {finite("feedback_value")} AS given,
        CASE WHEN feedback_type = 'rating' THEN given END AS stars,
        CASE WHEN feedback_type IN ('rating', 'actual_price') THEN given
             WHEN feedback_type = 'accurate' THEN 5
             WHEN feedback_type IN ('too_high', 'too_low') THEN 2 END AS score,
        CASE WHEN feedback_type = 'actual_price' THEN abs(given - prediction) END AS abs_error
    FROM user_feedback f JOIN {PREDICTIONS} p ON p.id = f.prediction_id)"""

SNAPSHOTS = f"""(
    SELECT id, prediction_id, {to_utc("ts")} AS ts, {json_text("features", "location")} AS location,
        {json_number("features", "total_sqft")} AS total_sqft,
        {json_number("features", "bhk")} AS bhk,
        {json_number("features", "bath")} AS bath,
        {json_number("features", "prediction")} AS prediction
    FROM feature_logs)"""

TYPED_REQUESTS = f"""(
    SELECT *, total_sqft IS NULL OR location IS NULL OR bhk IS NULL OR bath IS NULL AS fails
    FROM (
        SELECT DISTINCT request_id, {to_utc("ts")} AS ts, service, location,
            {parse_decimal("total_sqft")} AS total_sqft, {parse_integer("bhk")} AS bhk,
            {parse_integer("bath")} AS bath
        FROM prediction_requests))"""
