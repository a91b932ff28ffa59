"""Parse JSON text into typed columns, nulling invalid fields without affecting the others.

``from_json`` alone is too lenient for this. It reads any value into a string field, tolerates
syntax errors inside the fields it converts, and ignores trailing content after the first object.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, when, xxhash64
from pyspark.sql.types import DataType, StructType, VariantType

from hearthline.functions.numbers import finite
from hearthline.functions.times import parse_utc
from hearthline.operators.columns import with_columns_once
from hearthline.schemas import DOUBLE, STRING, TIMESTAMP, build_struct

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CHECKSUM_FIELD = "__checksum__"

# Read string fields as variants to preserve the original JSON type.
_READ_TYPE_OVERRIDES = {STRING: VariantType(), TIMESTAMP: STRING}


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one valid JSON object, ignoring surrounding whitespace.

    The text is parsed as the first element of an array, followed by its checksum. The checksum
    is read back as the second element only if the object is complete and has no trailing content.
    """
    checksum = xxhash64(text)
    wrapped = concat(
        lit("["),
        text,
        lit(f',{{"{_CHECKSUM_FIELD}":'),
        checksum.cast(STRING),
        lit("}]"),
    )
    elements = from_json(
        wrapped, f"array<struct<{_CHECKSUM_FIELD}: bigint>>", _STRICT_JSON_OPTIONS
    )
    return text.rlike(r"\A\s*+\{") & get(elements, 1)[_CHECKSUM_FIELD].eqNullSafe(
        checksum
    )


def with_json_fields(
    df: DataFrame, document: Column | str, schema: StructType
) -> DataFrame:
    """Add the top-level fields of valid JSON as columns; missing or mistyped fields are null."""
    read_types = {
        field.name: _READ_TYPE_OVERRIDES.get(field.dataType, field.dataType)
        for field in schema
    }
    parsed = from_json(document, build_struct(**read_types), _STRICT_JSON_OPTIONS)
    fields = {f.name: _cast_field(col("parsed")[f.name], f.dataType) for f in schema}
    return with_columns_once(df, {"parsed": parsed}).withColumns(fields).drop("parsed")


def flag_valid_json(df: DataFrame, column: str) -> DataFrame:
    """Add ``is_record``, which is true if the column contains exactly one valid JSON object."""
    return with_columns_once(df, {"is_record": is_json_object(col(column))})


def with_validated_json_fields(
    df: DataFrame, column: str, schema: StructType
) -> DataFrame:
    """Add ``is_record`` and the fields of valid JSON objects. The column may contain any text."""
    document = when(col("is_record"), col(column))
    return with_json_fields(flag_valid_json(df, column), document, schema)


def _cast_field(value: Column, data_type: DataType) -> Column:
    if data_type == DOUBLE:
        return finite(value)
    if data_type == TIMESTAMP:
        return parse_utc(value)
    if data_type == STRING:
        # Only JSON strings can be cast to binary, so other types become null.
        return value.try_cast("binary").cast(STRING)
    return value
