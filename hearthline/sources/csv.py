"""Read and write CSV with a header row, quotes escaped by doubling, and multiline fields."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, count, when
from pyspark.sql.types import DataType, StructType

from hearthline.functions.text import (
    quoted_col,
    parse_decimal,
    parse_integer,
    nullify_missing_tokens,
)
from hearthline.schemas import DOUBLE, LONG, STRING
from hearthline.sources.files import list_entry_names

# Multiline CSV files are not splittable, so cap the number of rows per output file.
ROWS_PER_FILE = 2_000_000

_OUTPUT_FILE_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary|\..*\.crc")
_INFINITY_PATTERN = r"(?i)\A\s*[+-]?inf(inity)?\s*\z"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting only previous CSV output."""
    if unexpected := [
        name
        for name in list_entry_names(df.sparkSession, path)
        if not _OUTPUT_FILE_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{path} is not a folder of earlier CSV output: found {unexpected[0]}"
        )
    df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file or directory, treating missing-value tokens and unparsable numbers as null.

    Columns are matched to the schema by name; unmatched columns remain strings. Without a schema,
    numeric types are inferred in an extra pass. If no field contains a line break, disable
    ``multi_line`` so that a large file can be split across tasks.
    """
    raw_df = spark.read.csv(
        path, header=True, escape='"', multiLine=multi_line, enforceSchema=False
    )
    raw_df = raw_df.select(
        *(nullify_missing_tokens(quoted_col(n)).alias(n) for n in raw_df.columns)
    )
    types = (
        _infer_types(raw_df) if schema is None else {f.name: f.dataType for f in schema}
    )
    return raw_df.select(
        *(
            _cast_text(quoted_col(n), types.get(n, STRING)).alias(n)
            for n in raw_df.columns
        )
    )


def _cast_text(text: Column, data_type: DataType) -> Column:
    if data_type == DOUBLE:
        infinity = when(text.rlike(_INFINITY_PATTERN), text.try_cast(DOUBLE))
        return coalesce(parse_decimal(text), infinity)
    return text.try_cast(data_type)


def _infer_types(df: DataFrame) -> dict[str, DataType]:
    """Infer the narrowest type (bigint, double or string) that fits all values in each column."""

    def check_numeric_casts(column: Column) -> Column:
        parsed_columns = parse_integer(column, "bigint"), _cast_text(column, DOUBLE)
        return array(*(count(parsed) == count(column) for parsed in parsed_columns))

    type_flags = df.agg(
        *(check_numeric_casts(quoted_col(name)) for name in df.columns)
    ).first()
    return {
        name: LONG if is_integer else DOUBLE if is_numeric else STRING
        for name, (is_integer, is_numeric) in zip(df.columns, type_flags)
    }
