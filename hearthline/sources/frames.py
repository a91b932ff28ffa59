"""Convert small data, such as model weights and scores, between Python objects and DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame as a local relation, which has a known size and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def single_row(
    spark: SparkSession, values: Mapping[str, object], schema: StructType
) -> DataFrame:
    """Create a single-row DataFrame, ignoring extra keys and setting missing fields to null."""
    return create_local_dataframe(
        spark, [[values.get(name) for name in schema.names]], schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame, raising if it exceeds ``limit`` rows to protect driver memory."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}")
    return rows
