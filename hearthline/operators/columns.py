"""Add columns that are expensive to compute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from hearthline.functions.text import quoted_col


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns, evaluating each expression exactly once per row.

    Spark inlines a regular column's expression into every filter and aggregate that uses it,
    which multiplies the cost of parsing. Emitting the columns from a generator prevents this.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in columns
    ]
    return df.select(*passthrough_cols, inline(array(values)))
