"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hearthline.functions.times import DEFAULT_AS_OF, as_utc
from hearthline.schemas import TABLES

AS_OF = DEFAULT_AS_OF


def ago(**duration: float) -> datetime:
    """Return ``AS_OF`` minus the given duration."""
    return AS_OF - timedelta(**duration)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def make_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as dictionaries without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect a DataFrame as dictionaries, with timestamps in UTC."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_mapping(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns as a dictionary. The keys must be unique."""
    pairs = [(row[key_col], row[value_col]) for row in collect_dicts(df)]
    assert len(dict(pairs)) == len(pairs), f"{key_col} is not unique"
    return dict(pairs)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action, this is the final executed plan."""
    # Unlike capturing what ``explain`` prints, this is safe when jobs are tested concurrently.
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def stopping_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Simulate a crash on call number ``call`` to the named function; expect the block to raise."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results are equal within floating-point tolerance, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for got, wanted in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(map(_is_close, got, wanted)), f"{got} is not {wanted}"


def _sort_rows(table: pa.Table) -> list[tuple]:
    rows = [
        tuple(
            as_utc(value) if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    ]
    non_float_indices = [
        i
        for i, dtype in enumerate(table.schema.types)
        if not pa.types.is_floating(dtype)
    ]
    return sorted(
        rows, key=lambda row: ([repr(row[i]) for i in non_float_indices], repr(row))
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
