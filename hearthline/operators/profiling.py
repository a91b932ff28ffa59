"""Dataset profiling and content fingerprints for change detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    count_if,
    lit,
    md5,
    xxhash64,
    zeroifnull,
)

from hearthline.functions.text import is_missing, quoted_col

_HASH_SUM_COLUMNS = ("first_sum", "second_sum")


def _build_hash_sums(columns: Sequence[str]) -> list[Column]:
    """Build two independent row hash sums. Sums ignore order but, unlike XOR, count duplicates."""
    # xxhash64 skips nulls, so include a null flag per column to capture their positions.
    hash_inputs = [
        expr
        for name in columns
        for expr in (quoted_col(name).isNull(), quoted_col(name))
    ]
    hashes = {name: xxhash64(lit(name), *hash_inputs) for name in _HASH_SUM_COLUMNS}
    return [
        F.sum(row_hash.cast("decimal(28,0)")).alias(name)
        for name, row_hash in hashes.items()
    ]


def _build_fingerprint_column() -> Column:
    return md5(concat_ws(":", "n_rows", *_HASH_SUM_COLUMNS)).alias("fingerprint")


def compute_fingerprints(
    df: DataFrame, content_cols: Sequence[str], by: str
) -> DataFrame:
    """Compute a content fingerprint per group, plus one for the whole table (``scope`` 'all')."""
    group_totals = df.groupBy(by).agg(
        count("*").alias("n_rows"), *_build_hash_sums(content_cols)
    )
    table_totals = group_totals.agg(
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("n_rows", *_HASH_SUM_COLUMNS)
        )
    )
    return group_totals.select(
        lit(by).alias("scope"), by, "n_rows", _build_fingerprint_column()
    ).union(
        table_totals.select(lit("all"), lit(""), "n_rows", _build_fingerprint_column())
    )


def profile_table(df: DataFrame, id_cols: Sequence[str] = ("listing_id",)) -> dict:
    """Compute the shape, column types, missing counts and content fingerprint in one pass."""
    content_cols = [name for name in df.columns if name not in id_cols]
    missing_expr = array(*(count_if(is_missing(field)) for field in df.schema))
    totals = df.agg(
        count("*").alias("n_rows"),
        missing_expr.alias("missing"),
        *_build_hash_sums(content_cols)
    )
    n_rows, missing_counts, fingerprint = totals.select(
        "n_rows", "missing", _build_fingerprint_column()
    ).first()
    return {
        "n_rows": n_rows,
        "n_columns": len(df.columns),
        "fingerprint": fingerprint,
        "columns": [
            {
                "name": field.name,
                "type": field.dataType.simpleString(),
                "n_missing": n_missing,
            }
            for field, n_missing in zip(df.schema, missing_counts)
        ],
    }
