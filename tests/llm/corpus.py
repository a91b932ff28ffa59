"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthline.sources.frames import create_local_dataframe

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "so", "pe"],
    "bb": ["sch", "ung", "ber", "ä", "tz", "ein", "ge", "öl"],
    "cc": ["да", "но", "ми", "ть", "ще", "ра", "ло", "ик"],
}
_WORDS = {
    lang: list(map("".join, product(parts, repeat=3)))
    for lang, parts in SYLLABLES.items()
}

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "key row words lines start span digest block node size shard slot cut kept score n_words "
    "host path token page pattern verdict doomed repeat scan tokens found counts a.b"
).split()


def words(seed: object, n_words: int, lang: str = "aa") -> list[str]:
    """Return random words, deterministic for a given seed."""
    return random.Random(str(seed)).choices(_WORDS[lang], k=n_words)


def generate_text(seed: object, n_words: int, lang: str = "aa") -> str:
    """Generate a text of ``n_words`` random words, split into eight-word sentences."""
    tokens = words(seed, n_words, lang)
    return " ".join(
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, n_words, 8)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank and very long texts, null and reused ids, and a duplicate."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "?! 12 \x00 \U0001f600\u00a0\u2003"),
        (904, generate_text("long", 40_000)),
        (905, "x" * 30_000),
        (906, generate_text("twice", 40)),
        (906, generate_text("twice", 40)),
        (906, generate_text("same id", 40)),
        (None, generate_text("no id", 40)),
        (None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal string column for each name in ``CLASHING_COLUMNS``."""
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, ``extra_schema`` and the clashing columns."""
    df = create_local_dataframe(spark, rows, f"doc_id long, text string{extra_schema}")
    # The coalesce stops Spark from evaluating expressions on the local relation at planning time.
    return with_clashing_columns(df.coalesce(3))


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, for comparing results."""
    if isinstance(rows, DataFrame):
        rows = (row.values() for row in rows.toArrow().to_pylist())
    return sorted(map(tuple, rows), key=repr)
