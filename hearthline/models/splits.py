"""Exact-size train/test splits and folds, assigned without sorting or shuffling the listings."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from hearthline.operators.ranking import find_values_at_ranks

SEED = 42
FOLDS = 3
TEST_SHARE = Fraction(1, 5)


@dataclass(frozen=True)
class TrainTestSplit:
    """Listings with ``is_test`` and, for the training rows, their cross-validation ``fold``."""

    rows: DataFrame
    train_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.where(~col("is_test"))

    @property
    def test(self) -> DataFrame:
        """The held-out test rows."""
        return self.rows.where(col("is_test"))


def hold_out(
    listings: DataFrame, test_fraction: Fraction = TEST_SHARE, seed: int = SEED
) -> TrainTestSplit:
    """Hold out a reproducible random sample of exactly ``ceil(n * test_fraction)`` listings.

    Listings are ranked by a seeded hash of their id. The hash is collision-free for a single
    bigint, so distinct ids never tie at a split boundary.
    """
    n = listings.count()
    n_test = math.ceil(n * test_fraction)
    id_hash = xxhash64(lit(seed), "listing_id")
    split_idx = _assign_split_index(
        listings, id_hash, [*_fold_sizes(n - n_test), n_test]
    )
    df = listings.withColumns(
        {"is_test": split_idx == FOLDS, "fold": when(split_idx < FOLDS, split_idx)}
    )
    return TrainTestSplit(df, n - n_test, n_test)


def with_consecutive_folds(listings: DataFrame) -> DataFrame:
    """Add a ``fold`` column that splits the listings into contiguous ``listing_id`` ranges."""
    sizes = _fold_sizes(listings.count())
    return listings.withColumn(
        "fold", _assign_split_index(listings, col("listing_id"), sizes)
    )


def _fold_sizes(n: int) -> list[int]:
    return [n // FOLDS + (fold < n % FOLDS) for fold in range(FOLDS)]


def _assign_split_index(
    df: DataFrame, sort_key: Column, sizes: Sequence[int]
) -> Column:
    """Return each row's zero-based split index, for consecutive splits of the given sizes."""
    boundary_ranks = [rank for rank in accumulate(sizes[:-1]) if rank > 0]
    n_leading_empty = lit(len(sizes) - 1 - len(boundary_ranks))
    boundaries = find_values_at_ranks(df, sort_key, boundary_ranks)
    return sum(
        ((sort_key > boundary).cast("int") for boundary in boundaries), n_leading_empty
    )
