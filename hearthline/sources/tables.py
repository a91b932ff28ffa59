"""Parquet table utilities, including tables whose writes are safe to retry after a failure.

Each table expects one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    concat_ws,
    count,
    lit,
    max_by,
    md5,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import DateType, StructField, StructType

from hearthline.functions.times import utc_date
from hearthline.schemas import LONG, TABLES, STRING, build_struct
from hearthline.sources.files import join_path, exists, list_entry_names, written_once
from hearthline.sources.frames import create_local_dataframe

LOG_DATE = "log_date"
DELIVERY = "delivery"

# Lookup IDs are grouped into about ID_BINS bins, then merged into at most ID_RANGES ranges.
ID_BINS = 4096
ID_RANGES = 16

# Skip the gap search when IDs occupy at least this fraction of the blocks between min and max.
ID_BLOCK_BITS = 12
FILLED_BLOCKS = 0.8

# Number of batches between full compactions of an upsert table.
COMPACT_EVERY = 16


def get_table_path(data_dir: str, name: str) -> str:
    """Return an input table's path: a single file or a folder, optionally partitioned by date."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(get_table_path(data_dir, name))


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def build_id_stats(key: str) -> Column:
    """Build an aggregate of an integer column's min, max and approximate distinct block count."""
    block_count = approx_count_distinct(shiftright(key, ID_BLOCK_BITS))
    return struct(F.min(key), F.max(key), block_count).alias("extent")


def compute_id_ranges(
    rows: DataFrame, key: str, id_stats: Row | None = None
) -> list[tuple[int, int]]:
    """Compute a few ranges that cover all values of an integer column, skipping its widest gaps.

    An outlying old ID gets its own range instead of stretching one across the entire history.
    Pass ``id_stats`` precomputed with ``build_id_stats`` to save a pass over the rows.
    """
    low, high, block_count = id_stats or rows.agg(build_id_stats(key)).first()["extent"]
    if low is None or block_count >= FILLED_BLOCKS * ((high - low) >> ID_BLOCK_BITS):
        return [] if low is None else [(low, high)]
    bins = rows.groupBy(shiftright(key, ((high - low) // ID_BINS).bit_length()))
    bounds = sorted(
        tuple(row[1:]) for row in bins.agg(F.min(key), F.max(key)).dropna().collect()
    )
    gap_indices = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_points = sorted([0, *gap_indices[: ID_RANGES - 1], len(bounds)])
    return [
        (bounds[start][0], bounds[stop - 1][1])
        for start, stop in pairwise(split_points)
    ]


def _overlaps_any_range(
    ranges: Sequence[tuple[int, int]], lowest: str, highest: str
) -> Column:
    overlaps = ((col(highest) >= low) & (col(lowest) <= high) for low, high in ranges)
    return reduce(or_, overlaps, lit(False))


def prune_by_id_ranges(
    existing_df: DataFrame, rows: DataFrame, key: str, id_stats: Row | None = None
) -> DataFrame:
    """Filter ``existing_df`` to the integer key ranges of ``rows``, so scans can skip the rest."""
    return existing_df.where(
        _overlaps_any_range(compute_id_ranges(rows, key, id_stats), key, key)
    )


def exclude_existing_ids(
    rows: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose integer key is not in ``existing_df``."""
    return rows.join(prune_by_id_ranges(existing_df, rows, key), key, "left_anti")


@dataclass(frozen=True)
class KeyedTable:
    """An append-only table that deduplicates by key across writes.

    Existing keys are read from the table itself, so retrying a partial append adds only the
    missing rows. If ``dated_by`` is set, the table is partitioned by that column's UTC date.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    dated_by: str | None = None

    def read(self) -> DataFrame:
        """Read all rows, including ``log_date`` if the table is partitioned by date."""
        partition_fields = [StructField(LOG_DATE, DateType())] if self.dated_by else []
        return read_if_exists(
            self.spark, self.path, StructType([*self.schema, *partition_fields])
        )

    def append_new(self, rows: DataFrame) -> None:
        """Append rows whose key is not yet in the table. Input keys must be non-null and unique."""
        if exists(self.spark, self.path):
            existing_df, first_key = self.read(), self.keys[0]
            if self.schema[first_key].dataType == LONG:
                existing_df = prune_by_id_ranges(existing_df, rows, first_key)
            rows = rows.join(
                existing_df.select(*self.keys), list(self.keys), "left_anti"
            )
        self.append(rows)

    def append(self, rows: DataFrame) -> None:
        """Append rows without checking for existing keys. The caller must ensure they are new."""
        rows = rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        if not self.dated_by:
            rows.write.mode("append").parquet(self.path)
            return
        # Rebalancing keeps the file count per date low while splitting skewed dates across tasks.
        dated_df = rows.withColumn(LOG_DATE, utc_date(self.dated_by)).hint(
            "rebalance", LOG_DATE
        )
        dated_df.write.mode("append").partitionBy(LOG_DATE).parquet(self.path)


def compute_delivery_id(rows: DataFrame, *columns: str) -> str:
    """Compute a deterministic content hash, so a redelivered batch gets the same ID."""
    digest = F.sum(xxhash64(*columns).cast("decimal(20,0)"))
    return rows.agg(md5(concat_ws(":", count("*"), digest))).first()[0]


@dataclass(frozen=True)
class DeliveryTable:
    """A table partitioned by delivery ID. Writing the same delivery again leaves it unchanged.

    With an integer ``key``, each partition path also records the min and max key, so lookups
    can prune deliveries that cannot match.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str | None = None

    def write(self, rows: DataFrame, delivery_id: str | int) -> None:
        """Write one delivery's rows idempotently."""
        key_partitions = []
        if self.key:
            low, high = rows.agg(F.min(self.key), F.max(self.key)).first()
            key_partitions = [f"lowest={low or 0}", f"highest={high or 0}"]
        with written_once(self.spark, self._folder(delivery_id)) as staging_path:
            rows.select(*self.schema.names).write.parquet(
                join_path(staging_path, *key_partitions)
            )

    def read_one(self, delivery_id: str | int) -> DataFrame:
        """Read the rows of one delivery."""
        rows = read_if_exists(self.spark, self._folder(delivery_id), self.schema)
        return rows.select(*self.schema.names)

    def read(self) -> DataFrame:
        """Read the rows of all deliveries."""
        return self._labelled().select(*self.schema.names)

    def deliveries(self) -> list[str]:
        """List the stored delivery IDs."""
        prefix = f"{DELIVERY}="
        names = list_entry_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def others_near(self, rows: DataFrame, delivery_id: str | int) -> DataFrame:
        """Read rows from other deliveries that fall within the key ranges of ``rows``.

        The given delivery is excluded because an earlier attempt may already have written it.
        """
        ranges = (
            compute_id_ranges(rows, self.key) if exists(self.spark, self.path) else []
        )
        other_deliveries_df = self._labelled().where(col(DELIVERY) != str(delivery_id))
        in_range = _overlaps_any_range(
            ranges, "lowest", "highest"
        ) & _overlaps_any_range(ranges, self.key, self.key)
        return other_deliveries_df.where(in_range).select(*self.schema.names)

    def unseen(self, rows: DataFrame, delivery_id: str | int) -> DataFrame:
        """Return the rows whose key does not exist in any other delivery."""
        return rows.join(self.others_near(rows, delivery_id), self.key, "left_anti")

    def _folder(self, delivery_id: str | int) -> str:
        return join_path(self.path, f"{DELIVERY}={delivery_id}")

    def _labelled(self) -> DataFrame:
        key_range_fields = build_struct(lowest=LONG, highest=LONG) if self.key else []
        schema = StructType(
            [*self.schema, StructField(DELIVERY, STRING), *key_range_fields]
        )
        return read_if_exists(self.spark, self.path, schema)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table of the latest row per key. Batch IDs must be consecutive from 0.

    Most batches store only changed rows. Every ``COMPACT_EVERY``-th batch stores a full snapshot,
    so readers never need the batches before it and they can be expired.
    """

    batches: DeliveryTable
    keys: Sequence[str]

    def write(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert one batch's rows, compacting the table when due."""
        if batch_id and batch_id % COMPACT_EVERY == 0:
            updates_df = self._merged([*self._up_to(batch_id - 1), updates_df])
        self.batches.write(updates_df, batch_id)

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._merged(
            self._up_to(max(map(int, self.batches.deliveries()), default=0))
        )

    def _up_to(self, last: int) -> list[DataFrame]:
        return [
            self.batches.read_one(i)
            for i in range(last - last % COMPACT_EVERY, last + 1)
        ]

    def _merged(self, batches: list[DataFrame]) -> DataFrame:
        indexed_dfs = (df.withColumn(DELIVERY, lit(i)) for i, df in enumerate(batches))
        value_columns = [
            name for name in self.batches.schema.names if name not in self.keys
        ]
        latest_row = max_by(struct(*value_columns), DELIVERY).alias("row")
        merged_df = (
            reduce(DataFrame.unionByName, indexed_dfs)
            .groupBy(*self.keys)
            .agg(latest_row)
        )
        return merged_df.select(*self.keys, "row.*")
