"""Shuffle documents into shards of roughly equal byte size using histogram sort.

Documents are ordered by a hash key. Each pass counts the exact bytes between probe keys and adds
probes wherever a shard boundary is outside the tolerance. These passes read only each document's
key and size; the text is shuffled once, at the end. All of this uses native Spark SQL.

The probes also split each shard into ranges of bounded size with known row counts, so slots
within a shard can be numbered in parallel.
"""

import math
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from hearthline.llm.corpus import store
from hearthline.session import get_fixed_partition_count
from hearthline.sources.files import unique_name
from hearthline.sources.workspace import scratch_scope

# The sort key is a text hash followed by an ID hash, so identical texts sort together.
TEXT_BITS, ID_BITS = 42, 20
PROBES_PER_BOUNDARY = 64
RANGES_PER_TASK = 8


@dataclass(frozen=True)
class ShardingConfig:
    """Shard count and size tolerances.

    Each boundary is within ``tolerance`` (a fraction of the shard size) of its target, or as close
    as document boundaries allow. It may shift by up to ``group_tolerance`` to keep identical texts
    together; larger groups are split. Each task sorts ranges of at most ``range_bytes``.
    """

    shards: int = 16
    tolerance: float = 0.001
    group_tolerance: float = 0.05
    range_bytes: int = 1 << 30
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.range_bytes < 1:
            raise ValueError("shards and range_bytes must be positive")


class KeyRange(NamedTuple):
    """A histogram bucket between two probes: minimum key, maximum key, row count and byte size."""

    low: int
    high: int
    rows: int
    size: int

    @property
    def is_one_text(self) -> bool:
        """Whether all rows in the range have the same text hash."""
        return self.low >> ID_BITS == self.high >> ID_BITS

    def probes(self, count: int) -> set[int]:
        """Return evenly spaced split keys, aligned to text hashes if the range has several."""
        shift = 0 if self.is_one_text else ID_BITS
        keys = (
            self.low + (self.high - self.low) * n // count for n in range(1, count + 1)
        )
        return {
            key >> shift << shift for key in keys if key >> shift << shift > self.low
        }


def assign_shards(
    docs: DataFrame, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, replacing any existing ones with those names.

    ``size`` is the text's UTF-8 byte length plus 1, so it is 1 for null or empty text. Slots are
    consecutive from 0 within each shard. The order depends on IDs, texts and the seed, not on input
    partitioning or order. Rows with the same ID (including null) and text get consecutive slots in
    one shard. Some shards may be empty if documents are few or very long. Empty input returns no
    rows.
    """
    key_col = unique_name("key")
    range_col = unique_name("range")
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    keyed_df = docs.withColumns({"size": size, key_col: _sort_key(config.seed)})
    with scratch_scope(docs.sparkSession):
        keys_df = store(keyed_df.select(col(key_col).alias("key"), "size"))
        boundaries, ranges = find_shard_boundaries(keys_df, config)
        ranges = _split_oversized_ranges(keys_df, ranges, config)

    shard_ids = [bisect_right(boundaries, key_range.low) for key_range in ranges]
    slot_offsets = []
    shard_row_counts = [0] * config.shards
    for shard_id, key_range in zip(shard_ids, ranges):
        slot_offsets.append(shard_row_counts[shard_id])
        shard_row_counts[shard_id] += key_range.rows

    bucketed_df = keyed_df.withColumn(
        range_col, _rank(col(key_col), [key_range.low for key_range in ranges[1:]])
    )
    window = Window.partitionBy(range_col).orderBy(key_col, "doc_id", xxhash64("text"))
    return bucketed_df.withColumns(
        {
            "shard": get(_long_array_literal(shard_ids), col(range_col)).cast("int"),
            "slot": get(_long_array_literal(slot_offsets), col(range_col))
            + row_number().over(window)
            - 1,
        }
    ).drop(key_col, range_col)


def write_shards(
    docs: DataFrame, path: str, config: ShardingConfig = ShardingConfig()
) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    sorted_df = assign_shards(docs, config).sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def find_shard_boundaries(
    keys_df: DataFrame, config: ShardingConfig
) -> tuple[list[int], list[KeyRange]]:
    """Return the start keys of all but the first shard, and the final ``key``/``size`` histogram."""
    full_range = KeyRange(0, (1 << TEXT_BITS + ID_BITS) - 1, 0, 0)
    ranges, probes = [], full_range.probes(PROBES_PER_BOUNDARY * config.shards)
    while probes:
        ranges = _histogram(keys_df, probes | {key_range.low for key_range in ranges})
        if not ranges:
            return [], []
        byte_offsets = list(
            accumulate((key_range.size for key_range in ranges), initial=0)
        )
        shard_size = byte_offsets[-1] / config.shards
        boundaries, probes = [], set()
        for target in (shard_size * shard_id for shard_id in range(1, config.shards)):
            index = bisect_right(byte_offsets, target) - 1
            target_range = ranges[index]
            error, boundary = min(
                (target - byte_offsets[index], target_range.low),
                (byte_offsets[index + 1] - target, target_range.high + 1),
            )
            boundaries.append(boundary)
            tolerance = (
                config.group_tolerance if target_range.is_one_text else config.tolerance
            )
            if error > tolerance * shard_size:
                probes |= target_range.probes(PROBES_PER_BOUNDARY)
    return boundaries, ranges


def _split_oversized_ranges(
    keys_df: DataFrame, ranges: list[KeyRange], config: ShardingConfig
) -> list[KeyRange]:
    """Split ranges that are too large for one task, such as those skewed by duplicate texts."""
    n_partitions = get_fixed_partition_count(keys_df.sparkSession)
    target_bytes = sum(key_range.size for key_range in ranges) / (
        n_partitions * RANGES_PER_TASK
    )
    max_bytes = min(config.range_bytes, target_bytes)
    while True:
        oversized = (key_range for key_range in ranges if key_range.size > max_bytes)
        probes = {
            key
            for key_range in oversized
            for key in key_range.probes(math.ceil(4 * key_range.size / max_bytes))
        }
        if not probes:
            return ranges
        ranges = _histogram(keys_df, probes | {key_range.low for key_range in ranges})


def _histogram(keys_df: DataFrame, probes: set[int]) -> list[KeyRange]:
    """Return the non-empty ranges between probes. Each task shuffles at most one row per range."""
    histogram_df = keys_df.groupBy(
        _rank(col("key"), sorted(probes)).alias("range")
    ).agg(F.min("key"), F.max("key"), F.count("*"), F.sum("size"))
    return sorted(KeyRange(*row) for row in histogram_df.drop("range").collect())


def _sort_key(seed: int) -> Column:
    text_hash, id_hash = (
        shiftrightunsigned(xxhash64(lit(seed), col_name), 64 - bits)
        for col_name, bits in (("text", TEXT_BITS), ("doc_id", ID_BITS))
    )
    return shiftleft(text_hash, ID_BITS) + id_hash


def _rank(key: Column, probes: list[int]) -> Column:
    """Count the sorted probes less than or equal to ``key`` using binary search."""
    steps = [1 << power for power in reversed(range(len(probes).bit_length()))]
    probe_array = _long_array_literal(probes)

    def advance(index: Column, step: Column) -> Column:
        return when(get(probe_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(_long_array_literal(steps).cast("array<int>"), lit(0), advance)


def _long_array_literal(values: list[int]) -> Column:
    """Build an ``array<long>`` literal from one SQL expression to avoid a JVM call per element."""
    return expr(f"array({', '.join(map(str, values))})").cast("array<long>")
