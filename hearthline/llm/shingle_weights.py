"""Build TF-IDF weighted shingle sets using exact document frequencies over all distinct texts.

Texts are hash-partitioned into blocks, so exact duplicates are co-located and counted once. Each
block sends its shingle counts to hash buckets as packed arrays, so a common shingle costs one
entry per block. Buckets return frequencies only for shingles shared by multiple texts. All other
shingles are unique to one text and contribute only to its total weight.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, sha2, substring, unhex, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from hearthline.llm.batches import (
    offsets_from_counts,
    iter_slices,
    segment_sums,
    concat_text_bytes,
    sanitized_text,
)
from hearthline.llm.shingles import Words
from hearthline.llm.weighted_sampling import WeightedSampler

MIN_BLOCK_BYTES = 256 << 10
BLOCK_BYTES = 4 << 20
MAX_BLOCK_BYTES = 32 << 20
DIGEST_BYTES = 16

# Node ID bit layout, high to low: fraction of unshared weight, block, rank within the block.
_SHARE_BITS, _BLOCK_BITS, _RANK_BITS = 10, 26, 26

_COUNTS = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "shingles": pa.binary(),
        "counts": pa.binary(),
    }
)
_SETS = pa.schema(
    {
        "node": pa.int64(),
        "digest": pa.binary(),
        "total": pa.float64(),
        "reach": pa.float64(),
        "n_shared": pa.int64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for detecting near duplicates: weighted Jaccard similarity of at least ``threshold``.

    Shingling ignores case and ASCII punctuation. A text shorter than ``shingle_words`` is a single
    shingle. IDF is floored at ``idf_floor`` times its maximum. Otherwise, the shingles of a text
    with thousands of near duplicates would have negligible weight, and only the edits would count.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 2 / 3
    sampler: WeightedSampler = WeightedSampler()

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.shingle_words > 0):
            raise ValueError("threshold must be in (0, 1], and shingles need a word")

    def weights(
        self, term_freqs: np.ndarray, doc_freqs: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Return logarithmic term frequency times smoothed inverse document frequency."""
        min_idf = self.idf_floor * (1 + math.log((1 + n_texts) / 2))
        idf = np.maximum(1 + np.log((1 + n_texts) / (1 + doc_freqs)), min_idf)
        return ((1 + np.log(term_freqs)) * idf).astype(np.float32)

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether the similarity meets the threshold, allowing for floating-point error."""
        return intersection >= (self.threshold - 1e-9) * union

    def reach(self, shared_weight: float, total: float) -> float:
        """Return an upper bound on a near duplicate's total weight, padded for rounding error.

        The intersection is at most ``shared_weight``, and the union is the sum of both totals minus
        the intersection.
        """
        return shared_weight * (1 + 1 / self.threshold) * (1 + 1e-6) - total


def text_digest() -> Column:
    """Return the content hash that identifies exact duplicates, as in ``build_weighted_sets``."""
    return substring(unhex(sha2(sanitized_text(), 256)), 1, DIGEST_BYTES).alias(
        "digest"
    )


def block_count(corpus_bytes: int, n_tasks: int) -> int:
    """Choose a block count that bounds block size and uses all tasks, unless blocks would be tiny.

    The bucket count equals the block count, so very large corpora use larger blocks to avoid
    near-empty packed arrays.
    """
    block_bytes = min(max(BLOCK_BYTES, math.isqrt(128 * corpus_bytes)), MAX_BLOCK_BYTES)
    return max(
        math.ceil(corpus_bytes / block_bytes),
        min(2 * n_tasks, corpus_bytes // MIN_BLOCK_BYTES),
        1,
    )


def build_weighted_sets(
    docs: DataFrame, config: SimilarityConfig, n_texts: int, n_blocks: int
) -> DataFrame:
    """Return one row per distinct text with enough shared weight to have a near duplicate.

    Each row has the text's ``digest``, ``total`` weight and ``reach``, its ``n_shared`` shared
    ``shingles`` (packed int64) with their ``weights`` (packed float32), and its LSH ``bands``.
    ``node`` is an ID that is lower for texts with a smaller fraction of unshared weight, which are
    more central to their near-duplicate cluster.
    """
    shingle_length = config.shingle_words

    def count_shingles(block: tuple[pa.Scalar], texts: pa.Table) -> pa.Table:
        return _count_block_frequencies(
            texts, block[0].as_py(), shingle_length, n_blocks
        )

    def compute_weights(
        block: tuple[pa.Scalar], texts: pa.Table, frequency_table: pa.Table
    ) -> pa.Table:
        weighted_sets = _compute_block_weights(
            texts, frequency_table, block[0].as_py(), config, n_texts
        )
        return pa.Table.from_pylist(
            [dict(zip(_SETS.names, row)) for row in weighted_sets], _SETS
        )

    texts_df = docs.select(sanitized_text()).mapInArrow(
        _deduplicate_within_batches, "text string"
    )
    partitioned_df = texts_df.withColumn(
        "block", pmod(xxhash64("text"), n_blocks)
    ).repartition("block")
    # Partitioning by block co-locates the remaining duplicates, so distinct() adds no shuffle.
    texts_by_block = partitioned_df.distinct().groupBy("block")
    counts_df = texts_by_block.applyInArrow(count_shingles, from_arrow_schema(_COUNTS))
    frequencies_df = counts_df.groupBy("bucket").applyInArrow(
        _aggregate_bucket_frequencies, from_arrow_schema(_COUNTS)
    )
    return texts_by_block.cogroup(frequencies_df.groupBy("block")).applyInArrow(
        compute_weights, from_arrow_schema(_SETS)
    )


def unpack(
    packed: pa.ChunkedArray, kind: type = np.int64
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of dtype ``kind`` and per-row offsets."""
    data, offsets = concat_text_bytes(packed.combine_chunks())
    return np.frombuffer(data, kind), offsets // np.dtype(kind).itemsize


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([batch["text"].unique()], ["text"])


def _shingle_bags(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles, their term frequencies, and per-text offsets."""
    shingles, offsets = Words.of(pc.utf8_lower(texts)).shingles(length, keep_short=True)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def _pack_counts(
    buckets: np.ndarray, blocks: np.ndarray, offsets: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    """Pack shingles and counts into one row per non-empty group."""
    offsets_buffer = pa.py_buffer((8 * offsets).astype(np.int32))
    packed = [
        pa.Array.from_buffers(
            pa.binary(), len(buckets), [None, offsets_buffer, pa.py_buffer(column)]
        )
        for column in columns
    ]
    return pa.table([buckets, blocks, *packed], schema=_COUNTS).filter(
        np.diff(offsets) > 0
    )


def _count_block_frequencies(
    rows: pa.Table, block: int, length: int, n_buckets: int
) -> pa.Table:
    """Compute each shingle's document frequency within a block, grouped by hash bucket."""
    texts = rows["text"].combine_chunks()
    bags = [
        _shingle_bags(texts[batch_slice], length)[0]
        for batch_slice in iter_slices(texts)
    ]
    shingles, counts = np.unique(np.concatenate(bags), return_counts=True)
    buckets, bucket_sizes = np.unique(
        (shingles >> 32) * n_buckets >> 32, return_counts=True
    )
    blocks = np.full(len(buckets), block)
    return _pack_counts(
        buckets, blocks, offsets_from_counts(bucket_sizes), shingles, counts
    )


def _aggregate_bucket_frequencies(rows: pa.Table) -> pa.Table:
    """Return the corpus-wide document frequencies of each block's shared shingles."""
    shingles, offsets = unpack(rows["shingles"])
    shingle_codes = pc.dictionary_encode(pa.array(shingles)).indices.to_numpy()
    doc_freqs = np.bincount(shingle_codes, unpack(rows["counts"])[0]).astype(np.int64)[
        shingle_codes
    ]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    buckets = rows["bucket"].to_numpy()
    blocks = rows["block"].to_numpy()
    offsets = np.searchsorted(shared_indices, offsets)
    return _pack_counts(
        buckets, blocks, offsets, shingles[shared_indices], doc_freqs[shared_indices]
    )


def _compute_block_weights(
    rows: pa.Table,
    frequency_table: pa.Table,
    block: int,
    config: SimilarityConfig,
    n_texts: int,
) -> Iterator[tuple]:
    # Sort so that ranks, and therefore node IDs, are deterministic across task retries.
    texts = rows["text"].combine_chunks().sort()
    shared_shingles = pa.array(unpack(frequency_table["shingles"])[0])
    frequency_lookup = np.append(unpack(frequency_table["counts"])[0], 1)
    for batch_slice in iter_slices(texts):
        shingles, term_freqs, offsets = _shingle_bags(
            texts[batch_slice], config.shingle_words
        )
        doc_freqs = frequency_lookup[
            pc.index_in(shingles, shared_shingles).fill_null(-1).to_numpy()
        ]
        weights = config.weights(term_freqs, doc_freqs, n_texts)
        is_shared = doc_freqs > 1
        totals = segment_sums(weights.astype(float), offsets)
        shared_totals = segment_sums(weights.astype(float) * is_shared, offsets)
        # Prune texts that cannot match: intersection <= shared weight and union >= total weight.
        for text_index in np.flatnonzero(
            config.reached(shared_totals, totals) & (totals > 0)
        ):
            shingle_slice = slice(offsets[text_index], offsets[text_index + 1])
            rank = batch_slice.start + int(text_index)
            shared_mask = is_shared[shingle_slice]
            unshared_score = int(
                (1 - shared_totals[text_index] / totals[text_index])
                * (1 << _SHARE_BITS)
            )
            yield (
                (unshared_score << _BLOCK_BITS | block) << _RANK_BITS | rank,
                hashlib.sha256(texts[rank].as_buffer()).digest()[:DIGEST_BYTES],
                totals[text_index],
                config.reach(shared_totals[text_index], totals[text_index]),
                shared_mask.sum(),
                shingles[shingle_slice][shared_mask].tobytes(),
                weights[shingle_slice][shared_mask].tobytes(),
                config.sampler.band_hashes(
                    shingles[shingle_slice], weights[shingle_slice]
                ),
            )
