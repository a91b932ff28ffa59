"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional shingles. A document span that contains
all but ``m`` of them must contain at least one of any ``m + 1``, so only a window's rarest
``m + 1`` shingles (its prefix) are joined with the corpus. Length and position filters then prune
the candidates, and the remaining ones are verified word by word.

Texts are scanned twice and never shuffled. Tasks receive only a size-bounded Bloom filter. A
benchmark that saturates the filter sends more rows to the join but does not change the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_zip,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    rank,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    when,
)

from hearthline.llm.batches import make_batched_udf, iter_slices, sanitized_text
from hearthline.llm.corpus import (
    document_key,
    with_document_key,
    repartition_if_small,
    store,
    materialize_result,
)
from hearthline.llm.shingles import Words

MAX_FILTER_BITS = 1 << 27
FILTER_BITS_PER_SHINGLE = 512

_PROBES = (
    "array<struct<shingle: long, position: long, lead: int, context: array<string>>>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching benchmark text in a document.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches a document span of the same length when at least ``min_containment`` of its
    shingles appear at the same offsets.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.window_words
            and 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "Shingles must fit in a window, and containment must be in (0, 1]"
            )


@dataclass(frozen=True)
class ShingleFilter:
    """A Bloom filter that sets two bits per shingle and records the distinct shingle lengths."""

    bits: np.ndarray
    lengths: tuple[int, ...]

    @classmethod
    def of(cls, shingles: DataFrame) -> "ShingleFilter":
        """Build a filter of at most ``MAX_FILTER_BITS`` from ``shingle`` and ``length`` columns."""
        count, lengths = shingles.agg(F.count("*"), collect_set("length")).first()
        num_bits = min(MAX_FILTER_BITS, FILTER_BITS_PER_SHINGLE << count.bit_length())
        hash_halves = explode(array(col("shingle"), shiftright("shingle", 32)))
        slots = shingles.select(hash_halves.alias("half")).select(
            pmod("half", num_bits).alias("slot")
        )
        cells = slots.groupBy(shiftright("slot", 6).alias("cell"))
        bitmasks = cells.agg(
            expr("bit_or(shiftleft(1L, int(slot & 63))) AS bits")
        ).toArrow()
        bits = np.zeros(num_bits // 64, np.int64)
        bits[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
        return cls(bits, tuple(lengths))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        candidates = np.flatnonzero(self._is_set(hashes))
        return candidates[self._is_set(hashes[candidates] >> 32)]

    def _is_set(self, slots: np.ndarray) -> np.ndarray:
        return (self.bits[(slots >> 6) & (len(self.bits) - 1)] >> (slots & 63)) & 1 == 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Report where each document matches windows of the benchmark items (``item_id``, ``text``).

    Matching ignores ASCII case and punctuation. Returns ``doc_id``, ``n_words``, ``n_hit`` (words
    covered by any match), ``spans`` (contiguous matched ranges, as zero-based ``first_word`` and
    ``last_word``), ``item_ids`` (distinct and sorted) and ``contaminated``.

    Null and empty texts in either input have no words. Items with a null id produce matches but
    are omitted from ``item_ids``, and duplicate items are listed once. An empty benchmark flags no
    documents. Duplicate documents each get an output row, and extra columns are ignored.
    """
    return (
        _compute_contamination(docs, benchmark, overlap)
        .select("key.doc_id", "*")
        .drop("key")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags, preserving all input columns."""
    contaminated_keys = materialize_result(
        docs.sparkSession,
        lambda: _compute_contamination(docs, benchmark, overlap)
        .where("contaminated")
        .select("key"),
    )
    return (
        with_document_key(docs)
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    docs = repartition_if_small(docs)
    windows = store(_build_benchmark_windows(benchmark, overlap))
    prefixes = store(_select_prefix_shingles(windows, docs))
    probe_fn = partial(_extract_probes, ShingleFilter.of(prefixes), overlap)
    scan_col = make_batched_udf(probe_fn, f"n_words long, probes {_PROBES}")(
        sanitized_text()
    )
    doc_probes = store(
        docs.select(document_key(), scan_col.alias("scan")).select("key", "scan.*")
    )

    covered_positions = sequence("start", col("start") + size("words") - 1)
    hits = (
        _find_occurrences(doc_probes, prefixes)
        .groupBy("key")
        .agg(
            sort_array(array_distinct(flatten(collect_set(covered_positions)))).alias(
                "hit"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    hit_positions = coalesce("hit", array())
    return (
        doc_probes.drop("probes")
        .join(hits, "key", "left")
        .select(
            "key",
            "n_words",
            size(hit_positions).cast("long").alias("n_hit"),
            _positions_to_spans(hit_positions).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
            col("hit").isNotNull().alias("contaminated"),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Build each item's distinct windows with their shingles and match threshold (``needed``)."""
    tokenize_udf = make_batched_udf(
        partial(_tokenize_items, overlap.shingle_words),
        "words array<string>, shingles array<long>",
    )
    items = benchmark.select("item_id", inline(array(tokenize_udf(sanitized_text()))))
    last_start = greatest(size("words") - overlap.window_words + 1, lit(1))
    starts = when(size("words") > 0, sequence(lit(1), last_start))
    shingles_per_window = overlap.window_words - overlap.shingle_words + 1
    windows = items.withColumn("first", explode(starts)).select(
        "item_id",
        F.slice("words", col("first"), overlap.window_words).alias("words"),
        F.slice("shingles", col("first"), shingles_per_window).alias("shingles"),
    )
    return windows.distinct().withColumns(
        {
            "length": least(size("words"), lit(overlap.shingle_words)),
            "needed": ceil(F.round(size("shingles") * overlap.min_containment, 9)),
        }
    )


def _select_prefix_shingles(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Select each window's ``m + 1`` rarest shingles in the corpus, allowing ``m`` mismatches."""
    shingles = windows.select("*", posexplode("shingles").alias("offset", "shingle"))
    count_fn = partial(_count_shingles, ShingleFilter.of(shingles))
    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_fn, "shingle long, uses long"
    )
    counts = store(partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses")))
    by_rarity = Window.partitionBy("item_id", "words").orderBy(
        asc_nulls_first("uses"), "offset"
    )
    ranked = shingles.join(counts, "shingle", "left").withColumn(
        "rank", rank().over(by_rarity)
    )
    prefixes = ranked.where(col("rank") <= size("shingles") - col("needed") + 1)
    return prefixes.select("shingle", "length", "offset", "item_id", "words", "needed")


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join probes with prefixes, filter by length and position, and verify the candidates."""
    window_size = size("words")
    start = col("start")
    candidates = (
        doc_probes.select("key", "n_words", inline("probes"))
        .join(prefixes, "shingle")
        .where(col("n_words") >= window_size)
        .withColumn("start", col("position") - col("offset"))
        .where((col("offset") <= col("lead")) & (start + window_size <= col("n_words")))
    )
    context_offset = col("lead") - col("offset")
    length = col("length")
    matched_positions = F.filter(
        sequence(lit(1), window_size - length + 1),
        lambda pos: F.slice("words", pos, length)
        == F.slice("context", pos + greatest(context_offset, lit(0)), length),
    )
    return candidates.where(size(matched_positions) >= col("needed"))


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous spans."""
    starts = array_except(positions, transform(positions, lambda pos: pos + 1))
    ends = array_except(positions, transform(positions, lambda pos: pos - 1))
    return arrays_zip(starts.alias("first_word"), ends.alias("last_word"))


def _tokenize_items(shingle_words: int, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    words = Words.of(texts)
    hashes, offsets = words.shingles(shingle_words, keep_short=True)
    return words.lists(words.offsets[:-1], words.counts), pa.ListArray.from_arrays(
        offsets, hashes
    )


def _count_shingles(
    wanted: ShingleFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = Words.of(batch["text"][row_slice])
            for length in wanted.lengths:
                hashes, _ = words.shingles(length)
                hash_counts = np.unique(
                    hashes[wanted.passing(hashes)], return_counts=True
                )
                yield pa.record_batch(list(hash_counts), ["shingle", "uses"])


def _extract_probes(
    wanted: ShingleFilter, overlap: OverlapConfig, texts: pa.Array
) -> tuple[np.ndarray, list]:
    """Return each text's word count and its candidate prefix shingles with context words."""
    words = Words.of(texts)
    probes = [[] for _ in range(len(texts))]
    for length in wanted.lengths:
        hashes, offsets = words.shingles(length)
        candidates = wanted.passing(hashes)
        text_indices = np.searchsorted(offsets, candidates, "right") - 1
        positions = candidates - offsets[text_indices]
        # A short shingle covers an entire benchmark item, so it needs no surrounding context.
        context_radius = (
            overlap.window_words - length if length == overlap.shingle_words else 0
        )
        n_left = np.minimum(positions, context_radius)
        n_right = np.minimum(
            words.counts[text_indices] - positions, length + context_radius
        )
        context = words.lists(
            words.offsets[text_indices] + positions - n_left, n_left + n_right
        )
        records = zip(
            hashes[candidates].tolist(),
            positions.tolist(),
            n_left.tolist(),
            context.to_pylist(),
        )
        for text_index, probe in zip(text_indices.tolist(), records):
            probes[text_index].append(probe)
    return words.counts, probes
