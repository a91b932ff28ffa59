"""Remove duplicate passages from a corpus using sliding windows of sentences (spans).

Every span is hashed and the hashes are joined across the corpus. The first occurrence of a span
is kept, and the sentences of all later occurrences are removed. Map-side aggregation reduces each
span to its earliest occurrence before the shuffle, so very common passages do not skew it.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    flatten,
    inline_outer,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    when,
)
from xxhash import xxh3_128_digest, xxh32_intdigest

from hearthline.llm.batches import (
    offsets_from_counts,
    make_batched_udf,
    concat_ranges,
    segment_sums,
    sanitized_text,
)
from hearthline.llm.corpus import (
    document_key,
    with_document_key,
    repartition_if_small,
    store,
    materialize_result,
)
from hearthline.llm.shingles import WORD_CHARACTER, Words

# Sentences longer than RUN_ON_WORDS words are split into chunks of at most PIECE_WORDS words.
RUN_ON_WORDS, PIECE_WORDS = 50, 8

_SENTENCE = re.compile(
    r"""
    \s*+ (?=\S)
    (?: [^.!?。！？\n]++ | [.!?] [^\w\s。！？]*+ (?!\s) )*+       # up to a line break or a stop
    (?: [.!?] [^\w\s]*+ | [.!?。！？]++ ["')\]”’»」]*+ )?         # the stop, and closing marks
    \s*+
    """,
    re.VERBOSE,
)
_SPACED_WORD = re.compile(r"\s*+\S++\s*+")
_SPAN_FIELDS = "spans array<struct<span: binary, first: int, stop: int>>"
_CUT_FIELDS = "text string, n_removed_sentences long, removed array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class SpanThresholds:
    """Minimum lengths for deduplicating consecutive sentences, to avoid coincidental matches.

    A span needs at least ``sentences`` sentences and ``min_chars`` characters, or ``ample_chars``
    characters regardless of sentence count. Length counts word characters plus one space per word.
    """

    sentences: int = 3
    min_chars: int = 100
    ample_chars: int = 160

    def __post_init__(self) -> None:
        if self.sentences < 1 or self.ample_chars < 1:
            raise ValueError("A span cannot be empty")

    def shortest_spans(
        self, lengths: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the shortest spans starting and ending at each sentence, which cover all longer spans.

        ``offsets`` marks the text boundaries. Returns start and exclusive stop sentence indices.
        """
        char_offsets = offsets_from_counts(lengths)
        starts = np.arange(len(lengths))
        min_chars_stops, ample_chars_stops = (
            np.searchsorted(char_offsets, char_offsets[:-1] + chars)
            for chars in (self.min_chars, self.ample_chars)
        )
        stops = np.minimum(
            np.maximum(starts + self.sentences, min_chars_stops), ample_chars_stops
        )
        # Each sentence is the nearest valid start for all stops before the next sentence's span ends.
        max_stops = np.maximum(np.append(stops[1:], stops[-1:]) - 1, stops)
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        counts = np.maximum(np.minimum(max_stops, text_ends) - stops + 1, 0)
        return np.repeat(starts, counts), concat_ranges(stops, counts)


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, preserving whitespace so they concatenate back to the input.

    Blank text has no sentences. Run-on sentences, such as unpunctuated transcripts, are split into
    chunks that each count as a sentence.
    """
    sentences = [] if text.isspace() else _SENTENCE.findall(text)
    return [chunk for sentence in sentences for chunk in _chunk_sentence(sentence)]


def remove_repeated_spans(
    docs: DataFrame, size: SpanThresholds = SpanThresholds()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and removal details for every row.

    The details are ``n_removed_sentences``, ``n_removed_chars`` and the ``removed`` ranges, as
    ``start`` and ``end`` character offsets into the original text. Spans are compared by their
    words, ignoring ASCII case, punctuation and whitespace. The occurrence with the lowest ID (nulls
    first) and then the earliest position is kept, so duplicates within a document are also removed.
    A text hash breaks ties between equal IDs, and rows with the same ID and text count as one
    document.

    Texts with nothing to remove, including null and empty texts, are returned unchanged. Other
    columns are ignored, and empty input returns no rows.
    """
    removed = col("cut.removed")
    n_chars = aggregate(
        removed, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return _with_span_removals(docs, size).select(
        "row.doc_id",
        _remaining_text().alias("text"),
        "cut.n_removed_sentences",
        n_chars.alias("n_removed_chars"),
        removed,
    )


def strip_repeated_spans(
    docs: DataFrame, size: SpanThresholds = SpanThresholds()
) -> DataFrame:
    """Deduplicate text as in ``remove_repeated_spans``, preserving all input columns.

    Documents that lose all their words are dropped. ``n_chars``, if present, is recomputed for
    modified texts.
    """
    deduped_text = col("cut.text")
    remaining_df = _with_span_removals(docs, size).where(
        deduped_text.isNull() | deduped_text.rlike(WORD_CHARACTER)
    )
    row = col("row").withField("text", _remaining_text())
    if "n_chars" in docs.columns:
        length = F.length("cut.text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return remaining_df.select(row.alias("row")).select("row.*")


def _remaining_text() -> Column:
    return coalesce("cut.text", "row.text")


def _with_span_removals(docs: DataFrame, size: SpanThresholds) -> DataFrame:
    """Return each document as ``row`` and its removal result as ``cut``.

    Only texts with duplicates are sent to Python a second time.
    """
    docs = repartition_if_small(docs)
    duplicates_df = materialize_result(
        docs.sparkSession, lambda: _find_duplicate_sentences(docs, size)
    )
    affected_text = when(col("doomed").isNotNull(), make_valid_utf8("row.text"))
    removal_result = make_batched_udf(_remove_sentences_batch, _CUT_FIELDS)(
        affected_text, "doomed"
    )
    joined_df = with_document_key(docs).join(duplicates_df, "key", "left")
    # The explode blocks filter pushdown, which would evaluate the UDF twice per text.
    return joined_df.select("row", explode_outer(array(removal_result)).alias("cut"))


def _find_duplicate_sentences(docs: DataFrame, size: SpanThresholds) -> DataFrame:
    """Return the indices of the sentences to remove from each document with a duplicate span."""
    span_hashes = make_batched_udf(partial(_hash_spans, size), _SPAN_FIELDS)(
        sanitized_text()
    )
    hashed_df = docs.select(document_key(), span_hashes.alias("hashed"))
    # An inner explode would make Spark filter out empty arrays first, hashing each text twice.
    spans_df = store(hashed_df.select("key", inline_outer("hashed.spans")))
    spans_df = spans_df.where(col("span").isNotNull())

    position = struct("key", "first")
    span_stats_df = spans_df.groupBy("span").agg(
        F.min(position).alias("origin"), count("*").alias("uses")
    )
    first_occurrences_df = store(span_stats_df.where(col("uses") > 1).drop("uses"))
    duplicates_df = spans_df.join(first_occurrences_df, "span").where(
        position != col("origin")
    )
    sentence_ranges = collect_set(sequence("first", col("stop") - 1))
    return duplicates_df.groupBy("key").agg(
        array_distinct(flatten(sentence_ranges)).alias("doomed")
    )


def _chunk_sentence(sentence: str) -> list[str]:
    """Split a run-on sentence before the minimum-hash word in each window of ``PIECE_WORDS``.

    This is content-defined chunking: boundaries depend only on nearby words, so a passage produces
    the same chunks wherever it appears. Consecutive duplicate words count once.
    """
    if len(sentence) <= 2 * RUN_ON_WORDS or len(sentence.split()) <= RUN_ON_WORDS:
        return [sentence]
    words = _SPACED_WORD.findall(sentence)
    hashes = [
        xxh32_intdigest(word.strip().strip(punctuation).encode().lower())
        for word in words
    ]
    run_starts = np.flatnonzero(np.diff(hashes, prepend=-1))
    windows = sliding_window_view(
        np.take(hashes, run_starts), min(PIECE_WORDS, len(run_starts))
    )
    boundaries = np.union1d(
        run_starts[windows.argmin(axis=1) + np.arange(len(windows))], [0, len(words)]
    )
    return ["".join(words[start:stop]) for start, stop in pairwise(boundaries.tolist())]


def _hash_spans(size: SpanThresholds, texts: pa.Array) -> tuple[pa.Array]:
    """Hash the spans of each text. Spans start and end with sentences that contain words."""
    sentences = pa.array(
        map(split_sentences, texts.to_pylist()), pa.list_(pa.large_string())
    )
    words = Words.of(sentences.values)
    offsets = sentences.offsets.to_numpy()
    nonempty_indices = np.flatnonzero(words.counts)
    lengths = segment_sums(words.lengths + 1, words.offsets)[nonempty_indices]
    starts, stops = size.shortest_spans(
        lengths, np.searchsorted(nonempty_indices, offsets)
    )
    starts, stops = nonempty_indices[starts], nonempty_indices[stops - 1] + 1

    hashes = words.hashes.tobytes()
    byte_offsets = words.offsets * words.hashes.itemsize
    byte_ranges = zip(byte_offsets[starts].tolist(), byte_offsets[stops].tolist())
    digests = pa.array(
        [xxh3_128_digest(hashes[start:end]) for start, end in byte_ranges], "binary"
    )
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    relative_bounds = [
        (bound - text_starts).astype(np.int32) for bound in (starts, stops)
    ]
    spans = pa.StructArray.from_arrays(
        [digests, *relative_bounds], ["span", "first", "stop"]
    )
    return (pa.ListArray.from_arrays(span_offsets, spans),)


def _remove_sentences_batch(texts: pa.Array, doomed: pa.Array) -> Iterator[tuple]:
    return zip(*map(_remove_sentences, texts.to_pylist(), doomed.to_pylist()))


def _remove_sentences(
    text: str | None, doomed: list[int] | None
) -> tuple[str | None, int, list[tuple]]:
    """Remove the sentences at the given indices. Truncated lines keep their line breaks."""
    if text is None:
        return None, 0, []
    duplicate_indices = set(doomed)
    kept_segments = []
    removed_ranges = []
    start = 0
    for is_duplicate, group in groupby(
        enumerate(split_sentences(text)), lambda item: item[0] in duplicate_indices
    ):
        segment = "".join(sentence for _, sentence in group)
        if is_duplicate:
            removed_ranges.append((start, start + len(segment)))
            whitespace = _trailing_space(segment)
            if kept_segments and "\n" not in _trailing_space(kept_segments[-1]):
                kept_segments[-1] = kept_segments[-1].rstrip() + whitespace
        else:
            kept_segments.append(segment)
        start += len(segment)
    return "".join(kept_segments), len(duplicate_indices), removed_ranges


def _trailing_space(text: str) -> str:
    return text[len(text.rstrip()) :]
