"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the
language whose tree encodes it in the fewest bits. The model uses escape method C, excludes
symbols ruled out by a longer context, and does not update its counts while encoding.

Texts are lower-cased first, and each run of non-letter ASCII characters is collapsed to one
space, so that capitalisation, digits and markup do not bias the prediction.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode

from hearthline.llm.batches import (
    offsets_from_counts,
    make_batched_udf,
    iter_slices,
    segment_sums,
    concat_text_bytes,
    sanitized_text,
)
from hearthline.llm.corpus import repartition_if_small, store
from hearthline.sources.workspace import scratch_scope

UNDETERMINED = "und"
MAX_ORDER = 6

_LETTER_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)

# An n-gram packs a context and its next byte into an integer, with that byte least significant.
# No byte is zero, so the value determines the length. The mask at index n keeps the last n bytes.
_MASKS = np.array([(1 << 8 * length) - 1 for length in range(MAX_ORDER + 2)])


@dataclass(frozen=True)
class ContextTree:
    """Code lengths, in bits, for one language's known n-grams and context escapes."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build a tree from counts. ``ngrams`` must be sorted and include all their suffixes."""
        contexts, context_idx, n_symbols = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        context_totals = np.bincount(context_idx, counts) + n_symbols
        # The empty n-gram is the final fallback: a uniform distribution over all bytes.
        vocab = np.append(0, ngrams)
        probs = np.append(1 / 256, counts / context_totals[context_idx])
        # Excluding a context's symbols rescales the rest of its parent uniformly, so precompute it.
        excluded_mass = np.bincount(
            context_idx, probs[np.searchsorted(vocab, _drop_oldest_byte(ngrams))]
        )
        return cls(
            vocab,
            -np.log2(probs),
            contexts,
            -np.log2(n_symbols / context_totals / (1 - excluded_mass)),
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits to encode each n-gram's last byte, backing off to shorter contexts."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            indices, found = _look_up(self.grams, ngrams)
            bits[pending[found]] += self.gram_bits[indices[found]]
            pending, ngrams = pending[~found], ngrams[~found]
            indices, found = _look_up(self.contexts, ngrams >> 8)
            bits[pending[found]] += self.escape_bits[indices[found]]
            ngrams = _drop_oldest_byte(ngrams)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return code lengths in bits, shaped (languages, texts), and bytes encoded per text."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pc.dictionary_encode(pa.array(ngrams))
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        sorted_ngrams, inverse = np.unique(unique_ngrams, return_inverse=True)
        bits = [
            segment_sums(tree.code_lengths(sorted_ngrams)[inverse][indices], offsets)
            for tree in self.trees.values()
        ]
        return np.array(bits), np.diff(offsets)


def learn_languages(
    docs: DataFrame, order: int = 3, max_nodes: int = 1_000_000
) -> LanguageModel:
    """Train a PPM model on the full text of every row with a non-null ``lang``.

    Contexts are up to ``order`` bytes long. ``max_nodes`` caps the size of the model sent to
    tasks. Above it, the branches that are rarest within their language are pruned, and those
    bytes back off to shorter contexts. Duplicate rows are counted each time. If no labelled
    text contains letters, the model is empty.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    labelled_docs = repartition_if_small(docs).where(col("lang").isNotNull())
    longest_ngrams = labelled_docs.select(
        col("lang").cast("string"), sanitized_text()
    ).mapInArrow(partial(_count_ngrams, order), "lang string, gram long, n long")
    suffixes = array(
        *(col("gram").bitwiseAND(mask) for mask in _MASKS[1 : order + 2].tolist())
    )
    with scratch_scope(docs.sparkSession):
        ngram_counts = store(
            _sum_ngram_counts(
                _sum_ngram_counts(longest_ngrams).withColumn(
                    "gram", explode(array_distinct(suffixes))
                )
            )
        )
        lang_totals = store(ngram_counts.groupBy("lang").agg(F.sum("n").alias("size")))
        relative_freq = col("n") / col("size")
        top_ngrams = (
            ngram_counts.join(lang_totals, "lang")
            .orderBy(relative_freq.desc(), "gram", "lang")
            .limit(max_nodes)
        )
        counts = store(top_ngrams.drop("size")).toArrow().sort_by("gram")
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree.from_counts(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for every row.

    Predictions use the full text and no other column. ``score`` is the predicted language's
    posterior probability under equal priors, and ties are broken alphabetically. If the text is
    null or has no letters, or the model is empty, the result is ``und`` with score 0 and null bits.
    """
    predictions = repartition_if_small(docs).select(
        "doc_id", _predict_language(model).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.9,
    max_bits_per_byte: float = 7.0,
) -> DataFrame:
    """Keep documents with a confident language prediction, preserving all columns.

    Drops ``und``, low-confidence predictions, and texts that compress poorly even under the
    predicted language, which indicates a language outside the model. With an empty model, only
    texts without letters are dropped.
    """
    if not model.trees:
        return docs.where(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(model)
    is_confident = (prediction["score"] >= min_score) & (
        prediction["bits_per_byte"] <= max_bits_per_byte
    )
    return repartition_if_small(docs).where(is_confident)


def _predict_language(model: LanguageModel) -> Column:
    schema = "lang_pred string, score double, bits_per_byte double"
    return make_batched_udf(partial(_classify_texts, model), schema)(sanitized_text())


def _sum_ngram_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _classify_texts(model: LanguageModel, texts: pa.Array) -> tuple:
    if not model.trees:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [None] * len(texts)
    bits, lengths = model.code_lengths(texts)
    min_bits = bits.min(axis=0)
    has_no_letters = ~pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    return (
        np.where(
            has_no_letters,
            UNDETERMINED,
            np.array(list(model.trees), object)[bits.argmin(axis=0)],
        ),
        np.where(has_no_letters, 0.0, 1 / np.exp2(min_bits - bits).sum(axis=0)),
        pa.array(min_bits / np.maximum(lengths, 1), mask=has_no_letters),
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            slice_counts = [
                pc.value_counts(_extract_ngrams(texts[rows], order)[0])
                for rows in iter_slices(texts)
            ]
            counts = pa.Table.from_struct_array(pa.chunked_array(slice_counts))
            totals = counts.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            columns = [
                pa.repeat(lang, len(totals)),
                totals["values"],
                totals["counts_sum"],
            ]
            yield from pa.table(columns, ["lang", "gram", "n"]).to_batches()


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest n-gram ending at each byte, and the text boundary offsets."""
    data, offsets = concat_text_bytes(pc.utf8_lower(texts), b" ")
    symbols = np.frombuffer(data.translate(_LETTER_BYTES), np.uint8)
    keep_mask = symbols != 0x20
    keep_mask[1:] |= symbols[:-1] != 0x20
    symbols = symbols[keep_mask].astype(np.int64)
    offsets = offsets_from_counts(segment_sums(keep_mask, offsets))
    ngrams = symbols.copy()
    for lag in range(1, order + 1):
        ngrams[lag:] |= symbols[:-lag] << 8 * lag
    for position in range(order):
        ngrams[offsets[:-1][np.diff(offsets) > position] + position] &= _MASKS[
            position + 1
        ]
    return ngrams, offsets


def _drop_oldest_byte(ngrams: np.ndarray) -> np.ndarray:
    """Remove the oldest context byte from each n-gram."""
    return ngrams & _MASKS[np.searchsorted(_MASKS, ngrams) - 1]


def _look_up(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries
