"""SentencePiece encoding and decoding, with Viterbi state shared across common word prefixes.

Each task sorts its distinct normalised words, which is equivalent to a depth-first traversal of
their trie. The forward state at a node depends only on its prefix, so each word resumes from its
longest common prefix with the previous word.

A unigram model scores a path by summing its piece scores. BPE scores are merge ranks and are not
additive, so a transition is valid only if applying BPE to the two adjacent pieces in isolation
reproduces them. Exactly one path is valid, and it matches the standard BPE segmentation.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cache, cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor

from hearthline.llm.batches import (
    strings_from_offsets,
    make_batched_udf,
    concat_text_bytes,
    sanitized_text,
)
from hearthline.llm.corpus import repartition_if_small
from hearthline.llm.vocabularies import WORD_MARK, text_pieces

# Use larger slices than the default because all words in a slice share one trie.
SLICE_BYTES = 6 << 20

# Size limits for the per-task caches, which are reused across slices.
CACHED_PIECE_PAIRS = 1 << 18
CACHED_WORD_BYTES = 24 << 20

# Subtracted from a unigram model's lowest piece score to score an unknown character.
UNKNOWN_PENALTY = 10.0

# The forward score at a trie node, and the last piece on the best path to it.
State = tuple[float, str]


class PieceCodec:
    """Encoder and decoder for a unigram or BPE model with no user-defined symbols.

    The SentencePiece library provides the vocabulary and text normalisation, but not segmentation.
    """

    def __init__(self, model: SentencePieceProcessor) -> None:
        self.model = model
        self.ids = text_pieces(model)
        self.scores = {
            piece: model.get_score(token_id) for piece, token_id in self.ids.items()
        }
        self.longest = max(map(len, self.ids))
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self.is_unigram = _is_unigram(model)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.byte_ids = byte_ids if all(map(model.is_byte, byte_ids)) else []
        self.inside_a_piece = np.zeros(1 << 16, bool)
        self.inside_a_piece[_byte_pairs(b"\xfe".join(map(str.encode, self.ids)))] = True

        id_to_bytes = {
            token_id: piece.replace(WORD_MARK, " ").encode()
            for piece, token_id in self.ids.items()
        }
        id_to_bytes |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(self.byte_ids)
        }
        id_to_bytes[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self.spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(len(model))]
        )
        self.added_prefix = b" " if model.normalize("a").startswith(WORD_MARK) else b""
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        normalized = pa.array(
            map(self.model.normalize, texts.to_pylist()), pa.large_string()
        )
        data, offsets = concat_text_bytes(normalized)
        word_offsets = self._word_edges(data, offsets)
        words = pc.dictionary_encode(strings_from_offsets(data, word_offsets))
        ids = self._ids_of(words.dictionary).take(words.indices)
        text_offsets = ids.offsets.take(np.searchsorted(word_offsets, offsets))
        encoded = pa.ListArray.from_arrays(text_offsets, ids.values)
        return (
            encoded
            if self.byte_ids
            else _collapse_id_runs(encoded, self.model.unk_id())
        )

    def decode(self, encoded: pa.ListArray) -> list[str]:
        """Decode each list of token IDs. Out-of-vocabulary IDs decode as the unknown piece."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.spellings)), ids, self.model.unk_id()
        )
        offsets = encoded.offsets.to_numpy()
        token_bytes = pa.ListArray.from_arrays(
            offsets - offsets[0], self.spellings.take(ids)
        )
        return [
            text.removeprefix(self.added_prefix).decode(errors="replace")
            for text in pc.binary_join(token_bytes, b"").to_pylist()
        ]

    def segment(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's token IDs. If the words are sorted, each prefix is scored only once."""
        step = self._likeliest_step if self.is_unigram else self._merge_step
        path: list[State] = [(0.0, "")]
        prev_word = ""
        for word in words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                path.append(step(word, end, path))
            yield self._trace_back(path)
            prev_word = word

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token IDs for distinct words, segmenting only those missing from the cache."""
        cache_indices = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        miss_indices = miss_indices[
            pc.sort_indices(words.take(miss_indices)).to_numpy()
        ]
        cache_indices[miss_indices] = len(self._known_words) + np.arange(
            len(miss_indices)
        )
        new_words = words.take(miss_indices)
        segmented = self.segment(new_words.to_numpy(zero_copy_only=False))
        ids = pa.concat_arrays(
            [self._known_ids, pa.array(segmented, self._known_ids.type)]
        )
        if (
            ids.nbytes + self._known_words.nbytes + new_words.nbytes
            <= CACHED_WORD_BYTES
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _likeliest_step(self, word: str, end: int, path: list[State]) -> State:
        best = (-math.inf, "")
        for start in range(max(0, end - self.longest), end):
            piece = word[start:end]
            fallback_score = self.unknown_score if len(piece) == 1 else -math.inf
            score = path[start][0] + self.scores.get(piece, fallback_score)
            if score > best[0]:
                best = (score, piece)
        return best

    def _merge_step(self, word: str, end: int, path: list[State]) -> State:
        """Find the only valid last piece, first trying the common case of extending the previous one."""
        scores = self.scores
        is_valid_pair = self._may_follow
        piece = path[-1][1] + word[end - 1]
        length = 0
        while not (piece in scores and is_valid_pair(path[end - len(piece)][1], piece)):
            length += 1
            if length > end or length > self.longest:
                return 0.0, word[end - 1]
            piece = word[end - length : end]
        return 0.0, piece

    @cached_property
    def _may_follow(self) -> Callable[[str, str], bool]:
        scores = self.scores
        get_merges = cache(lambda piece: _trace_merges(piece, scores))

        @lru_cache(CACHED_PIECE_PAIRS)
        def is_valid_pair(left: str, right: str) -> bool:
            """Replay both pieces' merges in rank order, rejecting the pair if a cross-boundary merge wins."""
            left_merges = get_merges(left)
            right_merges = get_merges(right)
            left_index = 0
            right_index = 0
            while left_merges and right_merges:
                (left_rank, _, tail), (right_rank, head, _) = (
                    left_merges[left_index],
                    right_merges[right_index],
                )
                boundary_rank = scores.get(tail + head, -math.inf)
                if boundary_rank > left_rank and boundary_rank >= right_rank:
                    return False
                if right_rank > left_rank:
                    right_index += 1
                elif left_rank > -math.inf:
                    left_index += 1
                else:
                    break
            return bool(right_merges)

        return is_valid_pair

    def _trace_back(self, path: list[State]) -> list[int]:
        ids, end, get_id = [], len(path) - 1, self.ids.get
        while end:
            piece = path[end][1]
            end -= len(piece)
            if (token_id := get_id(piece)) is not None:
                ids.append(token_id)
            elif self.byte_ids:
                ids += [self.byte_ids[byte] for byte in reversed(piece.encode())]
            else:
                ids.append(self.model.unk_id())
        ids.reverse()
        return ids

    def _word_edges(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets of character boundaries that no piece spans, including word starts."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_char_start = np.frombuffer(data, np.uint8)[1:] & 0xC0 != 0x80
        is_boundary[1:-1] = is_char_start & ~self.inside_a_piece[_byte_pairs(data)]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)


def encode_documents(docs: DataFrame, model: SentencePieceProcessor) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` for every row, in one scan.

    ``round_trip`` is true if the token IDs decode to the exact input. It is false if normalisation
    changes the text, the model lacks a character, or the text contains the word marker U+2581,
    which decodes as a space. Null and empty texts have no tokens. Ties between equally likely paths
    go to the longer last piece. Document IDs may be null or duplicated, other columns are ignored,
    and empty input returns no rows.
    """
    codec = PieceCodec(model)

    def encode_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        encoded = codec.encode(texts)
        decoded = pa.array(codec.decode(encoded), texts.type)
        return encoded, encoded.value_lengths(), pc.equal(decoded, texts)

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    tokens = make_batched_udf(encode_batch, schema, SLICE_BYTES)(sanitized_text())
    return (
        repartition_if_small(docs)
        .select("doc_id", tokens.alias("tokens"))
        .select("doc_id", "tokens.*")
    )


def decode_documents(encoded_df: DataFrame, model: SentencePieceProcessor) -> DataFrame:
    """Decode rows of ``doc_id`` and ``token_ids`` into ``doc_id`` and ``text``.

    Null or empty lists decode to an empty string, and control IDs are skipped. Null and
    out-of-vocabulary IDs decode as the unknown piece, and invalid UTF-8 byte pieces as U+FFFD.
    """
    codec = PieceCodec(model)
    decode_udf = make_batched_udf(lambda ids: [codec.decode(ids)], "text string")
    text = decode_udf(coalesce("token_ids", array()))["text"]
    return encoded_df.select("doc_id", text.alias("text"))


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as the library does not expose the model type."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _trace_merges(piece: str, scores: dict[str, float]) -> list[tuple[float, str, str]]:
    """Return (next merge rank, first symbol, last symbol) for each BPE step that builds a piece.

    Ties go to the leftmost merge. Returns an empty list if the merges do not produce the piece.
    """
    symbols, steps = list(piece), []
    while len(symbols) > 1:
        ranks = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        if (best_rank := max(ranks)) == -math.inf:
            return []
        steps.append((best_rank, symbols[0], symbols[-1]))
        merge_index = ranks.index(best_rank)
        symbols[merge_index] += symbols.pop(merge_index + 1)
    return [*steps, (-math.inf, piece, piece)] if piece else []


def _byte_pairs(data: bytes) -> np.ndarray:
    """Pack adjacent bytes into uint16 values, mapping the word marker to a byte unused in UTF-8."""
    byte_values = np.frombuffer(
        data.replace(WORD_MARK.encode(), b"\xff\xff\xff"), np.uint8
    )
    return byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]


def _collapse_id_runs(encoded: pa.ListArray, token_id: int) -> pa.ListArray:
    """Collapse consecutive occurrences of ``token_id`` into one within each list."""
    ids = encoded.values.to_numpy()
    offsets = encoded.offsets.to_numpy()
    duplicate_indices = np.setdiff1d(
        np.flatnonzero((ids[1:] == token_id) & (ids[:-1] == token_id)) + 1, offsets
    )
    new_offsets = offsets - np.searchsorted(duplicate_indices, offsets)
    return pa.ListArray.from_arrays(new_offsets, np.delete(ids, duplicate_indices))
