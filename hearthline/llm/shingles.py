"""Vectorised word tokenisation and shingle hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthline.llm.batches import (
    strings_from_offsets,
    offsets_from_counts,
    concat_ranges,
    segment_sums,
    concat_text_bytes,
)

WORD_CHARACTER = r"[0-9A-Za-z]|[^\x00-\x7F]"

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def chain(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Extend each polynomial sequence hash with one well-mixed value."""
    return hashes * _GOLDEN + values


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words: runs of ASCII letters, digits and non-ASCII characters.

    A-Z are lowercased. Words are indexed across the batch, and ``offsets`` marks text boundaries.
    """

    data: bytes
    edges: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts into words and hash each word."""
        data, text_offsets = concat_text_bytes(texts, b" ")
        data = data.translate(WORD_BYTES)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != 0x20, prepend=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        return cls(
            data,
            boundaries,
            np.searchsorted(starts, text_offsets),
            _hash_byte_ranges(data, starts, ends),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of characters in each word."""
        return pc.utf8_length(self._words_and_gaps()).to_numpy()[::2]

    def lists(self, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return a list of ``counts[i]`` consecutive words from each word index ``starts[i]``."""
        selected_words = self._words_and_gaps().take(2 * concat_ranges(starts, counts))
        return pa.ListArray.from_arrays(offsets_from_counts(counts), selected_words)

    def shingles(
        self, length: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each shingle of ``length`` words, and per-text offsets.

        With ``keep_short``, a shorter text with at least one word produces a single shingle.
        """
        word_counts = self.counts
        shingle_counts = np.maximum(
            word_counts - length + 1, np.minimum(word_counts, int(keep_short))
        )
        offsets = offsets_from_counts(shingle_counts)
        padded = np.append(self.hashes, np.zeros(length, np.uint64))
        ngram_hashes = [self.hashes]
        for step in range(1, length):
            ngram_hashes.append(
                chain(ngram_hashes[-1], padded[step : step + len(self.hashes)])
            )
        hashes = ngram_hashes[-1][concat_ranges(self.offsets[:-1], shingle_counts)]
        for n_words in range(1, length if keep_short else 1):
            short_indices = np.flatnonzero(word_counts == n_words)
            hashes[offsets[short_indices]] = ngram_hashes[n_words - 1][
                self.offsets[short_indices]
            ]
        return mix64(hashes).view(np.int64), offsets

    def _words_and_gaps(self) -> pa.Array:
        return strings_from_offsets(self.data, np.append(self.edges, len(self.data)))


def _hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte ranges in 8-byte chunks."""
    uint64_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    offsets = offsets_from_counts(chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunks = uint64_windows[np.repeat(starts, chunk_counts) + 8 * chunk_indices]
    chunks[offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
    return segment_sums(mix64(chain(chunk_indices.view(np.uint64), chunks)), offsets)
