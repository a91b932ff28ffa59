"""Count greedy WordPiece tokens in linear time without materialising them.

The vocabulary is a trie with failure links, following Song et al., "Fast WordPiece Tokenization"
(2021). On a mismatch, the failure link points to the node for the suffix that remains after the
longest matching pieces are popped. Only the pop count is stored, and no character is read twice.
"""

from collections import deque
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from hearthline.llm.batches import make_batched_udf, segment_sums, sanitized_text
from hearthline.llm.corpus import repartition_if_small

# Use larger slices than the default because each distinct word is processed once per slice.
SLICE_BYTES = 8 << 20

# Split on whitespace and treat each punctuation mark as a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[^\p{{White_Space}}{_PUNCTUATION}]+|[{_PUNCTUATION}]")

_WORD_START, _PIECE_START = 0, 1


class PieceAutomaton:
    """A WordPiece trie with a failure link and a failure pop count at each node."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self.links: list[int | None] = [None] * len(self.edges)
        self.pops = [0] * len(self.edges)
        queue = deque([_WORD_START, _PIECE_START])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.links[node], self.pops[node] = _PIECE_START, 1
                elif self.links[parent] is not None:
                    self.links[node], n_popped = self._read(
                        self.links[parent], character
                    )
                    self.pops[node] = self.pops[parent] + n_popped

    def count(self, word: str) -> int:
        """Return a word's longest-match-first token count, or 0 if it cannot be tokenised."""
        node, n_popped = self._read(_WORD_START, word)
        while node is not None and node != _PIECE_START:
            node, n_popped = self.links[node], n_popped + self.pops[node]
        return 0 if node is None else n_popped

    def _read(self, node: int, characters: str) -> tuple[int | None, int]:
        """Consume the characters and return the final node (None on failure) and the pop count."""
        edges, n_popped = self.edges, 0
        for character in characters:
            while (next_node := edges[node].get(character)) is None:
                node, n_popped = self.links[node], n_popped + self.pops[node]
                if node is None:
                    return None, 0
            node = next_node
        return node, n_popped

    def _insert(self, piece: str) -> int:
        node = _PIECE_START if piece.startswith("##") else _WORD_START
        for character in piece.removeprefix("##"):
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for every row, in one scan.

    Matching is case-sensitive, with no limit on word length. A word that cannot be tokenised counts
    as one unknown token. Null and empty texts have zero counts. IDs are passed through unchanged,
    even if null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    count_udf = make_batched_udf(
        partial(_count_texts, PieceAutomaton(vocabulary)),
        "n_words long, n_tokens long, n_unknown long",
        SLICE_BYTES,
    )
    counts_df = repartition_if_small(docs).select(
        "doc_id", count_udf(sanitized_text()).alias("counts")
    )
    return counts_df.select("doc_id", "counts.*")


def _count_texts(automaton: PieceAutomaton, texts: pa.Array) -> list[np.ndarray]:
    chunks = pc.ascii_split_whitespace(texts)
    encoded_chunks = pc.dictionary_encode(chunks.flatten())
    piece_counts, word_offsets = [], [0]
    for chunk in encoded_chunks.dictionary.to_numpy(zero_copy_only=False):
        piece_counts += map(
            automaton.count, (chunk,) if chunk.isalnum() else _WORD.findall(chunk)
        )
        word_offsets.append(len(piece_counts))
    piece_counts, word_offsets = np.array(piece_counts, np.int64), np.array(
        word_offsets
    )
    word_metrics = (
        np.ones_like(piece_counts),
        np.maximum(piece_counts, 1),
        piece_counts == 0,
    )
    chunk_codes = encoded_chunks.indices.to_numpy()
    chunk_offsets = chunks.offsets.to_numpy()
    return [
        segment_sums(segment_sums(values, word_offsets)[chunk_codes], chunk_offsets)
        for values in word_metrics
    ]
