"""Loaders for published tokenizer files, which are read on the driver and sent to executors."""

import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor

WORD_MARK = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"


def load_sentencepiece(path: str | None = None) -> SentencePieceProcessor:
    """Load the model at ``path``, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a SentencePiece model, or set TOKENIZER_DIR")
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return SentencePieceProcessor(model_proto=model_path.read_bytes())


def text_pieces(model: SentencePieceProcessor) -> dict[str, int]:
    """Map each piece to its ID, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    text_ids = (
        id_
        for id_ in range(len(model))
        if not any(check(id_) for check in special_checks)
    )
    return {model.id_to_piece(id_): id_ for id_ in text_ids}


def load_word_pieces(path: str | None = None) -> list[str]:
    """Load a WordPiece vocabulary, in which continuation pieces are prefixed with ``##``.

    A ``.txt`` file lists one piece per line. Any other file is a SentencePiece model: pieces with
    a ``WORD_MARK`` prefix start a word, the rest continue one, and single characters can do either.
    """
    if path and str(path).endswith(".txt"):
        return Path(path).read_text(encoding="utf-8").split()
    pieces = text_pieces(load_sentencepiece(path))
    initial_pieces = {piece[1:] for piece in pieces if piece.startswith(WORD_MARK)} - {
        ""
    }
    continuation_pieces = {piece for piece in pieces if not piece.startswith(WORD_MARK)}
    characters = {piece for piece in continuation_pieces if len(piece) == 1}
    initial_pieces = {
        piece for piece in initial_pieces | characters if not piece.startswith("##")
    }
    return sorted(initial_pieces | {f"##{piece}" for piece in continuation_pieces})
