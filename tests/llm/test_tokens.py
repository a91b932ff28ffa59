"""Token counts and IDs match the reference tokenizer libraries."""

import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from hearthline.llm.sentence_pieces import (
    PieceCodec,
    decode_documents,
    encode_documents,
)
from hearthline.llm.token_counts import PieceAutomaton, count_tokens
from hearthline.llm.vocabularies import load_sentencepiece, load_word_pieces
from hearthline.sources.frames import create_local_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)
from tests.support import collect_mapping, read_rows

DOCS = [
    (1, "Unaffable tokenisers don't re-read—ever… (§3, 2024)"),
    (2, "  indented\r\n\tcode();\r\n" + " " * 40 + "ends  "),
    (
        3,
        generate_text(3, 50, "bb")
        + generate_text(4, 50, "cc")
        + " 日本語 \U0001f9ea\u0301",
    ),
    *make_edge_case_rows(),
]
HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


@pytest.fixture(scope="module")
def model():
    return load_sentencepiece()


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


def _make_wordpiece_tokenizer(vocabulary):
    ids = {piece: n for n, piece in enumerate(["[UNK]", *vocabulary])}
    return Tokenizer(
        models.WordPiece(ids, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )


def _make_sentencepiece_model(scores, model_type):
    """Build and load a SentencePiece protobuf with the given piece scores and no normalisation."""

    def encode_field(number, content):
        return bytes([number << 3 | 2, len(content)]) + content

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    specs = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, encode_field(1, b"identity")
    )
    return SentencePieceProcessor(model_proto=b"".join(pieces) + specs)


@HYPOTHESIS_SETTINGS
@given(
    st.sets(st.from_regex(r"(##)?[ab]{1,4}", fullmatch=True)), st.text("ab", min_size=1)
)
def test_automaton_count_matches_greedy_longest_match(vocabulary, word):
    tokens = _make_wordpiece_tokenizer(vocabulary).encode(word).tokens
    assert PieceAutomaton(vocabulary).count(word) == (
        0 if tokens == ["[UNK]"] else len(tokens)
    )


def test_counts_match_wordpiece_tokenizer(spark):
    vocabulary = load_word_pieces()
    pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer = _make_wordpiece_tokenizer(vocabulary)
    tokenizer.pre_tokenizer = pre_tokenizer
    # The reference tokenizer takes cubic time on a very long word; the next test covers that case.
    docs = [doc for doc in DOCS if doc[0] != 905]
    expected = []
    for doc_id, text in docs:
        words = pre_tokenizer.pre_tokenize_str(text or "")
        ids = tokenizer.encode(text or "").ids
        expected.append((doc_id, len(words), len(ids), ids.count(0)))
    assert to_sorted_tuples(
        count_tokens(documents(spark, docs), vocabulary)
    ) == to_sorted_tuples(expected)


def test_counts_very_long_word_without_truncation(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("x\n##x\n##xxx\n")
    docs = documents(spark, [(1, "x" * 300_003), (2, "x" * 300_000 + "y")])
    counts = count_tokens(docs, load_word_pieces(tmp_path / "vocab.txt"))
    assert to_sorted_tuples(counts) == [(1, 1, 1 + 100_000 + 2, 0), (2, 1, 1, 1)]


def test_ids_match_sentencepiece_and_round_trip(spark, model):
    encoded = encode_documents(documents(spark, DOCS), model)
    expected = [(doc_id, model.encode(text or "")) for doc_id, text in DOCS]
    assert to_sorted_tuples(encoded) == to_sorted_tuples(
        (*row, len(row[1]), True) for row in expected
    )
    decoded = decode_documents(encoded, model)
    assert to_sorted_tuples(decoded) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in DOCS
    )


def test_ids_match_sentencepiece_on_sample_data(model, codec, tiny_dir):
    texts = [row["text"] for row in read_rows(tiny_dir, "documents")]
    assert codec.encode(pa.array(texts)).to_pylist() == model.encode(texts)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("theinr .,=\n\r\u2581é中\U0001f9ea") | st.text(), min_size=1))
def test_ids_match_sentencepiece_on_arbitrary_text(model, codec, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == model.encode(
        texts, num_threads=1
    )


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("abc z", max_size=20), min_size=1))
def test_unigram_and_bpe_work_without_byte_fallback(model_type, texts):
    pieces = [
        "ab",
        "\u2581a",
        "bc",
        "abc",
        "\u2581ab",
        "ca",
        "cab",
        "a",
        "b",
        "c",
        "\u2581",
    ]
    scores = [
        -2.0,
        -2.5,
        -2.25,
        -7.125,
        -3.0625,
        -2.75,
        -4.03125,
        -3.5,
        -3.25,
        -4.5,
        -1.0,
    ]
    small_model = _make_sentencepiece_model(dict(zip(pieces, scores)), model_type)
    assert PieceCodec(small_model).encode(pa.array(texts)).to_pylist() == list(
        map(small_model.encode, texts)
    )


@HYPOTHESIS_SETTINGS
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-4, 0), max_size=12
    ),
    st.lists(st.text("ab", max_size=30), min_size=1),
)
def test_bpe_handles_tied_and_unordered_merge_ranks(ranks, texts):
    small_model = _make_sentencepiece_model(
        {**ranks, **dict.fromkeys("ab\u2581", -9)}, model_type=2
    )
    assert PieceCodec(small_model).encode(pa.array(texts)).to_pylist() == list(
        map(small_model.encode, texts)
    )


def test_each_prefix_is_scored_once(codec, monkeypatch):
    scored_prefixes = []
    original_step = codec._merge_step

    def spy_merge_step(word, end, path):
        scored_prefixes.append(word[:end])
        return original_step(word, end, path)

    monkeypatch.setattr(codec, "_merge_step", spy_merge_step)
    list(codec.segment(["the", "then", "there", "to"]))
    assert scored_prefixes == ["t", "th", "the", "then", "ther", "there", "to"]


def test_handles_lossy_encoding_and_invalid_ids(spark, model):
    assert (
        not encode_documents(documents(spark, [(1, "a\u2581b")]), model)
        .first()
        .round_trip
    )
    id_lists = [
        None,
        [],
        [model.bos_id()],
        [None, -1, 10**6],
        [model.piece_to_id("<0xFF>")],
    ]
    encoded = create_local_dataframe(
        spark, enumerate(id_lists), "doc_id long, token_ids array<int>"
    )
    texts = collect_mapping(decode_documents(encoded, model), "doc_id", "text")
    assert texts == {0: "", 1: "", 2: "", 3: "⁇  ⁇  ⁇ ", 4: "\ufffd"}


def test_empty_input_returns_no_rows(spark, model):
    assert count_tokens(documents(spark, []), ["a"]).isEmpty()
    assert decode_documents(
        encode_documents(documents(spark, []), model), model
    ).isEmpty()
