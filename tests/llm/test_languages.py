"""Test language identification and check code lengths against a reference PPM coder."""

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from hearthline.llm.languages import (
    identify_languages,
    filter_by_language_confidence,
    learn_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)
from tests.support import collect_dicts, collect_mapping

LABELLED = [
    (n, generate_text(n, 150, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 3)
]
LABELLED += [
    (20, None, "aa"),
    (21, "no label", None),
    (None, "123", "letterless"),
    LABELLED[0],
]


@pytest.fixture(scope="module")
def model(spark):
    return learn_languages(documents(spark, LABELLED, ", lang string"))


def _normalize_text(text):
    return re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode() + b" ").lstrip()


def _compute_reference_bits(text, training_texts, order=3):
    context_counts = defaultdict(Counter)
    for data in map(_normalize_text, training_texts):
        for i, symbol in enumerate(data):
            for length in range(min(order, i) + 1):
                context_counts[data[i - length : i]][symbol] += 1
    bits, data = 0.0, _normalize_text(text)
    for i, symbol in enumerate(data):
        excluded = set()
        for length in range(min(order, i), -1, -1):
            counts = context_counts[data[i - length : i]]
            total = len(counts) + sum(
                n for other, n in counts.items() if other not in excluded
            )
            if symbol in counts:
                bits -= math.log2(counts[symbol] / total)
                break
            bits -= math.log2(len(counts) / total) if counts else 0
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm(model):
    texts = [
        generate_text("x", 30),
        "",
        "K",
        "Quixotic 世界!",
        generate_text("y", 30, "bb") + generate_text("z", 9, "cc"),
    ]
    assert list(model.trees) == ["aa", "bb", "cc"]
    for lang, bits in zip(model.trees, model.code_lengths(pa.array(texts))[0]):
        training_texts = [text for _, text, label in LABELLED if label == lang and text]
        assert bits.tolist() == pytest.approx(
            [_compute_reference_bits(text, training_texts) for text in texts]
        )


def test_pruned_model_classifies_unseen_texts(spark):
    pruned_model = learn_languages(
        documents(spark, LABELLED, ", lang string"), order=5, max_nodes=300
    )
    assert sum(len(tree.grams) - 1 for tree in pruned_model.trees.values()) == 300
    labels = dict(enumerate(list(SYLLABLES) * 10))
    unseen_rows = [
        (n, generate_text(("new", n), 6, lang).upper() + "!!!")
        for n, lang in labels.items()
    ]
    predictions_df = identify_languages(documents(spark, unseen_rows), pruned_model)
    assert collect_mapping(predictions_df, "doc_id", "lang_pred") == labels


def test_returns_one_prediction_per_edge_case_row(spark, model):
    results = collect_dicts(
        identify_languages(documents(spark, make_edge_case_rows()), model)
    )
    assert len(results) == len(make_edge_case_rows()) and all(
        0 <= row["score"] <= 1 for row in results
    )
    undetermined = {
        (row["doc_id"], row["score"]) for row in results if row["lang_pred"] == "und"
    }
    assert undetermined == {(doc_id, 0.0) for doc_id in (900, 901, 902, 903, None)}


def test_long_text_is_not_truncated(spark, model):
    text = generate_text(1, 5_000, "aa") + generate_text(2, 50_000, "bb")
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def test_tie_breaks_alphabetically_and_fails_confidence_filter(spark):
    same_text_df = documents(
        spark, [(1, "same text", "zz"), (2, "same text", "yy")], ", lang string"
    )
    tied_model = learn_languages(same_text_df)
    predictions_df = identify_languages(same_text_df, tied_model).select(
        "lang_pred", "score"
    )
    assert to_sorted_tuples(predictions_df) == [("yy", 0.5)] * 2
    assert filter_by_language_confidence(same_text_df, tied_model).isEmpty()


def test_filter_keeps_known_languages_and_preserves_columns(spark, model):
    valid_rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (None, generate_text(2, 30, "cc")),
    ]
    docs_df = documents(
        spark, [*valid_rows, (2, None), (3, "42"), (4, "これは知らない言葉です")]
    )
    assert to_sorted_tuples(
        filter_by_language_confidence(docs_df, model)
    ) == to_sorted_tuples(documents(spark, valid_rows))


def test_handles_empty_training_data(spark):
    empty_df = documents(spark, [], ", lang string")
    docs_df = documents(spark, [(1, "text"), (2, "")])
    empty_model = learn_languages(empty_df)
    assert identify_languages(empty_df, empty_model).isEmpty()
    assert to_sorted_tuples(identify_languages(docs_df, empty_model)) == [
        (n, "und", 0.0, None) for n in (1, 2)
    ]
    assert to_sorted_tuples(
        filter_by_language_confidence(docs_df, empty_model).select("doc_id")
    ) == [(1,)]
