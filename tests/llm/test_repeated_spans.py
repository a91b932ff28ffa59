"""Span deduplication removes only the sentences of later occurrences and preserves the rest."""

import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm.repeated_spans import (
    PIECE_WORDS,
    SpanThresholds,
    remove_repeated_spans,
    split_sentences,
    strip_repeated_spans,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    words,
)
from tests.support import collect_dicts, collect_mapping

PASSAGE = generate_text("passage", 56)


@pytest.mark.parametrize(
    "sentences",
    [
        [" One. ", "Two?!\n\n", "No stop\n", "Last"],
        ["Version 2.0 of a.b is out. ", '"Quoted." ', "(Aside.) ", "End..."],
        ["**Bold.** ", "Really?!* ", "See ../up or a.-b"],
        ["一。", "二！」", "三"],
    ],
)
def test_splits_at_sentence_boundaries(sentences):
    assert split_sentences("".join(sentences)) == sentences


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.text('a .!"\n\u00a0。'))
def test_sentences_concatenate_to_original_text(text):
    assert "".join(split_sentences(text)) == (text if text.strip() else "")


def test_span_removal_matches_brute_force(spark):
    rng = random.Random(1)
    thresholds = SpanThresholds(3, 40, 90)
    sentence_pool = [
        generate_text(n, length) for n, length in enumerate([1, 1, 1, 2, 3, 5, 8, 8])
    ]
    docs = [rng.choices(sentence_pool, k=rng.randrange(12)) for _ in range(60)]
    seen, expected = set(), {}
    for doc_id, sentences in enumerate(docs):
        duplicate_indices = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:stop])
                if (
                    len("".join(span)) >= (40 if len(span) >= 3 else 90)
                    and span in seen
                ):
                    duplicate_indices.update(range(start, stop))
                seen.add(span)
        expected[doc_id] = " ".join(
            s for i, s in enumerate(sentences) if i not in duplicate_indices
        )
    cleaned = remove_repeated_spans(
        documents(spark, enumerate(map(" ".join, docs))), thresholds
    )
    assert collect_mapping(cleaned, "doc_id", "text") == expected


def test_keeps_passage_only_in_lowest_doc_id(spark):
    long_prefix = generate_text("far", 30_000) + "\n"
    spaced = PASSAGE.replace(" ", "  ")
    texts = {3: f"Own start. {PASSAGE}\nOwn end.", 1: PASSAGE, 2: long_prefix + spaced}
    first, second, third = collect_dicts(
        remove_repeated_spans(documents(spark, texts.items())), "doc_id"
    )
    assert (first["text"], second["text"], third["text"]) == (
        PASSAGE,
        long_prefix,
        "Own start.\nOwn end.",
    )
    assert third["removed"] == [{"start": 11, "end": 12 + len(PASSAGE)}]
    assert (third["n_removed_sentences"], third["n_removed_chars"]) == (
        7,
        len(PASSAGE) + 1,
    )


def test_edge_case_rows_and_short_repeats_are_unchanged(spark):
    rows = [*make_edge_case_rows(), (1, "Yes. No. Maybe."), (2, "Yes. No. Maybe.")]
    assert to_sorted_tuples(
        remove_repeated_spans(documents(spark, rows))
    ) == to_sorted_tuples((*row, 0, 0, []) for row in rows)
    assert remove_repeated_spans(documents(spark, [])).isEmpty()


def test_stripping_preserves_schema_and_drops_emptied_documents(spark):
    unchanged = [(None, PASSAGE, 1), (None, PASSAGE, 1), (4, None, None), (5, "", 7)]
    docs = documents(
        spark,
        [*unchanged, (2, PASSAGE, 1), (3, f"{PASSAGE} Mine.", 1)],
        ", n_chars long",
    )
    expected = documents(spark, [*unchanged, (3, "Mine.", 5)], ", n_chars long")
    stripped = strip_repeated_spans(docs)
    assert stripped.dtypes == docs.dtypes and to_sorted_tuples(
        stripped
    ) == to_sorted_tuples(expected)


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(
        st.sampled_from(["a ", "b  ", "C, ", "- ", "é\u00a0"]),
        min_size=51,
        max_size=120,
    )
)
def test_splits_long_sentence_into_bounded_chunks(spaced_words):
    chunks = split_sentences("".join(spaced_words))
    assert "".join(chunks) == "".join(spaced_words)
    assert all(0 < len(list(groupby(chunk.split()))) <= PIECE_WORDS for chunk in chunks)


def test_detects_repeated_passage_without_punctuation(spark):
    passage = words("spoken", 51)
    contexts = {
        n: (words(f"before {n}", n), words(f"after {n}", 40)) for n in range(1, 30)
    }
    texts = {
        n: " ".join([*before, *passage, *after])
        for n, (before, after) in contexts.items()
    }
    docs = documents(spark, [(0, " ".join(passage)), *texts.items()])
    cleaned = collect_mapping(remove_repeated_spans(docs), "doc_id", "text")
    assert cleaned[0].split() == passage
    for n, (before, after) in contexts.items():
        remaining = cleaned[n].split()
        assert remaining[:n] == before and remaining[-len(after) :] == after
        assert len(remaining) - len(before) - len(after) < 2 * PIECE_WORDS


def test_matching_ignores_case_and_markup(spark):
    marked_up = " ".join(f"**{word}**" for word in PASSAGE.upper().split())
    rows = [(1, PASSAGE), (2, f"Mine.\n---\n{marked_up}\n---"), (3, f"==\n{marked_up}")]
    stripped = strip_repeated_spans(documents(spark, rows))
    assert collect_mapping(stripped, "doc_id", "text") == {
        1: PASSAGE,
        2: "Mine.\n---\n---",
    }


def test_lines_without_words_are_not_duplicates(spark):
    with_separators = "\n---\n---\n".join(split_sentences(generate_text("ruled", 200)))
    rows = [
        (1, with_separators),
        (2, "-\n" * 100_000 + PASSAGE),
        (3, "." * 300_000 + "x"),
        (4, "- " * 900),
    ]
    assert collect_mapping(
        strip_repeated_spans(documents(spark, rows)), "doc_id", "text"
    ) == dict(rows)
    assert to_sorted_tuples(remove_repeated_spans(documents(spark, [(1, None)]))) == [
        (1, None, 0, 0, [])
    ]
