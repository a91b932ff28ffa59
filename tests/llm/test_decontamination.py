"""Test the prefix-filtered join against a brute-force check of every window at every position."""

import math
import re

import pytest

from hearthline.llm import decontamination
from hearthline.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from hearthline.sources.frames import create_local_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_clashing_columns,
    words,
)

LONG_ITEM_WORDS = words("item", 30)
ITEMS = [
    (1, " ".join(LONG_ITEM_WORDS)),
    (1, " ".join(LONG_ITEM_WORDS)),
    (2, "Élan, VITAL!"),
    (3, "solo"),
    (4, " ".join(LONG_ITEM_WORDS[5:17])),
    (5, "ha " * 11),
    (None, "an item without any id"),
    (6, ""),
    (7, None),
]
DOCS = [
    (1, " ".join(LONG_ITEM_WORDS)),
    (
        2,
        generate_text(2, 20)
        + " "
        + ", ".join(LONG_ITEM_WORDS[3:15]).upper()
        + " "
        + generate_text(3, 20),
    ),
    (3, " ".join(LONG_ITEM_WORDS[:9])),
    (4, " ".join([*LONG_ITEM_WORDS[:9], "typo", *LONG_ITEM_WORDS[10:19]])),
    (5, "Élan vital élan vital solo"),
    (6, "ha " * 25),
    (7, "An item without any ID."),
    (8, " ".join(LONG_ITEM_WORDS[21:])),
    (9, " ".join(LONG_ITEM_WORDS[20:])),
    (9, " ".join(LONG_ITEM_WORDS[20:])),
    (9, "a clean text under a tainted id"),
    (None, generate_text("far", 20_000) + " solo"),
    *make_edge_case_rows(),
]


def _tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def _brute_force_contamination(doc_id, text, overlap):
    tokens = _tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in (
        (item_id, _tokenize(item)) for item_id, item in ITEMS if item
    ):
        window_size = min(len(item), overlap.window_words)
        shingle_size = min(window_size, overlap.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        shingles = list(zip(*(tokens[shift:] for shift in range(shingle_size))))
        for window in {
            tuple(item[i : i + window_size]) for i in range(len(item) - window_size + 1)
        }:
            targets = [window[i : i + shingle_size] for i in offsets]
            candidates = [i for i, shingle in enumerate(shingles) if shingle in targets]
            for start in {i - offset for i in candidates for offset in offsets}:
                n_matches = sum(
                    a == b
                    for a, b in zip(targets, shingles[start : start + window_size])
                )
                in_bounds = 0 <= start <= len(tokens) - window_size
                if in_bounds and n_matches >= math.ceil(
                    len(offsets) * overlap.min_containment
                ):
                    hit_positions.update(range(start, start + window_size))
                    item_ids.add(item_id)
    return (
        doc_id,
        len(tokens),
        len(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions),
    )


def _make_benchmark_df(spark, items=ITEMS):
    return with_clashing_columns(
        create_local_dataframe(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize(
    ("overlap", "bits"), [(OverlapConfig(), 1 << 20), (OverlapConfig(12, 2, 0.75), 64)]
)
def test_matches_brute_force_even_with_saturated_filter(
    spark, monkeypatch, overlap, bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", bits)
    result_df = find_contamination(
        documents(spark, DOCS), _make_benchmark_df(spark), overlap
    )
    assert to_sorted_tuples(result_df.drop("spans")) == to_sorted_tuples(
        _brute_force_contamination(*d, overlap) for d in DOCS
    )
    assert [tuple(span) for span in result_df.where("doc_id = 5").first().spans] == [
        (0, 1),
        (4, 4),
    ]


def test_drops_only_contaminated_rows(spark):
    result_df = drop_contaminated(documents(spark, DOCS), _make_benchmark_df(spark))
    clean_rows = [
        doc for doc in DOCS if not _brute_force_contamination(*doc, OverlapConfig())[-1]
    ]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(documents(spark, clean_rows))


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(documents(spark, []), _make_benchmark_df(spark)).isEmpty()
    result_df = find_contamination(
        documents(spark, DOCS[:1]), _make_benchmark_df(spark, [])
    )
    assert to_sorted_tuples(result_df) == [(1, 30, 0, [], [], False)]
