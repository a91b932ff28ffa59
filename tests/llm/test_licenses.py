"""Test seed-based license notice matching against a brute-force scan of every word span."""

from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm.licenses import Notice, NoticeFinder, scan_licenses
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)
from tests.support import collect_dicts


def _edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(st.lists(st.text("abé", min_size=1, max_size=4), max_size=12), st.integers(0, 3))
def test_notice_finder_matches_brute_force(words, max_edits):
    notice = Notice("ab éba ab", "label", max_edits)
    candidates = sorted(
        (_edit_distance(" ".join(words[first : last + 1]), notice.phrase), first, last)
        for first in range(len(words))
        for last in range(first, len(words))
    )
    expected = []
    for edits, first, last in candidates:
        is_disjoint = all(last < start or end < first for _, start, end in expected)
        if edits == 0 or edits <= max_edits and is_disjoint:
            expected.append((edits, first, last))
    n_words, matches = NoticeFinder([notice]).scan(" -".join(words))
    assert n_words == len(words)
    assert sorted((match[3], match[0], match[4]) for match in matches) == expected


def test_match_offsets_refer_to_original_text(spark):
    # The misspellings are intentional test data.
    text = (
        "Ünï — GNU Genaral\n Public Licence; CC BY-NC. "
        + generate_text(1, 30_000)
        + " MIT  license"
    )
    (row,) = collect_dicts(scan_licenses(documents(spark, [(1, text)])))
    matches = [
        (m["label"], m["edits"], text[m["start"] : m["end"]]) for m in row["matches"]
    ]
    assert matches == [
        ("gpl", 2, "GNU Genaral\n Public Licence"),
        ("cc-by", 0, "CC BY"),
        ("cc-by-nc", 0, "CC BY-NC"),
        ("mit", 0, "MIT  license"),
    ]
    assert (row["labels"], row["score"]) == (["cc-by", "cc-by-nc", "gpl", "mit"], 1.0)


def test_no_false_positives_on_edge_cases_or_partial_words(spark):
    rows = [*make_edge_case_rows(), (1, "submit licenses, acc byte")]
    result_df = scan_licenses(documents(spark, rows)).drop("n_words")
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (doc_id, [], [], 0.0) for doc_id, _ in rows
    )
    assert scan_licenses(documents(spark, [])).isEmpty()
