"""Test quality metrics against reference counts, and the bitmask-based policies and ablations."""

import re
from collections import Counter

from hearthline.llm import quality
from hearthline.llm.quality import BASE_POLICY, RULE_BITS, QualityPolicy
from hearthline.sources.frames import create_local_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    words,
)
from tests.support import collect_mapping


def _make_lines(template):
    return "\n".join(template.format(generate_text(n, 12)) for n in range(10))


# Maps each rule to a text that fails only that rule.
FAILING_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_words": " ".join(words(1, 8) * 2 + words(2, 37)),
    "too_long": generate_text(1, 100_001),
    "odd_word_length": " ".join(word * 3 for word in words(1, 30)),
    "many_symbols": "%% ".join(words(1, 30)),
    "repeated_lines": _make_lines("{}\nAgain"),
    "few_letters": " 123 ".join(words(1, 30)),
    "shouting": generate_text(1, 30, "cc").upper(),
    "bullet_list": _make_lines(" - {}"),
    "cut_off_lines": _make_lines("{}.. "),
}


def _compute_expected_counts(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_counts(spark):
    texts = ["a " * 8, "a " * 9, "a b " * 30_000, "x\n\n \n \nx\nx \nx", "<#é> *$%&|"]
    texts += [
        " ".join([*words(1, 10), "gap", *words(1, 10)[1:], "end"]),
        FAILING_TEXTS["repeated_lines"],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    metrics_df = quality.compute_quality_metrics(documents(spark, rows)).select(
        "doc_id", *metric_columns
    )
    assert to_sorted_tuples(metrics_df) == to_sorted_tuples(
        _compute_expected_counts(*row) for row in rows
    )


def test_each_rule_sets_its_own_bit_and_boundary_values_pass(spark):
    boundary_texts = [generate_text(1, 20), " ".join(words(1, 9) * 2 + words(2, 42))]
    docs_df = documents(
        spark, enumerate([*FAILING_TEXTS.values(), None, *boundary_texts])
    )
    failed_rules = collect_mapping(
        quality.apply_policy(quality.compute_quality_metrics(docs_df)),
        "doc_id",
        "failed_rules",
    )
    assert list(FAILING_TEXTS) == list(quality.RULES)
    assert failed_rules == dict(
        enumerate([*([rule] for rule in FAILING_TEXTS), ["too_short"], [], []])
    )


def test_ablation_counts_rows_rejected_by_only_one_rule(spark):
    too_short_bit = RULE_BITS["too_short"]
    shouting_bit = RULE_BITS["shouting"]
    rows = [
        (0, 100),
        (too_short_bit, 5),
        (too_short_bit, 6),
        (too_short_bit | shouting_bit, 7),
        (shouting_bit, 50),
    ]
    metrics_df = create_local_dataframe(spark, rows, "failed_bits long, n_words long")
    policies = [BASE_POLICY, QualityPolicy("x", ("too_short", "shouting"))]
    assert to_sorted_tuples(quality.ablate_rules(metrics_df, policies)) == [
        ("v1", "repeated_words", 2, 0, 0, 0),
        ("v1", "too_short", 2, 3, 3, 18),
        ("x", "shouting", 1, 2, 1, 50),
        ("x", "too_short", 1, 3, 2, 11),
    ]


def test_empty_input_returns_empty_results(spark):
    metrics_df = quality.compute_quality_metrics(documents(spark, []))
    assert quality.apply_policy(metrics_df).isEmpty()
    assert quality.ablate_rules(metrics_df, [BASE_POLICY]).isEmpty()
