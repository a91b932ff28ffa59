"""Quality rules, evaluated once into a table of metrics and failure bitmasks.

Scanning the texts is the expensive step, so it runs once. A policy is a mask over the failure
bits, so both filtering and rule ablation need only the metrics table.
All logic uses Spark SQL expressions and requires no shuffle of the text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    inline,
    least,
    lit,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hearthline.llm.corpus import repartition_if_small

REPEAT_WINDOW = 8

# Failure condition for each rule. Order determines bit position, so append new rules at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "too_long": "n_words > 100000",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "shouting": "2 * n_capitals > word_chars",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass. Bump the version on any change."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """Bitmask of the policy's rules."""
        return sum({RULE_BITS[rule] for rule in self.rules})

    def keeps(self) -> Column:
        """Return a predicate that is true for metrics rows that pass the policy."""
        return col("failed_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy("v1", ("too_short", "repeated_words"))
PROSE_POLICY = QualityPolicy(
    "v2",
    (
        *BASE_POLICY.rules,
        "too_long",
        "odd_word_length",
        "many_symbols",
        "repeated_lines",
        "few_letters",
        "shouting",
        "bullet_list",
        "cut_off_lines",
    ),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, quality metrics and ``failed_bits`` for every row.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by an eight-word window
    that occurs more than once. Null or empty text has all-zero metrics and fails only
    ``too_short``. A value exactly at a threshold passes. Ids may be null or duplicated, other
    columns are ignored, and empty input returns no rows. Persist the result to reuse it.
    """
    text = coalesce("text", lit(""))
    tokenized_docs = repartition_if_small(docs).select(
        "doc_id",
        text.alias("text"),
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    metric_exprs = {
        "n_words": size("words"),
        "word_chars": F.length(concat_ws("", "words")),
        "n_symbols": _count_characters(r"[#*$%&|<>]"),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_letterless_words": size("words") - _count_matches("words", r"\p{L}"),
        "n_repeat_words": _bind_once(col("words"), _count_repeated_words),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_bullet_lines": _count_matches("lines", r"\A\s*[-*•]\s"),
        "n_ellipsis_lines": size(F.filter("lines", _ends_with_ellipsis)),
    }
    metrics = tokenized_docs.select(
        "doc_id",
        *(expr.cast("long").alias(name) for name, expr in metric_exprs.items()),
    )
    failure_bits = (
        when(F.expr(condition), RULE_BITS[rule]).otherwise(0)
        for rule, condition in RULES.items()
    )
    return metrics.withColumn("failed_bits", sum(failure_bits).cast("long"))


def apply_policy(metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Add the ``policy`` version, the ``kept`` flag and the ``failed_rules`` for each row."""
    failed_rules = (
        when(col("failed_bits").bitwiseAND(RULE_BITS[rule]) != 0, rule)
        for rule in policy.rules
    )
    return metrics.withColumns(
        {
            "policy": lit(policy.version),
            "kept": policy.keeps(),
            "failed_rules": array_compact(array(*failed_rules).cast("array<string>")),
        }
    )


def ablate_rules(metrics: DataFrame, policies: Sequence[QualityPolicy]) -> DataFrame:
    """Report failure counts and the effect of removing each rule from each policy.

    ``n_kept`` counts documents that pass the policy, and ``n_failed`` those that fail the rule.
    ``n_rescued`` counts documents that fail only that rule of the policy, and ``words_rescued``
    is their total word count.
    """
    counts_by_bitmask = metrics.groupBy("failed_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rules = array(
        *(
            struct(*map(lit, (policy.version, rule, policy.mask, RULE_BITS[rule])))
            for policy in policies
            for rule in policy.rules
        )
    ).cast("array<struct<policy: string, rule: string, mask: long, bit: long>>")
    failure_bits = col("failed_bits").bitwiseAND(col("mask"))
    rule_bit = col("bit")

    def sum_if(condition: Column, column: str = "documents") -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        counts_by_bitmask.select("*", inline(policy_rules))
        .groupBy("policy", "rule")
        .agg(
            sum_if(failure_bits == 0).alias("n_kept"),
            sum_if(failure_bits.bitwiseAND(rule_bit) != 0).alias("n_failed"),
            sum_if(failure_bits == rule_bit).alias("n_rescued"),
            sum_if(failure_bits == rule_bit, "words").alias("words_rescued"),
        )
    )


def _count_characters(character_class: str) -> Column:
    matches = regexp_extract_all("text", lit(f"{character_class}+"), 0)
    return F.length(concat_ws("", matches))


def _count_matches(array_col: str, pattern: str) -> Column:
    return size(F.filter(array_col, lambda element: element.rlike(pattern)))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("\u2026")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind a value to a variable so that lambdas in ``func`` do not recompute it per element."""
    return transform(array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated windows, skipping the sort if all hashes are distinct."""

    def build_window(start: Column) -> Column:
        phrase = concat_ws(
            " ", *(get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return struct(phrase.alias("words"), start.alias("start"))

    hashes = transform(words, lambda word: xxhash64(word))
    for power in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = _double_window_hashes(hashes, 1 << power)
    windows = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_window)
    duplicate_starts = _bind_once(sort_array(windows), _duplicate_window_starts)
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words), 0)
        .otherwise(_bind_once(sort_array(duplicate_starts), _count_covered_words))
    )


def _double_window_hashes(hashes: Column, length: int) -> Column:
    """Combine hashes of ``length``-word windows into hashes of windows twice as long."""

    def combine_hashes(window_hashes: Column) -> Column:
        next_hashes = F.slice(window_hashes, length + 1, size(window_hashes))
        return zip_with(
            window_hashes, next_hashes, lambda left, right: xxhash64(left, right)
        )

    return _bind_once(hashes, combine_hashes)


def _duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_words, next_words = (
            get(windows, index + offset)["words"] for offset in (-1, 1)
        )
        return (window["words"] == prev_words) | (window["words"] == next_words)

    return F.filter(windows, is_duplicate)["start"]


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(new_word_counts, lit(0), lambda acc, words: acc + words)
