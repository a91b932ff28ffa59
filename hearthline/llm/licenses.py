"""Fuzzy matching of short licence notices in documents, tolerating typos and OCR errors.

A phrase that allows ``k`` edits is split into ``k + 1`` seeds, at least one of which must match
exactly. One Aho-Corasick pass finds all seeds, and only the surrounding words are verified with
the ``regex`` library's bounded-error matching. Matching requires no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate, pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    lit,
    sort_array,
    transform,
)

from hearthline.llm.batches import make_batched_udf, sanitized_text
from hearthline.llm.corpus import repartition_if_small
from hearthline.llm.shingles import WORD_BYTES

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_MATCH = (
    "struct<first_word: long, label: string, phrase: string, edits: int,"
    " last_word: long, start: long, end: long>"
)


@dataclass(frozen=True)
class Notice:
    """A search phrase with its licence label and maximum character edit distance."""

    phrase: str
    label: str
    max_edits: int = 0


# Phrases that identify common licences. Short phrases allow few edits or none.
NOTICES = (
    Notice("gnu general public license", "gpl", 3),
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("gnu affero general public license", "agpl", 3),
    Notice("gnu free documentation license", "gfdl", 3),
    Notice("apache license", "apache", 2),
    Notice("mit license", "mit", 1),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("bsd license", "bsd", 1),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("mozilla public license", "mpl", 2),
    Notice("eclipse public license", "epl", 2),
    Notice("cc by", "cc-by"),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("cc by sa", "cc-by-sa"),
    Notice("cc by nc", "cc-by-nc"),
    Notice("cc by nd", "cc-by-nd"),
    Notice("cc0", "cc0"),
    Notice("released into the public domain", "public-domain", 3),
    Notice("all rights reserved", "proprietary", 2),
)


class NoticeFinder:
    """Finds notices in one text at a time, normalised to lower-case, single-spaced words."""

    def __init__(self, notices: Iterable[Notice]) -> None:
        normalized = (
            replace(n, phrase=b" ".join(_split_words(n.phrase)).decode())
            for n in notices
        )
        self.notices = list(dict.fromkeys(normalized))
        if not self.notices or any(
            not 0 <= n.max_edits < len(n.phrase) for n in self.notices
        ):
            raise ValueError(
                "Give at least one notice, each with fewer edits than characters"
            )

    @cached_property
    def _seeds(self) -> ahocorasick.Automaton:
        """Automaton mapping each seed to its notices and its end offset in each phrase."""
        notices_by_seed = defaultdict(list)
        for notice in self.notices:
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(notice.phrase) * n // n_seeds for n in range(n_seeds + 1)
            ):
                notices_by_seed[notice.phrase[start:end]].append((notice, end - 1))
        automaton = ahocorasick.Automaton()
        for seed, notices in notices_by_seed.items():
            automaton.add_word(seed, notices)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _verifiers(self) -> dict[Notice, list["regex.Pattern"]]:
        """Fuzzy patterns for each notice, indexed by the number of edits allowed."""
        return {
            notice: [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in self.notices
        }

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the text's word count and its matches, sorted by position."""
        words = _split_words(text)
        normalized_text = b" ".join([b"", *words, b""]).decode()
        candidates = defaultdict(set)
        for seed_end, notices in self._seeds.iter(normalized_text):
            for notice, offset in notices:
                candidates[notice].update(
                    _find_candidate_spans(normalized_text, seed_end - offset, notice)
                )
        verified = [
            (notice, *match)
            for notice, spans in candidates.items()
            for match in self._verify(normalized_text, notice, spans)
        ]
        if not verified:
            return len(words), []
        word_spans = [word.span() for word in _WORD.finditer(text)]
        starts = accumulate((end - start + 1 for start, end in word_spans), initial=1)
        word_index_by_offset = {start: index for index, start in enumerate(starts)}
        matches = []
        for notice, edits, start, end in verified:
            first_word = word_index_by_offset[start]
            last_word = word_index_by_offset[end + 1] - 1
            span = (word_spans[first_word][0], word_spans[last_word][1])
            matches.append(
                (first_word, notice.label, notice.phrase, edits, last_word, *span)
            )
        return len(words), sorted(matches)

    def _verify(
        self, text: str, notice: Notice, spans: set
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (edits, start, end) per match, skipping fuzzy ones that overlap a better match."""
        patterns = self._verifiers[notice]
        scored_spans = []
        for start, end in spans:
            candidate = text[start:end]
            if patterns[-1].fullmatch(candidate):
                edits = next(
                    n
                    for n, pattern in enumerate(patterns)
                    if pattern.fullmatch(candidate)
                )
                scored_spans.append((edits, start, end))
        covered_offsets = set()
        for edits, start, end in sorted(scored_spans):
            if edits == 0 or covered_offsets.isdisjoint(range(start, end)):
                covered_offsets.update(range(start, end))
                yield edits, start, end


def scan_licenses(docs: DataFrame, notices: Iterable[Notice] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, ``labels`` and ``score`` for every row.

    A match spans whole words, ignoring ASCII case and punctuation. It contains ``label``,
    ``phrase``, ``edits``, word indices ``first_word`` and ``last_word``, and character offsets
    ``start`` and ``end`` into the original text. Positions are zero-based. Every exact match is
    reported. Overlapping fuzzy matches are resolved by fewest edits, then earliest position.
    ``score`` is the highest ``1 - edits / len(phrase)``, or 0 if nothing matches.

    Null and empty texts have no words. Ids may be null or duplicated, other columns are ignored,
    and empty input returns no rows.
    """
    finder = NoticeFinder(notices)

    def scan_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(finder.scan, texts.to_pylist())))

    scan_result = make_batched_udf(
        scan_batch, f"n_words long, matches array<{_MATCH}>"
    )(sanitized_text())
    scanned_docs = (
        repartition_if_small(docs)
        .select("doc_id", scan_result.alias("found"))
        .select("doc_id", "found.*")
    )
    match_scores = transform(
        "matches", lambda match: 1 - match["edits"] / F.length(match["phrase"])
    )
    return scanned_docs.withColumns(
        {
            "labels": sort_array(array_distinct("matches.label")),
            "score": coalesce(array_max(match_scores), lit(0.0)),
        }
    )


def _split_words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def _find_candidate_spans(
    text: str, expected_start: int, notice: Notice
) -> Iterator[tuple[int, int]]:
    """Yield whole-word candidate spans near ``expected_start``, where an exact match would begin."""
    max_edits = notice.max_edits
    length = len(notice.phrase)
    for start in range(
        max(1, expected_start - max_edits),
        min(len(text), expected_start + max_edits + 1),
    ):
        if text[start - 1] == " ":
            for end in range(
                start + length - max_edits,
                min(len(text), start + length + max_edits + 1),
            ):
                if text[end] == " ":
                    yield start, end
