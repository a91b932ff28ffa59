"""Test near-duplicate clusters against an all-pairs comparison, across block and tile sizes."""

import math
import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from hearthline.llm import near_duplicates, shingle_weights
from hearthline.llm.components import connected_components
from hearthline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from hearthline.llm.weighted_sampling import WeightedSampler
from hearthline.sources.frames import create_local_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    words,
)
from tests.support import collect_mapping


def _apply_random_edits(original, n_edits, rng):
    edited = list(original)
    for i in rng.sample(range(len(edited)), n_edits):
        edited[i] = f"edit{rng.random()}".replace(".", "")
    return edited


def _make_near_duplicate_corpus():
    """Build variants of an omitted original, a revision chain, boilerplate and unique texts."""
    rng = random.Random(3)
    texts = [
        _apply_random_edits(words("family", 150), rng.randint(1, 3), rng)
        for _ in range(70)
    ]
    texts.append(words("chain", 200))
    for _ in range(12):
        texts.append(_apply_random_edits(texts[-1], 3, rng))
    texts += [words("boilerplate", 100) + words(n, 25) for n in range(15)]
    texts += [words(("loner", n), 80) for n in range(20)]
    texts += [["Two", "WÖRDS!"], ["two", "wörds"], ["two"], texts[0], texts[-1]]
    rng.shuffle(texts)
    return list(map(" ".join, texts))


def _brute_force_clusters(texts):
    bags = {}
    for text in set(texts):
        tokens = re.findall(r"\w+", text.lower())
        bags[text] = Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        )
    doc_freq = Counter(shingle for bag in bags.values() for shingle in bag)

    def idf(n):
        return 1 + math.log((1 + len(bags)) / (1 + n))

    for bag in bags.values():
        for shingle, term_freq in bag.items():
            bag[shingle] = (1 + math.log(term_freq)) * max(
                idf(doc_freq[shingle]), idf(1) * 2 / 3
            )
    cluster_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        a, b = bags[texts[left]], bags[texts[right]]
        if (
            cluster_ids[left] != cluster_ids[right]
            and (a & b).total() >= 0.8 * (a | b).total()
        ):
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return dict(enumerate(cluster_ids))


@pytest.mark.parametrize("finely_cut", [False, True])
def test_clusters_match_brute_force(spark, monkeypatch, finely_cut):
    if finely_cut:
        monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 700)
        monkeypatch.setattr(shingle_weights, "BLOCK_BYTES", 10_000)
    texts = _make_near_duplicate_corpus()
    expected = _brute_force_clusters(texts)
    assert (
        max(Counter(expected.values()).values()) > 20
        and len(set(expected.values())) > 50
    )
    result_df = find_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_mapping(result_df, "doc_id", "class_id") == expected


def test_templated_pages_avoid_pairwise_comparison(spark, monkeypatch):
    template = words("template", 200)
    suffixes = ([f"page{n}word{i}" for i in range(14 + n % 18)] for n in range(150))
    texts = [" ".join(template + suffix) for suffix in suffixes]
    candidate_counts = []
    verify = near_duplicates._verify

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return verify(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    actual = collect_mapping(
        find_near_duplicates(documents(spark, enumerate(texts))), "doc_id", "class_id"
    )
    assert (
        actual == _brute_force_clusters(texts) and 75 < len(set(actual.values())) < 150
    )
    assert candidate_counts[0] > 140 and candidate_counts[1] < 10


def test_reach_is_max_weight_meeting_similarity_threshold():
    similarity = shingle_weights.SimilarityConfig()
    shared = 90.0
    total = 100.0
    for other_total, is_similar in [(102.5, True), (102.51, False)]:
        assert similarity.reached(shared, total + other_total - shared) == is_similar
        assert (other_total <= similarity.reach(shared, total)) == is_similar


def test_assigns_clusters_to_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (910, generate_text("long", 40_000) + " Postscript."),
    ]
    assert to_sorted_tuples(
        find_near_duplicates(documents(spark, rows))
    ) == to_sorted_tuples(
        [
            *((doc_id, 900, 3, doc_id == 900) for doc_id in (900, 901, None)),
            *((doc_id, 904, 2, doc_id == 904) for doc_id in (904, 910)),
            *((doc_id, doc_id, 1, True) for doc_id in (902, 903, 905, 906, None)),
            *[(906, 906, 2, True)] * 2,
        ]
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    unique_rows = [
        (2, generate_text(2, 50)),
        (2, generate_text(3, 50)),
        (None, generate_text(4, 50)),
    ]
    duplicates = [(7, text + " More."), (7, text + " More."), (8, text), (None, text)]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*duplicates, *unique_rows])
    )
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        documents(spark, [duplicates[0], *unique_rows])
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(1)
    sampler = WeightedSampler(bands=400, rows=5)
    shingles = rng.integers(-(2**63), 2**63, 1500)
    weights_a = rng.uniform(1, 10, 1500).astype(np.float32)
    for weights_b in (
        weights_a * np.float32(0.8),
        rng.uniform(1, 30, 1500).astype(np.float32),
    ):
        collision_rate = np.mean(
            sampler.samples(shingles, weights_a) == sampler.samples(shingles, weights_b)
        )
        similarity = (
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
        assert collision_rate == pytest.approx(similarity, abs=0.035)


def test_connected_components_handles_long_shuffled_chain(spark):
    nodes = random.Random(1).sample(range(10, 70), 60)
    edges_df = create_local_dataframe(
        spark, [*pairwise(nodes), (1, 2), (2, 1), (3, 3)], "node long, other long"
    )
    assert collect_mapping(connected_components(edges_df), "node", "root") == {
        2: 1,
        **dict.fromkeys(range(11, 70), 10),
    }
