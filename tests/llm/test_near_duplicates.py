"""Test signatures, candidate generation and clustering against an all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from immolake.llm import near_duplicates
from immolake.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates
from immolake.llm.superminhash import (
    extract_shingles,
    hash_shingles,
    compute_signatures,
)
from immolake.llm.union_find import union_find
from immolake.session import temporary_settings
from immolake.sources.sizing import SMALL_TABLE_SETTING
from tests.compare import assert_same_rows
from tests.llm import prose


def shingles_of(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_duplicates(rows):
    shingles = {doc_id: shingles_of(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    components = find_connected_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in shingles
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.random()}"
    return words


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \t\n\x00\x1c\xa0", max_size=60), min_size=1, max_size=5))
def test_hashed_and_exact_shingles_match_reference(texts):
    hashes, sizes = hash_shingles(pa.array(texts), 5)
    hashed = [set(part.tolist()) for part in np.split(hashes, np.cumsum(sizes)[:-1])]
    exact = [extract_shingles(text.encode(), 5) for text in texts]
    expected = list(map(shingles_of, texts))
    assert sizes.tolist() == list(map(len, expected))
    for shingle_sets in (hashed, exact):
        assert [len(shingle_sets[0] & shingles) for shingles in shingle_sets] == [
            len(expected[0] & shingles) for shingles in expected
        ]


@pytest.mark.parametrize("size", [1, 3, 40, 2000])
def test_early_termination_matches_minimum_over_full_permutations(size):
    elements = np.random.default_rng(size).integers(2**63, size=size, dtype=np.uint64)
    singleton_signatures = compute_signatures(elements, np.ones(size, int), 64)
    assert (np.sort(singleton_signatures >> 32) == np.arange(64)).all()
    assert (
        compute_signatures(elements, np.array([size]), 64)
        == singleton_signatures.min(axis=0)
    ).all()


def test_signatures_estimate_similarity_with_less_variance_than_independent_hashes():
    unions = np.random.default_rng(0).integers(2**63, size=(500, 40), dtype=np.uint64)
    left_signatures, right_signatures = (
        compute_signatures(part.ravel(), np.full(500, 35), 160)
        for part in (unions[:, :35], unions[:, 5:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.var() < 0.7 * (0.75 * 0.25 / 160)


@pytest.mark.parametrize("links_per_task", [1000, 40])
def test_union_find_merges_components_across_tasks(frame, links_per_task):
    chain = Random(0).sample(range(-100, 100), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 490)),
        (900, 901),
    ]
    roots = dict(
        union_find(frame("one long, other long", edges), links_per_task).collect()
    )
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {
        node: {n for n in roots if roots[n] == roots[node]} for node in roots
    } == components


def test_components_match_all_pairs_comparison(documents, any_size):
    rng = Random(1)
    texts = [prose.words(rng, rng.randint(1, 80)) for _ in range(40)]
    texts += [apply_random_edits(rng, words, rng.randint(0, 1)) for words in texts]
    original = prose.words(rng, 120)
    passage = prose.words(rng, 60)
    texts += [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(60)]
    texts += [passage + prose.words(rng, rng.randint(4, 30)) for _ in range(60)]
    blocks = [prose.words(rng, 25) for _ in range(6)]
    texts += [sum(rng.sample(blocks, 4), []) for _ in range(40)]
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))

    actual = mark_near_duplicates(documents(rows)).drop("text").collect()

    assert_same_rows(actual, brute_force_near_duplicates(rows))


def test_applies_exact_similarity_threshold_and_handles_edge_cases(documents):
    long_doc_words = prose.words(Random(2), 60_000)
    cases = {
        (1, "a b c d e f g h"): (4, 1, True),
        (2, "A  b\tc\nd e f G"): (3, 1, False),
        (3, "b c d e f g h x"): (4, 3, True),
        (4, "École"): (1, 4, True),
        (5, "école"): (1, 5, True),
        (None, " école "): (1, 5, False),
        (6, None): (0, 6, True),
        (7, ""): (0, 7, True),
        (8, " \n"): (0, 8, True),
        (9, " \n"): (0, 9, True),
        (10, " ".join(long_doc_words)): (59_996, 10, True),
        (11, " ".join(long_doc_words[14_999:])): (44_997, 10, False),
        (12, " ".join(long_doc_words[:45_000])): (44_996, 12, True),
    }
    docs = documents([*cases, *cases])
    assert_same_rows(
        mark_near_duplicates(docs).collect(), [a + b for a, b in cases.items()] * 2
    )
    retained_rows = [row for row, (_, _, is_kept) in cases.items() if is_kept]
    assert_same_rows(drop_near_duplicates(docs).collect(), retained_rows * 2)


def test_skewed_clusters_and_shared_passages_need_about_one_comparison_per_doc(
    documents, monkeypatch
):
    rng = Random(3)
    original_verify = near_duplicates._verified
    pair_counts = []
    original = prose.words(rng, 200)
    passage = prose.words(rng, 60)
    texts = [original] * 500 + [
        apply_random_edits(rng, original, 2) for _ in range(500)
    ]
    # Any two of these share 56 of at least 76 shingles, just below the Jaccard threshold.
    texts += [
        passage + [f"{n}.{i}" for i in range(rng.randint(10, 40))] for n in range(500)
    ]

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    deduplicated = drop_near_duplicates(documents(enumerate(map(" ".join, texts))))

    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        0,
        *range(1000, 1500),
    ]
    assert sum(pair_counts) < 1000


def test_does_not_broadcast_near_duplicates_that_are_small_only_on_disk(
    spark, documents, monkeypatch
):
    max_bytes = 200_000
    original_broadcast = F.broadcast
    broadcast_sizes = []
    original = prose.text(Random(4), 30) + " " * 5000
    docs = documents((n, f"{original}copy{n}") for n in range(300))

    def broadcast_spy(df):
        broadcast_sizes.append(df.toArrow().nbytes)
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    with temporary_settings(spark, {SMALL_TABLE_SETTING: str(max_bytes)}):
        actual = mark_near_duplicates(docs).select("doc_id", "component_id").collect()

    assert_same_rows(actual, [(n, 0) for n in range(300)])
    assert 0 < max(broadcast_sizes) <= 2 * max_bytes
