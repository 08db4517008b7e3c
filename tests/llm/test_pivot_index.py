"""Tests for pivot index search, compared with brute-force scoring of all pairs."""

from operator import mul

import numpy as np

from immolake.llm import pivot_index
from immolake.llm.pivot_index import build_index, quantize, search
from tests.compare import assert_same_rows

VECTOR_SCHEMA = "id long, vector array<long>"


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (sum(map(mul, query, vector)), row_id)
            for row_id, vector in rows
            if row_id != query_id
        ]
        scores = [
            (min(max(score, -(2**63)), 2**63 - 1), row_id) for score, row_id in scores
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        yield from (
            (query_id, rank, row_id, score)
            for rank, (score, row_id) in enumerate(top_k, 1)
        )


def generate_clustered_vectors(rng, count, stddev):
    centroids = rng.normal(size=(8, 6))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(8, size=count)] + rng.normal(0, stddev, (count, 6))


def test_quantize_floors_components_and_returns_null_for_invalid_vectors(frame):
    vectors = [
        [0.5, -0.0001, 0.0],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    quantized_df = frame("id long, v array<float>", enumerate(vectors)).select(
        "id", quantize("v", 1024)
    )
    assert [row[1] for row in sorted(quantized_df.collect())] == [
        [512, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]


def test_search_is_exact_with_mixed_norms_ties_and_skew(frame, any_size):
    rng = np.random.default_rng(0)
    scaled = rng.normal(size=(300, 6)) * rng.choice([1, 30, 900], (300, 1))
    vectors = (
        np.vstack([generate_clustered_vectors(rng, 700, 40), scaled])
        .astype(int)
        .tolist()
    )
    vectors += [[0] * 6] * 3 + [[900, 900, 0, 0, 0, 900]] * 500
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    queries = rows[::11]

    index = build_index(
        frame(VECTOR_SCHEMA, rows), "id", "vector", pivots=4, shell_rows=400
    )
    result_df = search(
        index, frame(VECTOR_SCHEMA, queries), "id", "vector", 10, block_rows=50
    )

    assert (
        index.entries.groupBy("shell").count().agg({"count": "max"}).first()[0] <= 400
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(rows, queries, 10))


def test_bounds_prune_most_shells_for_clustered_vectors(frame, monkeypatch):
    rows = list(
        enumerate(
            generate_clustered_vectors(np.random.default_rng(1), 1600, 5)
            .astype(int)
            .tolist()
        )
    )
    index = build_index(
        frame(VECTOR_SCHEMA, rows), "id", "vector", pivots=24, shell_rows=2000
    )
    original_fn = pivot_index._shells_in_reach
    candidate_shell_dfs = []

    def spy(*args):
        candidate_shell_dfs.append(original_fn(*args))
        return candidate_shell_dfs[0]

    monkeypatch.setattr(pivot_index, "_shells_in_reach", spy)
    result_df = search(
        index, frame(VECTOR_SCHEMA, rows[:20]), "id", "vector", 3, block_rows=1
    )

    assert_same_rows(result_df.collect(), brute_force_top_k(rows, rows[:20], 3))
    assert candidate_shell_dfs[0].count() < 0.3 * 20 * index.shells.count()


def test_search_handles_small_input_with_ragged_overflowing_duplicate_and_null_rows(
    frame,
):
    valid_rows = [
        (1, [3, 4]),
        (1, [3, 4]),
        (2, []),
        (3, [1, 1, 7]),
        (4, [2**31 + 1, 1]),
    ]
    valid_rows += [(5, [2**31 + 3, -1]), (6, [-(2**62), 5])]
    vectors_df = frame(
        VECTOR_SCHEMA, [*valid_rows, (None, [1, 1]), (8, None), (9, [1, None])]
    )
    unindexed_query = (10, [1, 0, 1, 99])

    queries_df = vectors_df.union(frame(VECTOR_SCHEMA, [unindexed_query]))
    result_df = search(
        build_index(vectors_df, "id", "vector"), queries_df, "id", "vector", 9
    )

    assert_same_rows(
        result_df.collect(),
        brute_force_top_k(valid_rows, [*valid_rows, unindexed_query], 9),
    )
