"""Exact top-k inner product search using a pivot distance index.

As in iDistance (Jagadish et al., TODS 2005), each vector is keyed by its nearest pivot and its
distance to that pivot. Sorted keys are partitioned into *shells* of bounded size, and each shell
into thin *annuli*. By the triangle inequality, the difference in pivot distances is a lower bound
on the distance from a query to any vector in an annulus. The identity
2 q.x = |q|^2 + |x|^2 - |q - x|^2 converts that into an upper bound on the score.

Each block of queries first searches the shells closest to its keys to get a score threshold
(``floor``) per query. A second pass searches only the shells that could meet the threshold,
skipping annuli whose upper bound is too low. Pruning is effective on clustered data; on
unclustered data the search degrades to a blockwise full scan but remains exact.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immolake.functions.columns import ColumnOrName
from immolake.operators.joins import lookup
from immolake.operators.ordering import add_row_number
from immolake.sources.scratch import materialize

_ANNULUS_ROWS = 256
_KMEANS_ITERATIONS = 8
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# Bounds are widened by this fraction of the squared norms, well above any floating-point error.
_EPSILON = 1e-9


def quantize(vector_col: ColumnOrName, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Return null if any is null or non-finite."""
    is_finite = F.forall(vector_col, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class PivotIndex:
    """The pivots, the indexed vectors with their keys and shells, and per-shell bounds."""

    pivots: np.ndarray
    entries: DataFrame
    shells: DataFrame


def build_index(
    df: DataFrame,
    key: str,
    vector_col: str,
    pivots: int = 64,
    sample_rows: int = 4096,
    shell_rows: int = 8192,
) -> PivotIndex:
    """Build an index of integer vectors identified by the integer column ``key``.

    Pivots are k-means centroids fitted on at most ``sample_rows`` vectors and affect only
    performance. Each shell holds at most ``shell_rows`` vectors, even if they are identical. Rows
    with a null key, vector or component are dropped, and shorter vectors are zero-padded.
    """
    valid_df = _select_valid_vectors(df, key, vector_col)
    dim = valid_df.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = valid_df.orderBy(F.xxhash64("id")).limit(sample_rows).toArrow()
    centroids = _fit_kmeans(_to_matrix(sample["vector"], dim).astype(float), pivots)

    shell_id = F.expr(f"number div {shell_rows} * {len(centroids)} + pivot")
    entries = _assign_pivots(valid_df, centroids).withColumn("shell", shell_id)
    shells = entries.groupBy("pivot", "shell").agg(
        F.min("distance").alias("nearest"),
        F.max("distance").alias("farthest"),
        F.max("square").alias("longest"),
    )
    return PivotIndex(centroids, entries, materialize(shells))


def search(
    index: PivotIndex,
    queries: DataFrame,
    key: str,
    vector_col: str,
    k: int,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id``, ``rank``, ``match_id``, ``score``.

    Entries with the same key as the query are excluded, and ties are broken by the smaller key.
    Fewer than ``k`` rows are returned if there are too few entries. Queries with nulls are dropped,
    and rows are not deduplicated. Scores are exact, but clamped to the bigint range on overflow.
    """
    queries = _assign_pivots(
        _select_valid_vectors(queries, key, vector_col), index.pivots
    )
    queries = queries.withColumn("block", F.expr(f"number div {block_rows}"))

    initial_probes = lookup(
        queries, _find_initial_shells(index, queries), ["block", "pivot"], "inner"
    )
    initial_matches = _search_shells(
        index, initial_probes.withColumn("floor", F.lit(_LOWEST)), k
    )
    thresholds = materialize(
        initial_matches.filter(F.col("rank") == k).selectExpr(
            "number", "score AS floor"
        )
    )
    queries = lookup(queries, thresholds, ["number"])
    queries = materialize(
        queries.withColumn("floor", F.coalesce("floor", F.lit(_LOWEST)))
    )

    probes = lookup(queries, _shells_in_reach(index, queries), ["block"], "inner")
    return _search_shells(index, probes, k).select(
        "query_id", "rank", "match_id", "score"
    )


def _select_valid_vectors(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    typed_df = df.select(F.col(key).cast("long"), F.col(vector_col).cast("array<long>"))
    return typed_df.toDF("id", "vector").filter(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )


def _assign_pivots(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Materialize rows with ``pivot``, ``distance``, ``square`` (squared norm) and ``number`` in key order."""

    def compute_index_keys(vectors: pa.Array) -> pa.Array:
        points = _to_matrix(vectors, pivots.shape[1]).astype(float)
        pivot_ids = _find_nearest_centroids(points, pivots)
        fields = [
            pivot_ids,
            np.linalg.norm(points - pivots[pivot_ids], axis=1),
            _squared_norms(points),
        ]
        return pa.StructArray.from_arrays(fields, ["pivot", "distance", "square"])

    key = F.arrow_udf(
        compute_index_keys, "struct<pivot: long, distance: double, square: double>"
    )("vector")
    keyed_df = rows.select("id", "vector", key.alias("key")).select(
        "id", "vector", "key.*"
    )
    return add_row_number(keyed_df, ["pivot", "distance", "id"], "number", start=0)


def _find_initial_shells(index: PivotIndex, queries: DataFrame) -> DataFrame:
    """For each block and pivot, find the shell closest to the queries' mean pivot distance."""
    mean_distances = queries.groupBy("block", "pivot").agg(
        F.avg("distance").alias("distance")
    )
    candidates = lookup(
        mean_distances, index.shells, ["pivot"], "inner", spread_by="block"
    )
    closest_shell = F.expr(
        "min_by(shell, greatest(nearest - distance, distance - farthest)) AS shell"
    )
    return materialize(candidates.groupBy("block", "pivot").agg(closest_shell))


def _shells_in_reach(index: PivotIndex, queries: DataFrame) -> DataFrame:
    """For each block, find the shells where at least one query could meet its score threshold."""
    pivots = index.pivots
    max_sq_norms = dict(index.shells.groupBy("pivot").agg(F.max("longest")).collect())

    def compute_distance_ranges(block: pa.Table) -> pa.Table:
        query_vectors = _to_matrix(block["vector"], pivots.shape[1]).astype(float)
        thresholds = _to_lower_bounds(block["floor"].to_numpy())
        low = np.full(len(pivots), np.inf)
        high = np.full(len(pivots), -np.inf)
        for pivot, max_sq_norm in max_sq_norms.items():
            sq_radii = (
                _squared_norm_upper_bound(query_vectors, max_sq_norm, pivots[pivot])
                - 2 * thresholds
            )
            distances = np.linalg.norm(
                query_vectors[sq_radii >= 0] - pivots[pivot], axis=1
            )
            radii = np.sqrt(sq_radii[sq_radii >= 0])
            low[pivot] = (distances - radii).min(initial=np.inf)
            high[pivot] = (distances + radii).max(initial=-np.inf)
        block_ids = np.full(len(pivots), block["block"][0].as_py())
        return pa.table(
            {"block": block_ids, "pivot": range(len(pivots)), "low": low, "high": high}
        )

    schema = "block long, pivot long, low double, high double"
    distance_ranges = queries.groupBy("block").applyInArrow(
        compute_distance_ranges, schema
    )
    candidates = lookup(
        distance_ranges, index.shells, ["pivot"], "inner", spread_by="block"
    )
    return materialize(
        candidates.filter("low <= farthest AND nearest <= high")[["block", "shell"]]
    )


def _search_shells(index: PivotIndex, probes: DataFrame, k: int) -> DataFrame:
    """Search each (shell, query block) pair in ``probes`` and keep the top ``k`` matches per query."""
    pivots = index.pivots
    group_keys = ["shell", "block"]

    def scan_shell(queries: pa.Table, entries: pa.Table) -> pa.Table:
        return _search_annuli(queries, entries, pivots[entries["pivot"][0].as_py()], k)

    shell_blocks = materialize(probes.select(group_keys).distinct())
    candidates = lookup(index.entries, shell_blocks, ["shell"], "inner")
    schema = "number long, query_id long, match_id long, score long"
    matches = (
        probes.groupBy(group_keys)
        .cogroup(candidates.groupBy(group_keys))
        .applyInArrow(scan_shell, schema)
    )
    rank_window = Window.partitionBy("number").orderBy(F.desc("score"), "match_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _search_annuli(
    queries: pa.Table, entries: pa.Table, pivot: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top ``k`` entries in one shell that meet its score threshold."""
    entries = entries.sort_by("distance")
    query_vectors, entry_vectors = (
        _to_matrix(table["vector"], len(pivot)) for table in (queries, entries)
    )
    query_ids = queries["id"].to_numpy()
    entry_ids = entries["id"].to_numpy()
    thresholds = queries["floor"].to_numpy().copy()
    entry_distances = entries["distance"].to_numpy()

    starts = np.arange(0, len(entries), _ANNULUS_ROWS)
    query_distances = np.linalg.norm(query_vectors - pivot, axis=1)
    inner_radii = entry_distances[starts, None]
    outer_radii = np.maximum.reduceat(entry_distances, starts)[:, None]
    min_distances = np.maximum(
        np.maximum(inner_radii - query_distances, query_distances - outer_radii), 0
    )
    max_sq_norms = np.maximum.reduceat(entries["square"].to_numpy(), starts)[:, None]
    upper_bounds = (
        _squared_norm_upper_bound(query_vectors, max_sq_norms, pivot) - min_distances**2
    ) / 2

    top_k = np.zeros((3, 0), np.int64)
    for annulus in np.argsort(min_distances.sum(axis=1), kind="stable"):
        active = np.flatnonzero(upper_bounds[annulus] >= _to_lower_bounds(thresholds))
        if not len(active):
            continue
        annulus_slice = slice(starts[annulus], starts[annulus] + _ANNULUS_ROWS)
        scores = _inner_products(query_vectors[active], entry_vectors[annulus_slice])
        is_candidate = (scores >= thresholds[active, None]) & (
            entry_ids[annulus_slice] != query_ids[active, None]
        )
        rows, columns = np.nonzero(is_candidate)
        top_k = np.hstack(
            [
                top_k,
                [active[rows], entry_ids[annulus_slice][columns], scores[is_candidate]],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k = top_k[:, ranks < k]
    query_keys = queries.select(["number", "id"]).take(top_k[0])
    return pa.table(
        [*query_keys.columns, *top_k[1:]], ["number", "query_id", "match_id", "score"]
    )


def _squared_norm_upper_bound(
    points: np.ndarray, max_sq_norm: float | np.ndarray, pivot: np.ndarray
) -> np.ndarray:
    """Return an upper bound on |q|^2 + |x|^2 for each point q, given |x|^2 <= ``max_sq_norm``."""
    return (_squared_norms(points) + max_sq_norm) * (1 + _EPSILON) + _EPSILON * (
        pivot @ pivot
    )


def _to_lower_bounds(thresholds: np.ndarray) -> np.ndarray:
    return np.where(thresholds == _LOWEST, -np.inf, thresholds)


def _inner_products(query_vectors: np.ndarray, entry_vectors: np.ndarray) -> np.ndarray:
    """Compute inner products, using doubles (fast and exact) when no partial sum can reach 2**53."""
    if (
        _squared_norms(query_vectors).max() * _squared_norms(entry_vectors).max()
        < 2.0**104
    ):
        return (query_vectors.astype(float) @ entry_vectors.T.astype(float)).astype(
            np.int64
        )
    exact_products = query_vectors.astype(object) @ entry_vectors.T.astype(object)
    return np.clip(exact_products, _LOWEST, _HIGHEST).astype(np.int64)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``dim``. Truncated query components would only multiply zeros."""
    vectors = pa.chunked_array(vectors).combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.square(points, dtype=float).sum(axis=1)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (_squared_norms(centroids) - 2 * points @ centroids.T).argmin(axis=1)


def _fit_kmeans(points: np.ndarray, count: int) -> np.ndarray:
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = points[:count]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids
