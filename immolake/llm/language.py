"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. Spherical
k-means fits a few centroids per language, so a language can have multiple scripts or styles.

Short texts have low similarity to every centroid simply because they have few n-grams. The expected
cosine similarity of an in-language text with n features is about sqrt(n / (n + noise)), where noise
is estimated per language. Texts that score well below this are rejected.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake.llm.frames import null_to_empty, with_computed_columns
from immolake.operators.joins import lookup
from immolake.sources.scratch import materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_IS_LETTER = np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))

_TEXTS_PER_CENTROID = 50
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class LanguageModel:
    """Fitted IDF weights, plus the language, unit vector and noise of each centroid."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    noise: np.ndarray

    def predict(self, text: str, tolerance: float) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, its cosine similarity and a rejection flag."""
        ngrams = _hash_ngrams(text)
        if not (len(ngrams) and self.languages):
            return UNDETERMINED, 0.0, not len(ngrams)
        features, weights = _tfidf_unit_vector(ngrams, self.idf)
        similarities = weights @ self.centroids.take(features, axis=0)
        nearest = similarities.argmax()
        similarity = min(float(similarities[nearest]), 1.0)
        expected = np.sqrt(len(features) / (len(features) + self.noise[nearest]))
        return (
            self.languages[nearest],
            similarity,
            bool(similarity < (1 - tolerance) * expected),
        )


def fit_language_model(
    docs: DataFrame,
    max_centroids: int = 4,
    sample_rows: int = 1000,
    label: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Fit up to ``max_centroids`` centroids for each value of ``label``.

    Document frequencies are counted over all labeled texts. Centroids are fitted on at most
    ``sample_rows`` distinct texts per language, sampled by hash. Rows with no label or no letters
    are ignored; if no rows remain, the model has no languages.
    """
    labeled_df = docs.select(
        F.col(label).cast("string").alias("language"), F.col(text).alias("text")
    )
    labeled_df = labeled_df.dropna()
    language_counts = materialize(
        docs.groupBy(F.col(label).cast("string").alias("language")).count()
    )

    partial_counts = labeled_df.select("text").mapInArrow(
        _count_document_frequencies, "feature long, texts long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("texts")).toArrow()
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    # Every text contains the word-boundary n-gram, so the maximum frequency is the document count.
    idf = (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)

    def fit_language(sample: pa.Table) -> pa.Table:
        centroids, noise = _fit_centroids(
            sorted(sample["text"].to_pylist()), idf, max_centroids
        )
        columns = {
            "language": [sample["language"][0].as_py()],
            "centroids": [centroids.tobytes()],
        }
        return pa.table(columns | {"noise": [noise]})

    sample_hash = F.pmod(F.xxhash64("text"), F.col("count"))
    fitted_rows = sorted(
        lookup(labeled_df, language_counts, ["language"], "inner", spread_by="text")
        .filter(sample_hash < sample_rows)
        .distinct()
        .withColumn(
            "n",
            F.row_number().over(
                Window.partitionBy("language").orderBy(sample_hash, "text")
            ),
        )
        .filter(F.col("n") <= sample_rows)
        .groupBy("language")
        .applyInArrow(fit_language, "language string, centroids binary, noise double")
        .collect()
    )
    vectors = [
        np.frombuffer(row.centroids, np.float32).reshape(-1, _NUM_FEATURES)
        for row in fitted_rows
    ]
    centroid_rows = [
        row for row, centroids in zip(fitted_rows, vectors) for _ in centroids
    ]
    centroid_matrix = np.concatenate(
        [np.zeros((0, _NUM_FEATURES), np.float32), *vectors]
    ).T.copy()
    noise = np.array([row.noise for row in centroid_rows])
    return LanguageModel(
        idf, [row.language for row in centroid_rows], centroid_matrix, noise
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.6, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, cosine ``score`` and ``rejected``, scoring each full text independently.

    A text is rejected if its score is more than the fraction ``tolerance`` below the expected
    in-language score. It is still assigned the nearest language, with ties broken by sort order.
    A text that is null or has no letters is labeled ``und``, scores 0 and is rejected. A model with
    no languages labels every text ``und``, but does not reject texts that contain letters.
    """

    def predict_batch(texts: pa.Array) -> list:
        return list(
            zip(*(model.predict(value, tolerance) for value in texts.to_pylist()))
        )

    schema = "lang_pred string, score double, rejected boolean"
    return with_computed_columns(docs, predict_batch, schema, null_to_empty(text))


def _hash_ngrams(text: str) -> np.ndarray:
    """Hash each n-gram to a feature index, after collapsing runs of non-letters to one space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = _IS_LETTER.take(code_points)
    if not is_letter.any():
        return code_points[:0]
    keep_mask = np.append(True, is_letter[1:] | is_letter[:-1])
    code_points = np.maximum(code_points * is_letter, ord(" "))[keep_mask]
    hashes = [code_points * _GOLDEN_RATIO]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[length:]) * _GOLDEN_RATIO)
    return np.concatenate(hashes) >> (32 - _FEATURE_BITS)


def _tfidf_unit_vector(
    ngrams: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(ngrams)
    features = np.flatnonzero(counts > 0)
    weights = (1 + np.log(counts[features].astype(np.float32))) * idf[features]
    return features, weights / np.linalg.norm(weights)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
    for batch in batches:
        for text in batch["text"]:
            doc_freqs += (
                np.bincount(_hash_ngrams(text.as_py()), minlength=_NUM_FEATURES) > 0
            )
    yield pa.record_batch(
        {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
    )


def _fit_centroids(
    texts: list[str], idf: np.ndarray, max_centroids: int
) -> tuple[np.ndarray, float]:
    """Run spherical k-means on one language's texts and return the centroids and noise estimate."""
    texts = [text for text in texts if any(map(str.isalpha, text))]
    vectors = np.zeros((len(texts), _NUM_FEATURES), np.float32)
    for vector, text in zip(vectors, texts):
        features, weights = _tfidf_unit_vector(_hash_ngrams(text), idf)
        vector[features] = weights
    if len(texts) < 2:
        return vectors, np.inf

    num_centroids = min(max_centroids, len(texts) // _TEXTS_PER_CENTROID + 1)
    centroids = vectors[np.linspace(0, len(texts) - 1, num_centroids).astype(int)]
    for _ in range(_KMEANS_ITERATIONS):
        cluster_ids, assignments = np.unique(
            (vectors @ centroids.T).argmax(axis=1), return_inverse=True
        )
        cluster_sums = (
            np.eye(len(cluster_ids), dtype=np.float32)[assignments].T @ vectors
        )
        centroids = cluster_sums / np.linalg.norm(cluster_sums, axis=1, keepdims=True)

    # Use leave-one-out similarity, since including a text in its own centroid inflates its score.
    dot_products = (vectors @ cluster_sums.T)[
        np.arange(len(texts)), assignments
    ].astype(float)
    squared_norms = (
        np.square(cluster_sums).sum(axis=1)[assignments] - 2 * dot_products + 1
    )
    similarities = np.clip(
        (dot_products - 1) / np.sqrt(np.maximum(squared_norms, 1)), 1e-6, 1
    )
    return centroids, float(
        np.median(np.count_nonzero(vectors, axis=1) * (similarities**-2 - 1))
    )
