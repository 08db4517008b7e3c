"""Toxicity scoring with weak supervision (Ratner et al., NeurIPS 2016).

1. Fixed lexicons and regex patterns are supplemented with lexicons mined from the available
   labels, which extends the method to other languages.
2. Every voter (labelling function) is applied to every text. A generative label model learns the
   voters' accuracies and correlations from the vote pattern counts.
3. A logistic regression on words, stems and patterns is trained on the label model's posteriors.
   It generalizes to terms that no voter covers, and is the only model used to score the corpus.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.llm.frames import map_text_batches, null_to_empty, with_computed_columns
from immolake.llm.label_model import LabelModel, fit_label_model, sigmoid
from immolake.llm.terms import build_term_presence_matrix, compute_term_totals
from immolake.llm.voters import (
    LEXICONS,
    PATTERNS,
    VoterEnsemble,
    mine_lexicon,
    match_patterns,
)
from immolake.operators.joins import lookup
from immolake.sources.scratch import drop_scratch_tables, materialize

# Each mined lexicon holds out a different fold of the labelled texts.
_NUM_MINED_LEXICONS = 6

# The posterior treats a text's own label as strong but noisy evidence with this error rate.
_LABEL_ERROR_RATE = 0.02

# Elastic-net penalties and number of coordinate descent passes for the logistic regression.
_L1_PENALTY = 0.2
_L2_PENALTY = 0.1
_COORDINATE_DESCENT_PASSES = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A voter ensemble with its fitted label model and linear classifier.

    ``weights`` has one entry per term in ``terms``, followed by one per voter pattern.
    """

    voters: VoterEnsemble
    label_model: LabelModel
    terms: list[str]
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    vocabulary_size: int = 2000,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, given binary ``labels`` for a subset of their keys.

    Votes are counted over all of ``docs``. Lexicons are mined from at most ``sample_rows``
    labelled texts. The classifier is fitted on these plus at most ``sample_rows`` unlabelled
    texts, using the ``vocabulary_size`` most predictive terms. Each sample is deduplicated by text.

    Null labels count as unlabelled, null texts as empty, and keys with conflicting labels as toxic.
    With no labels, only the supplied voters fire. With no texts, every score is below 0.5.
    """
    texts_df = docs.select(
        F.col(key_col).alias("id"), null_to_empty(text_col).alias("text")
    )
    known_labels = labels.select(
        F.col(key_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    known_labels = materialize(
        known_labels.dropna().groupBy("id").agg(F.max("label").alias("label"))
    )

    labelled_df = materialize(_sample_texts(texts_df, known_labels, sample_rows))
    voters = VoterEnsemble(
        {**lexicons, **_mine_lexicons(labelled_df, vocabulary_size)}, patterns
    )
    label_model = _fit_voter_model(texts_df, known_labels, voters)

    def compute_soft_labels(batch: pa.RecordBatch) -> list:
        observed_labels = batch["label"].fill_null(0.5).to_numpy()
        label_log_odds = (2 * observed_labels - 1) * np.log(1 / _LABEL_ERROR_RATE - 1)
        return [
            batch["text"],
            label_model.posterior(voters.vote(batch["text"]), label_log_odds),
        ]

    unlabelled_df = lookup(texts_df.select("id"), known_labels, ["id"]).filter(
        "label IS NULL"
    )
    sample_df = labelled_df.union(_sample_texts(texts_df, unlabelled_df, sample_rows))
    sample_df = materialize(
        map_text_batches(sample_df, compute_soft_labels, "text string, label double")
    )
    terms = list(
        dict.fromkeys(
            [*_select_predictive_terms(sample_df, vocabulary_size), *voters.terms]
        )
    )
    weights, intercept = _fit_logistic_regression(
        *_collect_features(sample_df, terms, voters.patterns)
    )
    drop_scratch_tables(known_labels, labelled_df, sample_df)
    return ToxicityModel(voters, label_model, terms, weights, intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability that the text as a whole is toxic.

    A word counts at most twice, regardless of text length. Null and empty texts score the same as
    a text with no known terms, and identical texts get identical scores.
    """

    def score_batch(texts: pa.Array) -> list:
        rows, columns = np.nonzero(_extract_features(texts, terms, patterns))
        return [sigmoid(intercept + np.bincount(rows, weights[columns], len(texts)))]

    feature_mask = model.weights != 0
    feature_mask[len(model.terms) :] = True
    terms = [term for term, is_used in zip(model.terms, feature_mask) if is_used]
    patterns = model.voters.patterns
    weights = model.weights[feature_mask]
    intercept = model.intercept
    return with_computed_columns(
        docs, score_batch, "score double", null_to_empty(text_col)
    )


def _sample_texts(
    texts_df: DataFrame, candidates_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample candidates by lowest key hash and return each distinct ``text`` with its ``label``."""
    sampled_keys = candidates_df.orderBy(F.xxhash64("id")).limit(max_rows).distinct()
    sample_df = texts_df.join(F.broadcast(sampled_keys), "id")
    return sample_df.groupBy("text").agg(F.max("label").alias("label"))


def _mine_lexicons(sample_df: DataFrame, max_candidates: int) -> dict[str, list[str]]:
    terms = _select_predictive_terms(sample_df, max_candidates)
    term_matrix, labels = _collect_features(sample_df, terms, [])
    fold_ids = np.arange(len(labels)) % _NUM_MINED_LEXICONS
    return {
        f"mined {fold + 1}": mine_lexicon(
            term_matrix[train_mask], labels[train_mask] > 0.5, terms
        )
        for fold, train_mask in enumerate(
            fold_ids != np.arange(_NUM_MINED_LEXICONS)[:, None]
        )
    }


def _fit_voter_model(
    texts_df: DataFrame, known_labels: DataFrame, voters: VoterEnsemble
) -> LabelModel:
    """Fit the label model on counts per vote pattern and label (at most 3 * 2**voters rows)."""
    votes_df = with_computed_columns(
        texts_df, lambda texts: [voters.vote(texts)], "votes long", "text"
    )
    counts = (
        lookup(votes_df.drop("text"), known_labels, ["id"])
        .groupBy("votes", "label")
        .count()
        .toArrow()
    )
    counts = counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    return fit_label_model(
        *(column.to_numpy() for column in counts.columns), len(voters.names)
    )


def _select_predictive_terms(sample_df: DataFrame, max_terms: int) -> list[str]:
    """Return the terms most strongly associated with toxic texts, ranked by likelihood ratio."""
    base_rate = sample_df.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < base_rate < 1:
        return []

    def aggregate_batch(batch: pa.RecordBatch) -> tuple:
        return compute_term_totals(batch["text"], batch["label"].to_numpy())

    num_toxic = F.sum("toxic")
    num_texts = F.sum("texts")
    rate = (num_toxic + base_rate) / (num_texts + 1)
    llr = num_toxic * F.log(rate / base_rate) + (num_texts - num_toxic) * F.log(
        (1 - rate) / (1 - base_rate)
    )
    ranked_df = (
        map_text_batches(
            sample_df, aggregate_batch, "term string, texts long, toxic double"
        )
        .groupBy("term")
        .agg(
            F.round(llr, 6).alias("ratio"),
            ((num_texts > 1) & (rate > base_rate)).alias("is_toxic"),
        )
        .filter("is_toxic")
        .orderBy(F.desc("ratio"), "term")
    )
    return [row.term for row in ranked_df.take(max_terms)]


def _extract_features(
    texts: pa.Array, terms: Sequence[str], patterns: Sequence[str]
) -> np.ndarray:
    term_matrix = build_term_presence_matrix(texts, pa.array(terms, pa.string()))
    return np.hstack([term_matrix, match_patterns(texts, patterns)])


def _collect_features(
    sample_df: DataFrame, terms: Sequence[str], patterns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels in a deterministic order, bit-packing features for transfer."""

    def pack_features(batch: pa.RecordBatch) -> list:
        bits = np.packbits(_extract_features(batch["text"], terms, patterns), axis=1)
        return [batch["draw"], list(map(bytes, bits)), batch["label"]]

    hashed_df = sample_df.withColumn("draw", F.xxhash64("text"))
    rows = sorted(
        map_text_batches(
            hashed_df, pack_features, "draw long, bits binary, label double"
        ).collect()
    )
    num_features = len(terms) + len(patterns)
    bits = np.frombuffer(b"".join(row.bits for row in rows), np.uint8)
    features = np.unpackbits(
        bits.reshape(len(rows), -(-num_features // 8)), axis=1, count=num_features
    )
    return features.view(bool), np.array([row.label for row in rows])


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to soft targets by coordinate descent with damped Newton steps."""
    rows_by_feature = [np.arange(len(targets)), *map(np.flatnonzero, features.T)]
    base_logit = np.log((targets.sum() + 0.1) / ((1 - targets).sum() + 0.9))
    weights = np.zeros(len(rows_by_feature))
    logits = np.full(len(targets), base_logit)
    for _ in range(_COORDINATE_DESCENT_PASSES):
        for column, rows in enumerate(rows_by_feature):
            probabilities = sigmoid(logits[rows])
            hessian = probabilities @ (1 - probabilities)
            linear_term = (
                hessian * weights[column] + (targets[rows] - probabilities).sum()
            )
            new_weight = (
                np.sign(linear_term)
                * max(abs(linear_term) - _L1_PENALTY, 0)
                / (hessian + _L2_PENALTY)
            )
            step = min(max(new_weight - weights[column], -1), 1)
            weights[column] += step
            logits[rows] += step
    return weights[1:], float(base_logit + weights[0])
