"""Tests for weakly supervised toxicity scoring. All text, including the insults, is synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from immolake.llm.label_model import fit_label_model
from immolake.llm.terms import build_term_presence_matrix, compute_term_totals
from immolake.llm.toxicity import fit_toxicity, score_toxicity
from immolake.llm.voters import LEXICONS, PATTERNS, VoterEnsemble, mine_lexicon
from tests.llm import prose

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["zorbak", "quimzel", "plexnod", "wubjax"]


def generate_corpus(seed, count, insults):
    rng = Random(seed)
    for doc_id in range(count):
        words = prose.words(rng, rng.randint(10, 80))
        is_toxic = rng.random() < 0.15
        words += rng.sample(insults, 2) if is_toxic else []
        rng.shuffle(words)
        yield doc_id, " ".join(words), int(is_toxic)


def test_terms_include_words_stems_and_repetition_markers():
    texts = pa.array(["Écoles,école…ab", "", "AB 12 ab"])
    terms, doc_counts, weight_sums = compute_term_totals(
        texts, np.array([1.0, 0.0, 0.25])
    )
    first_doc_totals = dict.fromkeys(
        ["écoles", "école", "écol*", "écol*+", "écoles*"], (1, 1)
    )
    totals = dict(zip(terms.to_pylist(), zip(doc_counts, weight_sums)))
    assert totals == {**first_doc_totals, "ab": (2, 1.25), "ab+": (1, 0.25)}
    presence = build_term_presence_matrix(
        texts, pa.array(["ab", "ab+", "écol*+", "école+", "other"])
    )
    assert presence.tolist() == [[1, 0, 1, 0, 0], [0, 0, 0, 0, 0], [1, 1, 0, 0, 0]]


def test_each_voter_sets_its_own_bit():
    voters = VoterEnsemble(LEXICONS, PATTERNS)
    votes = voters.vote(pa.array(["", "Shut up, IDIOT.", "Thanks for the idiom."]))
    fired_voters = [
        [name for i, name in enumerate(voters.names) if bitmask >> i & 1]
        for bitmask in votes
    ]
    assert fired_voters == [[], ["insults", "dismissal"], []]


def test_mine_lexicon_excludes_words_that_only_cooccur_with_insults():
    presence = np.array([[1, 1, 1]] * 5 + [[0, 1, 1]] * 3 + [[0, 0, 1]] * 20, bool)
    assert mine_lexicon(presence, presence[:, 1], ["companion", "insult", "the"]) == [
        "insult"
    ]


def test_label_model_estimates_accuracies_without_double_counting_duplicate_voters():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.2
    rates = [(0.8, 0.02), (0.6, 0.05), (0.7, 0.01), (0.5, 0.2)]
    votes = [rng.random(len(y_true)) < np.where(y_true, tpr, fpr) for tpr, fpr in rates]
    votes = np.array([*votes, votes[3], votes[3]])
    labels = np.where(np.arange(len(y_true)) < 300, y_true, -1)
    vote_label_pairs, counts = np.unique(
        [2 ** np.arange(6) @ votes, labels], axis=1, return_counts=True
    )

    model = fit_label_model(
        vote_label_pairs[0],
        np.where(vote_label_pairs[1] < 0, np.nan, vote_label_pairs[1]),
        counts,
        6,
    )

    assert model.accuracies == pytest.approx(
        [y_true[fired].mean() for fired in votes], abs=0.02
    )
    assert model.correlations[3, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.05
    duplicate_voters_posterior, accurate_voters_posterior = model.posterior(
        np.array([0b111000, 0b000101])
    )
    assert duplicate_voters_posterior < 0.05 and accurate_voters_posterior > 0.95


def test_learns_insults_not_covered_by_built_in_voters(frame, documents, any_size):
    rows = list(generate_corpus(0, 900, INSULTS))
    docs_df = documents(
        [row[:2] for row in rows] + [(None, None), (900, ""), rows[0][:2]]
    )
    labels_df = frame(
        LABELS_SCHEMA,
        [row[::2] for row in rows[:400]] + [(1, None), (None, 1), (900, 0)],
    )
    model = fit_toxicity(docs_df, labels_df, sample_rows=300)

    held_out_df = frame(
        "doc_id long, text string, toxic int", generate_corpus(1, 300, INSULTS)
    )
    assert all(
        (row.score >= 0.3) == row.toxic
        for row in score_toxicity(held_out_df, model).collect()
    )

    text_with_toxic_suffix = "lami " * 400_000 + "Zorbak, wubjax!"
    edge_cases = sorted(
        score_toxicity(
            documents(enumerate([None, "", text_with_toxic_suffix])), model
        ).collect()
    )
    assert (
        0
        < edge_cases[0].score
        == edge_cases[1].score
        < 0.1
        < 0.5
        < edge_cases[2].score
        <= 1
    )


def test_classifier_generalizes_beyond_voters_without_labels(frame, documents):
    docs_df = documents(
        row[:2]
        for row in generate_corpus(2, 900, ["idiot scum zorbak", "pathetic trash"])
    )
    model = fit_toxicity(docs_df, frame(LABELS_SCHEMA, []))
    weights = dict(zip(model.terms, model.weights))
    assert "zorbak" not in model.voters.terms and weights["zorbak"] > 0.2
    scores = score_toxicity(docs_df, model).collect()
    assert all((row.score >= 0.3) == ("idiot" in row.text) for row in scores)
