"""A generative label model of labeling function (LF) votes, given a mostly unobserved class.

Each LF depends on the class and on at most one other LF. The dependencies are the strongly
correlated edges of a Chow-Liu tree (Chow and Liu, 1968), so redundant LFs are not counted as
independent evidence. The structure and probabilities are fitted by expectation maximization (EM)
on vote pattern counts; the few known labels are held fixed.
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-4
_INITIAL_BELIEF = 0.5

# Weaker edges are pruned because they would absorb agreement that the class should explain.
_MIN_CORRELATION = 0.2

# Smoothing strength, in rows. Shrinks each estimate toward an LF being independent of the class.
_PSEUDOCOUNT = 1.0


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``chances[c, i, p, v]`` is the probability that LF i votes v given class c and parent vote p.
    ``accuracies`` is the probability of class 1 given that an LF fires, and ``correlations`` holds
    the within-class correlations between LFs.
    """

    prior: float
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(
        self, patterns: np.ndarray, extra_log_odds: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return the probability of class 1 given bit-packed votes and any additional log-odds."""
        lf_indices = np.arange(len(self.parents))
        votes = _unpack_votes(patterns, len(lf_indices))
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for lf_index, log_ratios in enumerate(
            np.log(self.chances[1] / self.chances[0])
        ):
            log_odds += log_ratios[votes[:, self.parents[lf_index]], votes[:, lf_index]]
        return sigmoid(log_odds + extra_log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_label_model(
    patterns: np.ndarray, labels: np.ndarray, counts: np.ndarray, num_lfs: int
) -> LabelModel:
    """Fit the model to row ``counts`` grouped by vote pattern and label (NaN if unknown).

    Votes alone identify the classes only up to label switching. Unless both classes occur among
    the labels, rows are therefore biased toward class 1 if any LF fires, and class 0 otherwise.
    """
    votes = _unpack_votes(patterns, num_lfs)
    is_labeled = ~np.isnan(labels)
    if len(np.unique(labels[is_labeled])) > 1:
        supervised_model = _run_m_step(
            votes[is_labeled], labels[is_labeled], counts[is_labeled]
        )
        bias = 0.0
        initial_probs = supervised_model.posterior(patterns)
    else:
        bias = np.where(patterns > 0, _INITIAL_BELIEF, -_INITIAL_BELIEF)
        initial_probs = np.where(patterns > 0, 0.9, 0.01)
    posteriors = np.where(is_labeled, labels, initial_probs)
    for _ in range(_MAX_ITERATIONS):
        model = _run_m_step(votes, posteriors, counts)
        posteriors, previous = (
            np.where(is_labeled, labels, model.posterior(patterns, bias)),
            posteriors,
        )
        if np.abs(posteriors - previous).max(initial=0) < _TOLERANCE:
            break
    return model


def _unpack_votes(patterns: np.ndarray, num_lfs: int) -> np.ndarray:
    """Unpack votes into one column per LF, plus a final all-zero column for LFs with no parent."""
    packed = np.ascontiguousarray(patterns, "<i8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(packed, axis=1, count=num_lfs + 1, bitorder="little")


def _run_m_step(
    votes: np.ndarray, posteriors: np.ndarray, counts: np.ndarray
) -> LabelModel:
    lf_indices = np.arange(votes.shape[1] - 1)
    joint_counts = np.array(
        [
            _count_vote_pairs(votes, counts * probs)
            for probs in (1 - posteriors, posteriors)
        ]
    )
    class_counts = joint_counts[:, 0, 0].sum(axis=(1, 2))
    marginal_products = joint_counts.sum(axis=4, keepdims=True) * joint_counts.sum(
        axis=3, keepdims=True
    )
    expected_counts = marginal_products / np.maximum(class_counts, 1e-9).reshape(
        2, 1, 1, 1, 1
    )
    mutual_info = (
        joint_counts * np.log((joint_counts + 1e-9) / (expected_counts + 1e-9))
    ).sum(axis=(0, 3, 4))
    covariances = (joint_counts - expected_counts)[:, :-1, :-1, 1, 1].sum(axis=0)
    std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-9))
    correlations = covariances / np.outer(std_devs, std_devs)
    parents = _build_max_spanning_tree(mutual_info[:-1, :-1])
    parents[np.abs(correlations[lf_indices, parents]) < _MIN_CORRELATION] = -1

    vote_counts = joint_counts[:, parents, lf_indices]
    pooled_counts = vote_counts.sum(axis=0) + 0.5
    vote_counts = vote_counts + _PSEUDOCOUNT * pooled_counts / pooled_counts.sum(
        axis=-1, keepdims=True
    )
    prior = (class_counts[1] + 0.1) / (class_counts.sum() + 1)
    positive_votes = joint_counts[:, lf_indices, lf_indices, 1, 1]
    return LabelModel(
        prior=prior,
        parents=parents,
        chances=vote_counts / vote_counts.sum(axis=-1, keepdims=True),
        accuracies=(positive_votes[1] + _PSEUDOCOUNT * prior)
        / (positive_votes.sum(axis=0) + _PSEUDOCOUNT),
        correlations=correlations,
    )


def _count_vote_pairs(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted contingency tables: ``[i, j, a, b]`` is LF i voting a and LF j voting b."""
    both = (votes.T * weights) @ votes
    only_first = both.diagonal()[:, None] - both
    neither = weights.sum() - both - only_first - only_first.T
    joint_counts = np.array([[neither, only_first.T], [only_first, both]])
    return np.maximum(joint_counts, 0).transpose(2, 3, 0, 1)


def _build_max_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in a maximum spanning tree (Prim's algorithm), or -1 for the root."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
