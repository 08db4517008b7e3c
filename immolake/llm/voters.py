"""Labelling functions (voters) for toxicity: fixed lexicons, regex patterns and mined lexicons.

Voters may be noisy. The label model estimates each voter's accuracy from the corpus.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from immolake.llm.terms import build_term_presence_matrix

# Common abusive English terms, by category.
LEXICONS = {
    "insults": "idiot stupid moron morons dumb imbecile fool clown cretin jerk loser".split(),
    "contempt": "pathetic worthless useless disgusting repulsive despicable vile".split(),
    "dehumanizing": "scum trash garbage filth vermin parasite parasites subhuman".split(),
    "profanity": "fuck* shit* bitch bastard asshole crap damn".split(),
    "violence": "kill murder strangle stab lynch exterminate".split(),
}

# Common patterns of abusive language, in RE2 syntax.
PATTERNS = {
    "name calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a piece of)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody likes you)\b",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will) (?:kill|hurt|destroy|find) you\b",
    "masked word": r"[A-Za-z][*#$@]{1,3}[a-z]{1,3}\s",
    "shouting": r"[A-Z]{3,} [A-Z]{3,}!!",
}

# Capped because votes are packed into a bitmask and the counts per mask are collected to the driver.
MAX_VOTERS = 20

# A mined term must occur mostly in toxic texts, including some not covered by any earlier term.
_MIN_PRECISION = 0.7
_MIN_COVERAGE_GAIN = 3


class VoterEnsemble:
    """A set of lexicon and regex voters. A voter fires when a text matches any of its entries."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ):
        self.names = [*lexicons, *patterns]
        if len(self.names) > MAX_VOTERS:
            raise ValueError(
                f"there may be at most {MAX_VOTERS} voters; merge some word lists"
            )
        self.terms = sorted(set(chain.from_iterable(lexicons.values())))
        self.patterns = list(patterns.values())
        self._columns = [
            np.searchsorted(self.terms, list(terms)) for terms in lexicons.values()
        ]

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return one bitmask per text, with bit i set if voter i fires."""
        term_matrix = build_term_presence_matrix(
            texts, pa.array(self.terms, pa.string())
        )
        lexicon_votes = [
            term_matrix[:, columns].any(axis=1) for columns in self._columns
        ]
        votes = np.column_stack([*lexicon_votes, match_patterns(texts, self.patterns)])
        return votes @ (1 << np.arange(len(self.names)))


def match_patterns(texts: pa.Array, patterns: Sequence[str]) -> np.ndarray:
    """Return a boolean match matrix with one row per text and one column per pattern."""
    matches = [
        np.asarray(pc.match_substring_regex(texts, pattern)) for pattern in patterns
    ]
    return np.array(matches, bool).reshape(len(patterns), len(texts)).T


def mine_lexicon(
    term_matrix: np.ndarray, is_toxic: np.ndarray, terms: Sequence[str]
) -> list[str]:
    """Select high-precision terms by greedy set cover of the toxic texts.

    A word that only co-occurs with a toxic term, for example in duplicates of one text, adds no
    coverage and is not selected.
    """
    uncovered = term_matrix[is_toxic]
    gains = uncovered.sum(axis=0)
    false_positives = term_matrix.sum(axis=0) - gains
    is_precise = gains >= _MIN_PRECISION * (gains + false_positives)
    lexicon = []
    while (net_gains := np.where(is_precise, gains - false_positives, 0)).max(
        initial=0
    ) >= _MIN_COVERAGE_GAIN:
        best_index = net_gains.argmax()
        newly_covered = uncovered[:, best_index].copy()
        gains -= uncovered[newly_covered].sum(axis=0)
        uncovered[newly_covered] = False
        lexicon.append(terms[best_index])
    return lexicon
