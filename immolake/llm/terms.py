"""Term extraction. Terms are lowercase alphabetic words and their prefix stems (``stem*``).

A word or stem that occurs more than once in a text also yields the same term with a ``+`` suffix.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from immolake.llm.frames import from_byte_buffers, to_byte_buffers

STEM_LENGTHS = (4, 6)

# Maps every ASCII byte other than a-z to a space. A translation table is much faster than a regex.
_NON_LETTER_TO_SPACE = bytes(
    b if b >= 0x80 or ord("a") <= b <= ord("z") else ord(" ") for b in range(256)
)


def build_term_presence_matrix(texts: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Build a boolean document-term matrix for the given vocabulary."""
    rows, word_ids, forms = _extract_word_occurrences(texts)
    base_terms = pc.utf8_rtrim(vocabulary, "+").dictionary_encode()
    columns = [
        pc.index_in(terms, base_terms.dictionary).fill_null(-1).to_numpy()
        for terms in forms
    ]
    rows, columns, is_repeated = _deduplicate_pairs(
        rows, np.array(columns)[:, word_ids]
    )
    counts = np.zeros((len(texts), len(base_terms.dictionary)), np.int8)
    counts[rows, columns] = 1 + is_repeated
    return counts[:, base_terms.indices.to_numpy()] > np.asarray(
        pc.ends_with(vocabulary, "+")
    )


def compute_term_totals(
    texts: pa.Array, weights: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each term, its document frequency and the total weight of the texts containing it."""
    rows, word_ids, forms = _extract_word_occurrences(texts)
    terms = pa.concat_arrays(forms).dictionary_encode()
    term_ids = (
        terms.indices.fill_null(-1).to_numpy().reshape(len(forms), -1)[:, word_ids]
    )
    rows, term_ids, is_repeated = _deduplicate_pairs(rows, term_ids)
    rows = np.append(rows, rows[is_repeated])
    term_ids = np.append(term_ids, term_ids[is_repeated] + len(terms.dictionary))
    doc_counts = np.bincount(term_ids)
    weight_sums = np.bincount(term_ids, weights[rows])
    names = [terms.dictionary, pc.binary_join_element_wise(terms.dictionary, "+", "")]
    seen_ids = np.flatnonzero(doc_counts)
    return (
        pa.concat_arrays(names).take(seen_ids),
        doc_counts[seen_ids],
        weight_sums[seen_ids],
    )


def _deduplicate_pairs(
    rows: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Deduplicate (row, term ID) pairs and flag those that were repeated. IDs of -1 are dropped."""
    pairs = np.sort(((rows << 32) | term_ids)[term_ids >= 0])
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)) > 1,
    )


def _extract_word_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each token's row index and word ID, plus arrays of words and stems indexed by ID."""
    data, offsets = to_byte_buffers(pc.utf8_lower(texts))
    cleaned = from_byte_buffers(
        data.tobytes().translate(_NON_LETTER_TO_SPACE), offsets, pa.large_string()
    )
    tokens = pc.ascii_split_whitespace(
        pc.replace_substring_regex(cleaned, r"[^\pL\pM ]+", " ")
    )
    encoded = tokens.flatten().dictionary_encode()
    words = encoded.dictionary.cast(pa.string())
    word_lengths = pc.utf8_length(words)
    forms = [pc.if_else(pc.less(word_lengths, 1), None, words)]
    for stem_length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
        )
        forms.append(pc.if_else(pc.less(word_lengths, stem_length), None, stems))
    return pc.list_parent_indices(tokens).to_numpy(), encoded.indices.to_numpy(), forms
