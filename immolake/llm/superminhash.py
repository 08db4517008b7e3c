"""Word shingling and SuperMinHash signatures (Ertl, 2017), vectorized over batches of texts.

Texts are ASCII-lowercased and tokenized on ASCII whitespace. A text's shingles are its distinct
word n-grams of length ``width``. A shorter text yields one shingle, or none if it has no words.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from immolake.llm.frames import to_byte_buffers

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def extract_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the shingles of one UTF-8 text as tuples of words."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit shingle hashes, concatenated in text order, and the count per text."""
    word_hashes, word_counts = _hash_words(texts)
    text_ids = np.repeat(np.arange(len(texts)), word_counts)
    positions = np.arange(len(word_hashes)) + text_ids * width

    # Zero-pad each text so that a short text's only window does not overlap the next text.
    padded = np.zeros(len(word_hashes) + (len(texts) + 1) * width, np.uint64)
    padded[positions] = word_hashes
    window_hashes = _combine_hashes(
        *(padded[offset : offset - width] for offset in range(width))
    )
    is_valid = (
        _positions_within_runs(word_counts)
        <= np.maximum(word_counts - width, 0)[text_ids]
    )
    shingles = window_hashes[positions[is_valid]]
    text_ids = text_ids[is_valid]

    for start, end in pairwise(
        np.searchsorted(text_ids, np.arange(len(texts) + 1)).tolist()
    ):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
    return shingles[is_first], np.bincount(text_ids[is_first], minlength=len(texts))


def compute_signatures(
    shingles: np.ndarray, set_sizes: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute a SuperMinHash signature of ``num_slots`` values for each shingle set.

    Two signatures match in a slot with probability equal to the Jaccard similarity of their sets.

    Each element permutes the slots with a Fisher-Yates shuffle and assigns the slot of rank j the
    value j plus a random fraction; each slot keeps its minimum. An element uses each rank only
    once, so the slots are negatively correlated, which lowers the variance. Ranks are processed in
    ascending order, so a set can stop once all its slots are filled: later values are all larger.
    """
    signatures = np.full((len(set_sizes), num_slots), num_slots << 32, np.uint64)
    set_ids = np.repeat(np.arange(len(set_sizes)), set_sizes)
    is_active = set_sizes > 0
    for rank, salt in enumerate(_generate_salts(num_slots)):
        hashes = _splitmix64(shingles ^ salt)
        swap_indices = rank + (((hashes >> 32) * (num_slots - rank)) >> 32).astype(
            np.int64
        )
        if rank == 0:
            slots = swap_indices
        else:
            slots = permutations[rows, swap_indices]
            permutations[rows, swap_indices] = permutations[rows, rank]
        np.minimum.at(
            signatures.ravel(),
            set_ids * num_slots + slots,
            (rank << 32) | (hashes & 0xFFFFFFFF),
        )

        is_active[is_active] = signatures[is_active].max(axis=1) >> 32 > rank
        in_active_set = is_active[set_ids]
        shingles = shingles[in_active_set]
        set_ids = set_ids[in_active_set]
        if not len(set_ids):
            break
        if rank == 0:
            # Large sets are finished by now, so only elements of small sets need a permutation.
            rows = np.arange(len(set_ids))
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)),
                (len(rows), 1),
            )
            permutations[rows, swap_indices[in_active_set]] = 0
        else:
            rows = rows[in_active_set]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a signed 64-bit key."""
    bands = signatures.reshape(len(signatures), num_bands, -1)
    return _combine_hashes(_generate_salts(num_bands), *np.moveaxis(bands, 2, 0)).view(
        np.int64
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word in 8-byte chunks and return the hashes and the word count per text."""
    data, offsets = to_byte_buffers(pc.ascii_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    chunk_counts = (ends - starts + 7) // 8
    chunk_offsets = np.repeat(starts, chunk_counts) + 8 * _positions_within_runs(
        chunk_counts
    )
    remaining_bytes = np.repeat(ends, chunk_counts) - chunk_offsets
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    chunks = (
        uint64_view[chunk_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    chunk_hashes = _splitmix64(chunks ^ _splitmix64(remaining_bytes.view(np.uint64)))
    word_counts = np.diff(np.searchsorted(starts, offsets))
    return (
        np.add.reduceat(chunk_hashes, np.cumsum(chunk_counts) - chunk_counts),
        word_counts,
    )


def _positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _generate_salts(count: int) -> np.ndarray:
    return _splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    return _splitmix64(
        sum(part * salt for part, salt in zip(parts, _generate_salts(len(parts))))
    )
