"""Longest common subsequence (LCS) of two lists of hashes in linear space (Hirschberg, 1975)."""

import numpy as np


def find_lcs_positions(left: list[int], right: list[int]) -> list[int]:
    """Return the indices in ``left`` of one longest common subsequence, in ascending order."""
    common = set(left).intersection(right)
    positions = [i for i, value in enumerate(left) if value in common]
    aligned = _align(
        [left[i] for i in positions], [value for value in right if value in common], 0
    )
    return [positions[i] for i in aligned]


def _align(left: list[int], right: list[int], offset: int) -> list[int]:
    if left == right:
        return list(range(offset, offset + len(left)))
    if len(left) < 2 or not right:
        return [offset for value in left if value in right]
    mid = len(left) // 2
    forward = _lcs_lengths(left[:mid], right)
    backward = _lcs_lengths(left[mid:][::-1], right[::-1])
    split_index = int((forward + backward[::-1]).argmax())
    prefix_positions = _align(left[:mid], right[:split_index], offset)
    return prefix_positions + _align(left[mid:], right[split_index:], offset + mid)


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_values = np.array(right)
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right_values == value))
        )
    return row
