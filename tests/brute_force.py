"""Brute-force reference implementations of the iterative operators, for small in-memory inputs."""

import numpy as np


def groups(edges):
    """Return the connected components of the edges as sets of nodes."""
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return components


def compute_trimmed_stats(values):
    """Iteratively remove IQR outliers; return (input count, passes, inlier count, min, mean, max)."""
    remaining, passes = np.asarray(values), 0
    while True:
        q1, q3 = np.quantile(remaining, [0.25, 0.75])
        inliers = remaining[
            (remaining >= q1 - 1.5 * (q3 - q1)) & (remaining <= q3 + 1.5 * (q3 - q1))
        ]
        if len(inliers) == len(remaining):
            stats = map(float, (remaining.min(), remaining.mean(), remaining.max()))
            return len(values), passes, len(remaining), *stats
        remaining, passes = inliers, passes + 1


def compute_centred_effects(rows):
    """Return the centred effects of the first column on the last, controlling for the others."""
    *factors, values = zip(*rows)
    levels = [
        (index, level) for index, factor in enumerate(factors) for level in set(factor)
    ]
    design = np.array(
        [[row[index] == level for index, level in levels] for row in rows], float
    )
    coefficients = dict(zip(levels, np.linalg.lstsq(design, values)[0]))
    mean_effect = np.mean([coefficients[0, level] for level in factors[0]])
    return {level: coefficients[0, level] - mean_effect for level in set(factors[0])}
