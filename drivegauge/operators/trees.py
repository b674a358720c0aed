"""NumPy routines run by isolation forest tasks: growing a tree and scoring a batch.

Based on Liu, Ting and Zhou, "Isolation Forest", ICDM 2008. The root is node 1, and node ``k`` has
left child ``2k`` (values less than or equal to the split) and right child ``2k + 1``.
"""

import math
from collections.abc import Iterator

import numpy as np

_EULER_GAMMA = 0.5772156649


def compute_max_depth(sample_rows: int) -> int:
    """Return ``ceil(log2(sample_rows))``. Anomalies are isolated well before this depth."""
    return (sample_rows - 1).bit_length()


def expected_path(rows: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``rows`` rows."""
    if rows <= 2:
        return rows - 1.0
    return 2 * (math.log(rows - 1) + _EULER_GAMMA) - 2 * (rows - 1) / rows


def grow(
    sample: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[int, int | None, float | None, int]]:
    """Yield ``(node, feature, split, rows)`` for a tree fit to an (n_rows, n_features) sample."""
    first_max_depth_node = 1 << compute_max_depth(len(sample))
    stack = [(1, sample)]
    while stack:
        node, rows = stack.pop()
        candidate_features = (
            np.flatnonzero((rows != rows[0]).any(axis=0))
            if node < first_max_depth_node
            else ()
        )
        if len(candidate_features) == 0:
            yield node, None, None, len(rows)
            continue
        feature_draw, split_fraction = rng.random(2).tolist()
        feature = int(candidate_features[int(feature_draw * len(candidate_features))])
        values = rows[:, feature]
        low = float(values.min())
        high = float(values.max())
        # Clamp the split to [low, high) so that rounding error cannot produce an empty child.
        split = min(
            max(low * (1 - split_fraction) + high * split_fraction, low),
            math.nextafter(high, low),
        )
        yield node, feature, split, len(rows)
        stack += [
            (2 * node, rows[values <= split]),
            (2 * node + 1, rows[values > split]),
        ]


def compute_mean_path_length(
    points: np.ndarray,
    features: np.ndarray,
    splits: np.ndarray,
    path_lengths: np.ndarray,
) -> np.ndarray:
    """Return the mean path length of each point in a batch of shape (n_features, n_points).

    The other arrays have shape (n_trees, n_nodes). Trees are padded to full depth so that traversal
    can be vectorized across the batch, one level at a time.
    """
    n_points = points.shape[1]
    flat_values = points.ravel()
    point_indices = np.arange(n_points)
    total_path_length = np.zeros(n_points)
    for tree_features, tree_splits, tree_path_lengths in zip(
        features, splits, path_lengths
    ):
        feature_offsets = tree_features.astype(np.intp) * n_points
        nodes = 2 + (points[tree_features[1]] > tree_splits[1])
        for _ in range(len(tree_splits).bit_length() - 2):
            flat_indices = feature_offsets.take(nodes, mode="wrap")
            flat_indices += point_indices
            goes_right = flat_values.take(flat_indices, mode="wrap") > tree_splits.take(
                nodes, mode="wrap"
            )
            nodes += nodes
            nodes += goes_right
        total_path_length += tree_path_lengths.take(nodes, mode="wrap")
    return total_path_length / len(path_lengths)
