"""Exact Jaccard similarity for a few hundred shingle sets concatenated into one array."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from estiva.llm.arrays import element_positions

_COLUMNS_PER_BATCH = 4096


def find_component_roots(
    shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the lowest set index in each set's connected component.

    Two sets are adjacent if their Jaccard similarity is at least ``threshold``.
    """
    intersection = _intersection_sizes(shingles, sizes)
    union = sizes[:, None] + sizes - intersection
    adjacency = intersection * threshold.denominator >= union * threshold.numerator
    labels = np.arange(len(sizes))
    while True:
        min_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def select_prefix_shingles(
    shingles: np.ndarray, sizes: np.ndarray, counts: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(set index, shingle)`` arrays for prefix filtering, rarest shingles first.

    Each prefix has one more shingle than a similar set can be missing. All sets use the same
    ordering, so two similar sets share a prefix shingle even if ``counts`` is approximate. Counts
    may be overestimates but never underestimates, because shingles with a count of 1 are dropped.
    """
    set_ids, positions = element_positions(sizes)
    order = np.lexsort((shingles, counts, set_ids))
    max_missing = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    is_selected = (positions <= max_missing[set_ids]) & (counts[order] > 1)
    return set_ids[is_selected], shingles[order[is_selected]]


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes of concatenated sets using incidence matrix products."""
    order = np.argsort(shingles, kind="stable")
    is_repeat = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
        cells = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH]))
        incidence = np.zeros((len(sizes), columns[cells][-1] - start + 1), np.float32)
        incidence[set_ids[cells], columns[cells] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection, sizes)
    return intersection
