"""Batched top-k search using the no-random-access (NRA) algorithm of Fagin, Lotem and Naor (2003).

Each dimension has a list of the candidates sorted by that component. Queries scan it in descending
order if their weight is positive, and in ascending order otherwise. An unread value lies between
the last value read and the end of its list, which gives lower and upper bounds on every score. A
query stops scanning once no candidate outside its shortlist can reach the k-th best lower bound.
Exact scores are then computed for the shortlist.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

NOBODY = -1

# Candidates are searched in chunks. A query's results so far raise its threshold for the next one.
RUN_LENGTH = 2048

# Scan depths at which the bounds are checked, as fractions of the list length.
_DEPTHS = (1 / 4, 3 / 4, 7 / 8, 31 / 32, 255 / 256, 1)
_QUERIES_AT_ONCE = 128
_LONG = np.iinfo(np.int64)


def top_k(
    queries: np.ndarray, candidates: np.ndarray, excluded: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top-k ``(rows, scores)`` by inner product. Ties go to the earlier row.

    ``excluded`` holds one row index to skip per query, or the sentinel ``NOBODY``, which also pads
    results with fewer than ``k`` rows.
    """
    score_dtype, bound_dtype = _select_dtypes(queries, candidates)
    queries = queries.astype(score_dtype)
    candidates = candidates.astype(score_dtype)
    weights = np.maximum(np.hstack([queries, -queries]), 0).astype(bound_dtype)
    rows = np.full((len(queries), k), NOBODY)
    scores = np.full((len(queries), k), -np.inf, score_dtype)
    for start in range(0, len(candidates), RUN_LENGTH):
        chunk = candidates[start : start + RUN_LENGTH]
        active = np.arange(len(queries))
        for low, high in read_in_step(np.hstack([chunk, -chunk]).T.astype(bound_dtype)):
            pending = []
            for batch in np.array_split(active, -(-len(active) // _QUERIES_AT_ONCE)):
                can_stop, shortlist = _build_shortlists(
                    weights[batch], low, high, scores[batch], excluded[batch] - start
                )
                pending.append(batch[~can_stop])
                done = batch[can_stop]
                is_valid = shortlist != NOBODY
                exact_scores = (chunk[shortlist] @ queries[done, :, None])[:, :, 0]
                all_scores = np.hstack(
                    [scores[done], np.where(is_valid, exact_scores, -np.inf)]
                )
                all_rows = np.hstack(
                    [rows[done], np.where(is_valid, shortlist + start, NOBODY)]
                )
                top_idx = np.argsort(-all_scores, axis=1, kind="stable")[:, :k]
                rows[done] = np.take_along_axis(all_rows, top_idx, axis=1)
                scores[done] = np.take_along_axis(all_scores, top_idx, axis=1)
            if not len(active := np.concatenate(pending)):
                break
    return rows, np.where(rows == NOBODY, 0, scores).clip(_LONG.min, _LONG.max).astype(
        np.int64
    )


def read_in_step(lists: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan all lists in descending order, yielding every value's bounds at each scan depth.

    Once the lists are fully scanned, the lower and upper bounds are the same array object.
    """
    order = np.argsort(-lists, axis=1)
    values = np.take_along_axis(lists, order, axis=1)
    length = lists.shape[1]
    low = np.repeat(values[:, -1:], length, axis=1)
    n_read = 0
    for depth in sorted({max(1, int(fraction * length)) for fraction in _DEPTHS}):
        np.put_along_axis(low, order[:, n_read:depth], values[:, n_read:depth], axis=1)
        n_read = depth
        yield low, (
            low if depth == length else np.maximum(low, values[:, depth - 1 : depth])
        )


def _build_shortlists(
    weights: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    scores: np.ndarray,
    excluded: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of queries that can stop, and up to ``2 * k`` eligible rows for each one."""
    k = scores.shape[1]
    scores = scores.astype(low.dtype)
    lower, upper = weights @ low, weights @ high
    masked_idx = np.flatnonzero((excluded >= 0) & (excluded < low.shape[1]))
    lower[masked_idx, excluded[masked_idx]] = upper[
        masked_idx, excluded[masked_idx]
    ] = -np.inf
    threshold = np.partition(np.hstack([scores, lower]), -k, axis=1)[:, -k, None]
    # Ties go to the earlier row, and results from previous chunks always have earlier rows.
    is_eligible = (upper >= threshold) & (upper > scores[:, -1:])
    if low is high:
        is_eligible &= (upper > threshold) | (np.cumsum(is_eligible, axis=1) <= k)
    can_stop = np.count_nonzero(is_eligible, axis=1) <= 2 * k
    query, row = np.nonzero(is_eligible[can_stop])
    shortlists = np.full((np.count_nonzero(can_stop), 2 * k), NOBODY)
    shortlists[query, np.arange(len(query)) - np.searchsorted(query, query)] = row
    return can_stop, shortlists


def _select_dtypes(queries: np.ndarray, candidates: np.ndarray) -> tuple[type, type]:
    """Return the cheapest dtypes that represent the scores and the bounds exactly."""
    max_abs = np.abs(candidates.astype(float)).max(axis=0, initial=1)
    max_score = (np.abs(queries.astype(float)) @ max_abs).max(initial=0)
    if max_score >= 2**52:
        return object, object
    return np.float64, np.float32 if max_score < 2**24 else np.float64
