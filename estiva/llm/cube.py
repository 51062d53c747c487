"""The cube method of Deville and Tillé, "Efficient balanced sampling" (2004), for two totals.

Each unit has an inclusion probability and two *balancing variables*: its word and document counts.
The *flight phase* moves the probabilities along directions that preserve both expected totals until
a probability reaches 0 or 1. The sign of each step is drawn so that every unit keeps its expected
value. The *landing phase* rounds the two units that may remain.
"""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-9


def run_flight_phase(
    probs: np.ndarray,
    balancing_vars: np.ndarray,
    max_undecided: int,
    rng: np.random.Generator,
) -> None:
    """Decide all but at most ``max_undecided`` units in place, preserving both totals exactly.

    Undecided units are updated in vectorized triples. Moving along the cross product of a triple's
    two balancing variables preserves both totals. Each step decides a third of the units.
    """
    while len(undecided := _undecided_indices(probs)) > max(max_undecided, 2):
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
        word_counts = balancing_vars[triples, 0]
        doc_counts = balancing_vars[triples, 1]
        directions = np.cross(word_counts, doc_counts)
        # If the variables are collinear, any direction that preserves one total preserves both.
        is_collinear = ~directions.any(axis=1)
        directions[is_collinear] = np.cross(doc_counts[is_collinear], [0, 0, 1])
        probs[triples] = _take_random_step(probs[triples], directions, rng)


def run_landing_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> None:
    """Decide the remaining units in place. Units must be sorted by descending size.

    The flight phase continues with the largest unit balanced against all others, so that only small
    units remain. The document constraint is then dropped, and the last unit is rounded to 0 or 1.
    """
    for n_constraints in (2, 1):
        while len(undecided := _undecided_indices(probs)):
            direction = _landing_direction(
                probs[undecided], balancing_vars[undecided, :n_constraints]
            )
            if direction is None:
                break
            probs[undecided] = _take_random_step(
                probs[None, undecided], direction[None], rng
            )[0]
    np.rint(probs, out=probs)


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _landing_direction(
    probs: np.ndarray, balancing_vars: np.ndarray
) -> np.ndarray | None:
    """Project the first movable unit onto the null space. Units near 0 or 1 move the least."""
    std_devs = np.sqrt(probs * (1 - probs))
    scaled = (
        balancing_vars / np.maximum(balancing_vars.max(axis=0), 1) * std_devs[:, None]
    )
    basis, singular_values, _ = np.linalg.svd(scaled, full_matrices=False)
    basis = basis[:, singular_values > 1e-12 * singular_values[0]]
    movable = np.flatnonzero((basis**2).sum(axis=1) < 1 - _TOLERANCE)
    if not len(movable):
        return None
    direction = -basis @ basis[movable[0]]
    direction[movable[0]] += 1
    return direction * std_devs


def _take_random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row randomly forward or backward along its direction to a face of the unit cube."""
    magnitudes = np.abs(directions)
    slack = np.where(directions > 0, 1 - probs, probs)
    with np.errstate(divide="ignore", over="ignore"):
        forward = (slack / magnitudes).min(axis=1)
        backward = ((1 - slack) / magnitudes).min(axis=1)
    steps = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    new_probs = probs + steps[:, None] * directions
    return np.where(
        np.abs(new_probs - 0.5) > 0.5 - _TOLERANCE, new_probs > 0.5, new_probs
    )
