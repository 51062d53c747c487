"""Word shingles and their circulant MinHash signatures.

Implements Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022). An
initial permutation randomizes the set. A second permutation, circularly shifted by ``k`` positions,
gives signature coordinate ``k``, so all coordinates of a shingle are contiguous in a lookup table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from estiva.llm.arrays import lengths_to_offsets

ROWS_PER_BAND = 5
UNIVERSE_SIZE = 2**20

_SHINGLES_PER_BATCH = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def min_bands_for_threshold(threshold: float, miss_rate: float) -> int:
    """Return the fewest LSH bands with a false negative rate <= ``miss_rate`` at ``threshold``."""
    if threshold == 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log1p(-(threshold**ROWS_PER_BAND)))


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_words`` words as sorted 64-bit hashes.

    Only ASCII letters are lowercased. A text with fewer words yields a single shingle, and a text
    with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    word_hashes = vocab_hashes[encoded.indices.to_numpy()]
    bounds = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ].tolist()
    shingle_hashes = _hash_shingles(word_hashes, shingle_words)
    shingle_sets = []
    for start, end in zip(bounds, bounds[1:]):
        if end - start >= shingle_words:
            shingles = np.sort(shingle_hashes[start : end - shingle_words + 1])
            shingle_sets.append(
                shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
            )
        else:
            shingle_sets.append(
                _hash_shingles(word_hashes[start:end], max(1, end - start))
            )
    return shingle_sets


@dataclass(frozen=True)
class CirculantMinHash:
    """The two C-MinHash permutations.

    ``circle`` is padded with its own prefix so that shifts do not need to wrap around.
    """

    scatter: np.ndarray
    circle: np.ndarray

    @classmethod
    def drawn(cls, n_bands: int, seed: int) -> CirculantMinHash:
        """Create a hasher with random permutations for signatures of ``n_bands`` bands."""
        rng = np.random.default_rng(seed)
        initial, circulant = (
            rng.permutation(UNIVERSE_SIZE).astype(np.int32) for _ in range(2)
        )
        return cls(
            initial,
            np.concatenate([circulant, circulant[: n_bands * ROWS_PER_BAND - 1]]),
        )

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per set.

        Two signatures agree in a coordinate with probability equal to the sets' Jaccard similarity.
        """
        shifts = sliding_window_view(self.circle, len(self.circle) - UNIVERSE_SIZE + 1)
        signatures = np.full(
            (len(shingle_sets), shifts.shape[1]), UNIVERSE_SIZE, np.int32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            positions = self.scatter[shingles & (UNIVERSE_SIZE - 1)]
            for start in range(0, len(positions), _SHINGLES_PER_BATCH):
                batch_min = shifts[positions[start : start + _SHINGLES_PER_BATCH]].min(
                    axis=0
                )
                np.minimum(signature, batch_min, out=signature)
        return signatures

    def bands(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set, with a hash of each LSH band's index and coordinates."""
        banded = (
            self.signatures(shingle_sets)
            .astype(np.uint64)
            .reshape(len(shingle_sets), -1, ROWS_PER_BAND)
        )
        hashes = _mix_bits(np.arange(1, banded.shape[1] + 1, dtype=np.uint64))
        for row in range(ROWS_PER_BAND):
            hashes = _mix_bits(hashes + banded[:, :, row])
        return hashes.view(np.int64)


def _hash_shingles(word_hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(word_hashes) - shingle_words + 1), np.uint64)
    for offset in range(shingle_words):
        hashes = _mix_bits(hashes + word_hashes[offset : offset + len(hashes)])
    return hashes.view(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))
