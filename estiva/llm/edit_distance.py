"""Fast bounded edit distance and prefilters for detecting near-duplicate lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from estiva.llm.arrays import flatten_code_points, lengths_to_offsets, slice_by_bytes

# An edit removes at most two character bigrams from a line and adds at most two.
BITS_PER_EDIT = 4

_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_WORD_BITS = 32
_WORDS_PER_BATCH = 4096
_COLUMNS_PER_BATCH = 32


def compute_bigram_parities(lines: list[str]) -> np.ndarray:
    """Return a 64-bit signature per line, in which each character bigram flips one bit.

    Lines that are ``k`` edits apart differ in at most ``BITS_PER_EDIT * k`` of these bits.
    """
    code_points = np.frombuffer(
        "\n".join(["", *lines, ""]).encode("utf-32-le"), np.uint32
    )
    bigram_hashes = (
        (code_points[:-1] * _GOLDEN_RATIO + code_points[1:]) * _GOLDEN_RATIO
    ) >> 26
    starts = lengths_to_offsets(np.array([len(line) + 1 for line in lines]))[:-1]
    return np.bitwise_xor.reduceat(np.uint64(1) << bigram_hashes, starts)


class NGramHistograms:
    """Per-line counts of ``gram``-character n-grams in ``2 ** bits`` hash bins. Counts may wrap."""

    def __init__(self, lines: pa.Array, gram: int, bits: int, counter: type) -> None:
        self.gram = gram
        self.counts = np.zeros((len(lines), 1 << bits), counter)
        for chunk in slice_by_bytes(lines, 2**16):
            code_points, offsets = flatten_code_points(lines[chunk])
            hashes = np.zeros(len(code_points), np.uint32)
            for shift in range(gram):
                hashes[: len(hashes) - shift] += code_points[shift:]
                hashes *= _GOLDEN_RATIO
            n_bins = self.counts[chunk].size
            bins = np.repeat(np.arange(0, n_bins, 1 << bits), np.diff(offsets))
            bins += hashes >> 32 - bits
            for shift in range(1, gram):
                bins[offsets[1:] - shift] = n_bins
            self.counts[chunk] = np.bincount(bins)[:n_bins].reshape(-1, 1 << bits)

    def allow(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Flag candidate pairs. One edit changes a histogram by at most ``2 * gram`` in L1 norm."""
        l1_distances = np.empty(len(left), np.int64)
        batch_size = 2**17 // self.counts.shape[1]
        for start in range(0, len(left), batch_size):
            a, b = (
                self.counts.take(side[start : start + batch_size], axis=0)
                for side in (left, right)
            )
            differences = np.abs(a - b).view(f"u{a.itemsize}")
            l1_distances[start : start + batch_size] = differences.sum(
                axis=1, dtype=np.uint32
            )
        return l1_distances <= 2 * self.gram * limits


def bounded_distance(a: str, b: str, limit: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds ``limit``.

    This is the banded form of the bit-vector algorithm (Hyyrö, "A bit-vector algorithm for
    computing Levenshtein and Damerau edit distances", 2003). Each bit vector holds the deltas
    between adjacent cells on the ``2 * limit + 1`` relevant diagonals. The band moves down one row
    per column, and the distance is tracked along the diagonal that ends in the last cell.

    As in the paper, ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative vertical and horizontal
    deltas, and ``d0`` marks zero diagonal deltas.
    """
    if len(a) < len(b):
        a, b = b, a
    distance = len(a) - len(b)
    if distance > limit:
        return None
    for _ in range(2):
        prefix_length = _common_prefix_length(a, b)
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    band_mask = (2 << 2 * limit) - 1
    last_row_bit = 1 << 2 * limit
    target_bit = 1 << limit + distance
    vn = (1 << limit) - 1
    vp = band_mask ^ vn
    # Map each character to a bitmask of its rows in the band and the column of its last update.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-limit, len(b)):
        if column + limit < len(a):
            mask, last_column = char_masks.get(a[column + limit], (0, column))
            char_masks[a[column + limit]] = (
                mask >> column - last_column | last_row_bit,
                column,
            )
        if column < 0:
            continue
        mask, last_column = char_masks.get(b[column], (0, column))
        matches = mask >> column - last_column
        d0 = ((matches & vp) + vp ^ vp | matches | vn) & band_mask
        distance += not d0 & target_bit
        if distance > limit:
            return None
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vn = d0 >> 1 & hp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
    return distance


def bounded_distances(
    code_points: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Compute ``bounded_distance`` for many pairs of flattened lines, with -1 in place of None."""
    distances = np.full(len(left), -1)
    lengths = np.diff(offsets)
    candidates = np.flatnonzero(np.abs(lengths[left] - lengths[right]) <= limits)
    candidates = candidates[np.argsort(limits[candidates], kind="stable")]
    widths = limits[candidates] // _WORD_BITS + 1
    downcast = (
        code_points.astype(np.min_scalar_type(code_points.max(initial=0)))
        if len(candidates)
        else code_points
    )
    for n_words in np.unique(widths).tolist():
        pairs = candidates[widths == n_words]
        for batch in np.array_split(
            pairs, -(-len(pairs) * n_words // _WORDS_PER_BATCH)
        ):
            if len(batch) > 8 * (n_words + 1):
                distances[batch] = _vectorized_banded_distances(
                    downcast, offsets, left[batch], right[batch], limits[batch], n_words
                )
                continue
            # Use the scalar version for small batches, where per-column NumPy overhead dominates.
            for pair in batch:
                a, b = (
                    str(code_points[offsets[line] : offsets[line + 1]], "utf-32-le")
                    for line in (left[pair], right[pair])
                )
                distance = bounded_distance(a, b, int(limits[pair]))
                distances[pair] = -1 if distance is None else distance
    return distances


def _vectorized_banded_distances(
    code_points: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray,
    n_words: int,
) -> np.ndarray:
    """Compute ``bounded_distance`` for all pairs at once, each with a band of ``n_words`` words.

    An alignment must end on the last cell's diagonal, so it can only use ``limit + 1`` diagonals.
    Characters that the band reads outside its line fall in rows that cannot lower the cost.
    """
    n_columns = offsets[right + 1] - offsets[right]
    length_diff = offsets[left + 1] - offsets[left] - n_columns
    n_upper = (limits - length_diff) // 2
    n_rows = n_words * _WORD_BITS
    steps = np.arange(_COLUMNS_PER_BATCH + n_rows - 1)[:, None]

    def low_mask(n_bits: np.ndarray) -> np.ndarray:
        bits_in_word = np.clip(n_bits - steps[:n_rows:_WORD_BITS], 0, _WORD_BITS)
        return ((1 << bits_in_word) - 1).astype(np.uint32)

    vn, target_bit = low_mask(n_upper), low_mask(n_upper + length_diff + 1) ^ low_mask(
        n_upper + length_diff
    )
    vp, distance, pair = ~vn, np.abs(length_diff), np.arange(len(left))
    row, column, result = (
        offsets[left] - n_upper,
        offsets[right],
        np.full(len(left), -1),
    )
    while len(pair):
        row_chars = code_points.take(row + steps, mode="clip")
        column_chars = code_points.take(
            column + steps[:_COLUMNS_PER_BATCH], mode="clip"
        )
        d0_by_column = _matches(row_chars, column_chars, n_words, limits.max() + 1)
        for d0 in d0_by_column:
            d0 |= _add_multiword(d0 & vp, vp) ^ vp | vn
            hp = vn | ~(d0 | vp)
            hn = d0 & vp
            d0_shifted = d0 >> 1
            if n_words > 1:
                d0_shifted[:-1] |= d0[1:] << _WORD_BITS - 1
            vn, vp = d0_shifted & hp, hn | ~(d0_shifted | hp)
        is_edit = ~(d0_by_column & target_bit).any(axis=1) & (
            steps[:_COLUMNS_PER_BATCH] < n_columns
        )
        distance = distance + is_edit.sum(axis=0, dtype=np.uint8)
        row, column = row + _COLUMNS_PER_BATCH, column + _COLUMNS_PER_BATCH
        n_columns = n_columns - _COLUMNS_PER_BATCH
        is_match = (distance <= limits) & (n_columns <= 0)
        result[pair[is_match]] = distance[is_match]
        active = np.flatnonzero((distance <= limits) & (n_columns > 0))
        pair, row, column, n_columns, limits, distance, vn, vp, target_bit = (
            values.take(active, axis=-1)
            for values in (
                pair,
                row,
                column,
                n_columns,
                limits,
                distance,
                vn,
                vp,
                target_bit,
            )
        )
    return result


def _matches(
    row_chars: np.ndarray, column_chars: np.ndarray, n_words: int, n_rows: int
) -> np.ndarray:
    """Return match bitmasks for the band's first ``n_rows`` rows, by column, word and pair."""
    masks = np.zeros((len(column_chars), n_words, column_chars.shape[1]), np.uint32)
    for start in range(0, n_rows, 8):
        byte = np.zeros(column_chars.shape, np.uint8)
        for row in reversed(range(start, min(start + 8, n_rows))):
            byte += byte
            byte |= (row_chars[row : row + len(column_chars)] == column_chars).view(
                np.uint8
            )
        masks[:, start // _WORD_BITS] |= byte.astype(np.uint32) << start % _WORD_BITS
    return masks


def _add_multiword(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add multiword integers stored as one word per row, least significant word first."""
    total = a + b
    if len(total) > 1:
        carries = total < a
        for word in range(1, len(total)):
            total[word] += carries[word - 1]
            carries[word] |= total[word] < carries[word - 1]
    return total


def _common_prefix_length(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low
