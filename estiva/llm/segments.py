"""Segment index for near-duplicate lines, with an edit threshold relative to the longer line.

Each line is split into one more segment than its maximum edit distance to any longer match, so a
match contains at least one segment unchanged. A key hashes the segment's text, its line's length
class and its zone (binned start position). Zones are wider than the maximum shift of a segment, so
the number of probes grows only linearly with line length.

In a large corpus, most lines share whole phrases with unrelated lines. The pigeonring principle
prunes these false positives: if a line is treated as circular and has fewer edits than segments,
some unchanged segment has at most ``n`` edits in the next ``n`` segments, for every ``n`` (Qin and
Xiao, "Pigeonring", 2018). Each entry therefore stores a 128-bit *continuation signature* in its
``sequel`` field, where every character trigram in the next few segments flips one bit. Entries
match only if the Hamming distance between their signatures is within the bound for that many edits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from estiva.llm.arrays import (
    flatten_last_bytes,
    lengths_to_offsets,
    element_positions,
    run_start_mask,
    slice_by_bytes,
)
from estiva.llm.key_filter import KeyBloomFilter

# A key's low bits hold its length class index, then a flag bit: 0 for a segment, 1 for a probe.
CLASS_BITS = 8
ENTRY = np.dtype([("key", "u8"), ("line_id", "i8"), ("sequel", "2u8")])

# Buckets with more segments are left unsplit, so tiling can spread their comparisons across tasks.
CROWDED_SEGMENTS = 2_048

_BASE = np.uint32(0x2C9277B5)
_MIXER = np.uint64(0xD6E8FEB86659FD93)
_TRIPLE_MIXER = np.uint32(0x9E3779B1)
_SINGLE_BITS = np.packbits(np.eye(128, dtype=bool), axis=1).view(np.uint64)
_SLICE_BYTES = 2**18
_SEGMENTS_AT_ONCE = 16

# An edit removes at most three trigrams from a fixed-width window and adds at most three.
_SEQUEL_SEGMENTS = 4
_SEQUEL_BITS = 6 * _SEQUEL_SEGMENTS


def length_class(length: Column) -> Column:
    """Round a length down to its four most significant bits."""
    return length - length % F.pow(
        2, greatest(F.length(F.bin(length)) - 4, lit(0))
    ).cast("int")


@dataclass(frozen=True)
class LengthClass:
    """The range of line lengths that round down to ``shortest`` at four significant bits."""

    shortest: int
    percent: int

    @property
    def longest(self) -> int:
        """The maximum line length in this class."""
        return self.shortest + (1 << max(self.shortest.bit_length() - 4, 0)) - 1

    @property
    def number(self) -> int:
        """The zero-based index of this class, in order of length."""
        shift = max(self.shortest.bit_length() - 4, 0)
        return 8 * shift + (self.shortest >> shift)

    @property
    def reach(self) -> int:
        """The maximum edit distance between a line in this class and a longer match."""
        return self.n_segments(self.longest) - 1

    @property
    def width(self) -> int:
        """A segment width at which every line in this class fits its segments without overlap."""
        similarity = 100 - self.percent
        return self.shortest * similarity // (self.shortest * self.percent + similarity)

    @property
    def zone_bits(self) -> int:
        """The number of low bits to drop from a start position to get its zone."""
        return (2 * self.reach).bit_length()

    def n_segments(self, length: int | np.ndarray) -> int | np.ndarray:
        """Return the segment count: the edit threshold of the longest possible match, plus one."""
        return length * self.percent // (100 - self.percent) + 1


def class_max_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the maximum line length of each key's length class."""
    class_ids = (keys >> 1).astype(np.int64) % 2**CLASS_BITS
    shifts = np.maximum(class_ids // 8 - 1, 0)
    return ((class_ids - 8 * shifts + 1 << shifts) - 1).astype(np.int32)


def segment_keys(
    classes: Sequence[LengthClass], batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield the segment keys of the ``line`` values in the given length classes."""
    for hasher, kinds in _batch_by_width(classes, batch):
        for kind in kinds:
            yield hasher.keys(kind, *hasher.segments(kind))


def build_index_entries(
    classes: Sequence[LengthClass],
    segment_filter: KeyBloomFilter,
    batch: pa.RecordBatch,
) -> Iterator[np.ndarray]:
    """Yield ``ENTRY`` arrays for each class's segments and probes that pass the Bloom filter."""
    for hasher, kinds in _batch_by_width(classes, batch):
        candidates = hasher.substrings(segment_filter.find_families(hasher.families()))
        for kind in kinds:
            line_idx, starts, zones = hasher.segments(kind)
            yield hasher.entries(
                hasher.keys(kind, line_idx, starts, zones), line_idx, starts
            )
            line_idx, starts, zones = hasher.probes(kind, *candidates)
            keys = hasher.keys(kind, line_idx, starts, zones)
            hits = segment_filter.find(keys)
            yield _deduplicate_probes(
                hasher.entries(keys[hits] | 1, line_idx[hits], starts[hits])
            )


def find_candidate_groups(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group entries so that each segment shares a group with every entry it matches.

    Returns the entry indices, concatenated by group, and the group sizes. A group is one segment
    plus its matches. If a bucket's groups would hold more entries than the bucket itself, as with
    near-duplicates, the whole bucket becomes a single group.
    """
    members, sizes, n_segments = _group_by_key(entries["key"].copy())
    signatures = entries.take(members)["sequel"].T.copy()
    segments, matches, is_unsplit = _match_by_continuation(
        signatures, sizes, n_segments
    )
    in_unsplit = np.repeat(is_unsplit, sizes)
    segments, matches = segments[~in_unsplit[segments]], matches[~in_unsplit[segments]]
    starts = np.flatnonzero(run_start_mask(segments))
    idx = np.concatenate(
        [np.flatnonzero(in_unsplit), np.insert(matches, starts, segments[starts])]
    )
    return members[idx], np.append(
        sizes[is_unsplit], np.diff(starts, append=len(matches)) + 1
    )


def _group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket entries by key, keeping buckets with a segment and at least one other entry.

    Returns the entry indices (segments first in each bucket), bucket sizes and segment counts.
    Keys that differ only in their low bits may share a bucket, which only adds comparisons.
    """
    n_bits = len(keys).bit_length()
    order, keys = _sort_with_indices(keys >> n_bits + 1 << 1 | keys & 1, n_bits)
    starts = np.flatnonzero(run_start_mask(keys >> 1))
    sizes = np.diff(starts, append=len(keys))
    n_segments = np.diff(
        lengths_to_offsets(keys & 1 == 0)[np.append(starts, len(keys))]
    )
    has_pairs = (sizes > 1) & (n_segments > 0)
    return order[np.repeat(has_pairs, sizes)], sizes[has_pairs], n_segments[has_pairs]


def _sort_with_indices(
    values: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and sorted values. Packs indices into spare bits to avoid argsort."""
    packed = np.sort(values << index_bits | np.arange(len(values), dtype=np.uint64))
    return (packed & (1 << index_bits) - 1).view(np.int64), packed >> index_bits


def _match_by_continuation(
    signatures: np.ndarray, sizes: np.ndarray, n_segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match each segment to later entries in its bucket by continuation signature.

    Returns the segment indices, the matching entry indices and a mask of buckets left unsplit.
    """
    starts = lengths_to_offsets(sizes)[:-1]
    n_matches = np.zeros(len(sizes), np.int64)
    pairs = [np.empty((2, 0), np.int64)]
    is_unsplit = n_segments > CROWDED_SEGMENTS
    n_done = 0
    while len(buckets := np.flatnonzero((n_segments > n_done) & ~is_unsplit)):
        offsets, counts = starts[buckets], sizes[buckets]
        bucket_idx, positions = element_positions(counts)
        entry_idx = offsets[bucket_idx] + positions
        bucket_idx = buckets[bucket_idx]
        entry_sigs = signatures.take(entry_idx, axis=1)
        for i in range(n_done, n_done + min(n_done + 1, _SEGMENTS_AT_ONCE)):
            seg_sigs = np.repeat(
                signatures.take(offsets + i, axis=1, mode="clip"), counts, axis=1
            )
            low, high = np.bitwise_count(seg_sigs ^ entry_sigs)
            hits = np.flatnonzero(low + high <= _SEQUEL_BITS)
            hits = hits[(positions[hits] > i) & (n_segments[bucket_idx[hits]] > i)]
            pairs.append(np.stack([starts[bucket_idx[hits]] + i, entry_idx[hits]]))
            np.add.at(n_matches, bucket_idx[hits], 1)
        is_unsplit = is_unsplit | (n_matches >= sizes)
        n_done = i + 1
    return *np.concatenate(pairs, axis=1), is_unsplit


def _batch_by_width(
    classes: Sequence[LengthClass], batch: pa.RecordBatch
) -> Iterator[tuple[_SubstringHasher, list[LengthClass]]]:
    """Yield a hasher and its length classes for each batch slice and segment width.

    Includes only the classes that the slice's lines belong to or could match.
    """
    ranges = np.array(
        [(kind.shortest, kind.longest + kind.reach + 1) for kind in classes]
    )
    for row_slice in slice_by_bytes(batch["line"], _SLICE_BYTES):
        rows = batch[row_slice]
        codes, offsets = flatten_last_bytes(rows["line"])
        n_lines = np.diff(np.searchsorted(np.sort(np.diff(offsets)), ranges))
        active_classes = [classes[i] for i in np.flatnonzero(n_lines)]
        for width, kinds in groupby(active_classes, lambda kind: kind.width):
            yield _SubstringHasher(rows, codes, offsets, width), list(kinds)


def _mix_bits(quads: np.ndarray) -> np.ndarray:
    mixed = quads * _TRIPLE_MIXER
    mixed ^= mixed >> 15
    return mixed


def _combine_hashes(hashes: Sequence[np.ndarray]) -> np.ndarray:
    """Combine the arrays element-wise into a polynomial hash."""
    combined = hashes[0] * _BASE
    for chunk_hash in hashes[1:]:
        combined += chunk_hash
        combined *= _BASE
    return combined


def _deduplicate_probes(probes: np.ndarray) -> np.ndarray:
    """Drop duplicate probes, which a repetitive line produces at every repetition."""
    fields = probes.view(np.uint64).reshape(-1, 4)
    n_bits = len(probes).bit_length()
    hashes = reduce(
        lambda acc, values: (acc ^ acc >> 32 ^ values) * _MIXER, fields.T, 0
    )
    fields = fields.take(_sort_with_indices(hashes >> n_bits, n_bits)[0], axis=0)
    return fields.compress(run_start_mask(*fields.T), axis=0).ravel().view(ENTRY)


class _SubstringHasher:
    """Hashes the fixed-width substrings of a batch of concatenated lines.

    A substring is identified by its line index (``line_idx``), its start in that line and a zone.
    It is hashed in chunks of four character codes, each packed into one integer in ``quads``.
    """

    def __init__(
        self, rows: pa.RecordBatch, codes: np.ndarray, offsets: np.ndarray, width: int
    ) -> None:
        self.rows = rows
        self.codes = codes
        self.offsets = offsets
        self.width = width
        self.lengths = np.diff(offsets)
        padded = np.append(codes, np.zeros(3, np.uint8))
        self.quads = np.ndarray(len(codes), "<u4", padded, strides=1).copy()
        self.pieces = _mix_bits(
            self.quads << 8 * (4 - width) if width < 4 else self.quads
        )
        self.steps = [*range(0, width - 4, 4), max(width - 4, 0)]

    def families(self) -> np.ndarray:
        """Return the key family (upper 32 bits of the key) of the substring at each position."""
        n_starts = len(self.codes) - self.width + 1
        return _combine_hashes(
            [self.pieces[step : step + n_starts] for step in self.steps]
        )

    def segments(self, kind: LengthClass) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        line_idx, segment_idx = element_positions(self._n_segments(kind))
        starts = segment_idx * self.width
        return line_idx, starts, starts >> kind.zone_bits

    def keys(
        self,
        kind: LengthClass,
        line_idx: np.ndarray,
        starts: np.ndarray,
        zones: np.ndarray,
    ) -> np.ndarray:
        """Return the segment key of each substring. Equal substrings share a key family."""
        positions = self.offsets[line_idx] + starts
        hashes = [
            self.pieces[step:].take(positions, mode="clip") for step in self.steps
        ]
        tags = (
            sum(hashes, zones.astype(np.uint32) << CLASS_BITS | kind.number)
            * _TRIPLE_MIXER
        )
        tags = (tags >> CLASS_BITS + 1 << CLASS_BITS | kind.number) << 1
        return _combine_hashes(hashes).astype(np.uint64) << 32 | tags

    def substrings(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map sorted positions to ``(line_idx, starts)``, dropping substrings that span lines."""
        line_idx = np.repeat(
            np.arange(len(self.lengths)), np.diff(np.searchsorted(at, self.offsets))
        )
        starts = at - self.offsets[line_idx]
        in_bounds = starts + self.width <= self.lengths[line_idx]
        return line_idx[in_bounds], starts[in_bounds]

    def probes(
        self, kind: LengthClass, line_idx: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a probe per substring and possible source zone, except a line's own segments."""
        width, reach = self.width, kind.reach
        mask = (
            (self.lengths >= kind.shortest) & (self.lengths <= kind.longest + reach)
        )[line_idx]
        line_idx, starts = line_idx[mask], starts[mask]
        # The probing line is the longer one, so shifting left costs two edits per position.
        low = np.maximum(starts - reach, 0) >> kind.zone_bits
        high = starts + reach // 2 >> kind.zone_bits
        segments_end = (self._n_segments(kind) * width)[line_idx]
        is_segment = (starts // width * width == starts) & (starts < segments_end)
        segment_zone = np.where(is_segment, starts >> kind.zone_bits, -1)
        low_idx = np.flatnonzero(low != segment_zone)
        high_idx = np.flatnonzero((high != low) & (high != segment_zone))
        selected = np.concatenate([low_idx, high_idx])
        return (
            line_idx[selected],
            starts[selected],
            np.concatenate([low[low_idx], high[high_idx]]),
        )

    def entries(
        self, keys: np.ndarray, line_idx: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        line_starts = self.offsets[line_idx]
        lengths = self.lengths[line_idx]
        bounds = starts + np.array(
            [[self.width], [(_SEQUEL_SEGMENTS + 1) * self.width - 2]]
        )
        wrap_idx = np.flatnonzero(bounds[1] > lengths)
        n_wraps, wrapped = np.divmod(bounds.take(wrap_idx, axis=1), lengths[wrap_idx])
        bounds[0][wrap_idx], bounds[1][wrap_idx] = wrapped
        # A trigram visited twice cancels out under XOR.
        parity_idx = np.zeros(len(line_idx), np.int64)
        parity_idx[wrap_idx] = (line_idx[wrap_idx] + 1) * (n_wraps[0] + n_wraps[1] & 1)
        line_parities = (
            self.parities[self.offsets] ^ self.parities[np.append(0, self.offsets[:-1])]
        )
        signatures = line_parities.take(parity_idx, axis=0)
        for positions in line_starts + bounds:
            signatures ^= self.parities.take(positions, axis=0)
        line_ids = self.rows["line_id"].to_numpy().view(np.uint64)
        return (
            np.stack([keys, line_ids[line_idx], *signatures.T], axis=1)
            .ravel()
            .view(ENTRY)
        )

    @cached_property
    def parities(self) -> np.ndarray:
        """The prefix XOR of the trigram bits before each position, as two 64-bit words."""
        hashes = self.quads << 8
        line_starts = self.offsets[:-1]
        lengths = self.lengths
        # The last two trigrams of a line wrap around to its start.
        positions = line_starts + np.arange(-2, 2)[:, None] % lengths
        wrapped = self.codes[positions].astype(np.uint32)
        hashes[positions[:2]] = (
            wrapped[:2] << 8 | wrapped[1:3] << 16 | wrapped[2:] << 24
        )
        hashes *= _TRIPLE_MIXER
        parities = np.empty((len(hashes) + 1, 2), np.uint64)
        parities[0] = 0
        _SINGLE_BITS.take(hashes >> 25, axis=0, out=parities[1:], mode="clip")
        return np.bitwise_xor.accumulate(parities, out=parities)

    def _n_segments(self, kind: LengthClass) -> np.ndarray:
        in_class = (self.lengths >= kind.shortest) & (self.lengths <= kind.longest)
        return kind.n_segments(self.lengths) * in_class
