r"""Byte-level BPE pre-tokenization: split texts into pieces whose boundaries no token crosses.

The pieces are the matches of the following regex, computed for a whole batch of texts by comparing
the classes of adjacent characters::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from estiva.llm.arrays import flatten_bytes

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_SURROGATES = range(0xD800, 0xE000)
_SEPARATOR_CONTROLS = slice(0x1C, 0x20)


def character_classes() -> np.ndarray:
    """Return the character class of every code point, based on Arrow's Unicode tables."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = _split_at_offsets(data, _character_starts(data)).cast(
        pa.large_string()
    )
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _WHITE: pc.utf8_is_space,
    }
    masks = [
        predicate(characters).to_numpy(zero_copy_only=False)
        for predicate in predicates.values()
    ]
    classes = np.select(masks, list(predicates), _OTHER).astype(np.uint8)
    classes[_SEPARATOR_CONTROLS] = _OTHER
    return classes


def pretokenize(
    texts: pa.Array, classes: np.ndarray, added_tokens: Iterable[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Return all pieces as bytes and each text's offset into them. Added tokens are never split."""
    data, offsets = flatten_bytes(texts)
    raw = data.tobytes()
    char_offsets = _character_starts(data)
    code_points = np.frombuffer((raw.decode() + "   ").encode("utf-32-le"), np.uint32)
    added_spans = np.searchsorted(
        char_offsets, _find_added_token_spans(raw, offsets.tolist(), added_tokens)
    )
    # Pieces must not cross the boundary of a text or an added token.
    is_boundary = np.zeros(len(code_points), bool)
    is_boundary[np.searchsorted(char_offsets, offsets)] = is_boundary[added_spans] = (
        True
    )

    char_classes = classes.take(code_points)
    is_start = is_boundary | (char_classes != np.roll(char_classes, 1))
    is_whitespace = char_classes == _WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + i] == ord(letter)) & ~is_boundary[matches + i]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    for start, end in added_spans:
        is_start[start + 1 : end] = False
    piece_offsets = char_offsets[is_start[: len(char_offsets)]]
    return _split_at_offsets(data, piece_offsets), np.searchsorted(
        piece_offsets, offsets
    )


def _find_added_token_spans(
    raw: bytes, offsets: list[int], added_tokens: Iterable[bytes]
) -> np.ndarray:
    longest_first = sorted(added_tokens, key=len, reverse=True)
    find = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)").finditer
    spans = [
        m.span()
        for start, end in zip(offsets, offsets[1:])
        for m in find(raw, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _character_starts(data: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
