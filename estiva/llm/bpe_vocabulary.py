"""Load a byte-level BPE vocabulary from ``tokenizer.json`` into the encoder's lookup tables.

The tables identify tokens by *rank*: the 256 single bytes come first, followed by merged tokens in
merge order. ``ids`` maps ranks to the token ids in the file.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from estiva.llm.bpe_pieces import character_classes

N_BYTES = 256
NO_TOKEN = -1

# Byte-level vocabularies map these bytes to themselves and the rest, in order, to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(N_BYTES)) - set(_PRINTABLE))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(N_BYTES + index): byte for index, byte in enumerate(_UNPRINTABLE)
}


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for encoding and decoding. Their size depends only on the tokenizer file.

    ``parts`` maps each token to the pair it was merged from, and ``merged`` is its inverse.
    ``shorter`` maps each token to its longest proper prefix that is also a token. ``matcher`` finds
    reversed tokens in reversed text, so the longest token starting at a position is reported first.
    ``spellings`` is the offset table: the bytes of all tokens in one buffer, indexed by token id.
    """

    ids: list[int]
    lengths: list[int]
    parts: list[tuple[int, int]]
    merged: dict[tuple[int, int], int]
    shorter: list[int]
    matcher: ahocorasick.Automaton
    added: dict[bytes, int]
    classes: np.ndarray
    spellings: pa.Array

    def compatible(self, left: int, right: int) -> bool:
        """Check whether BPE encodes the concatenation of two tokens as that same pair.

        The merges within both tokens are undone in reverse order. At each step, the pair at their
        boundary must not have a merge that takes priority over the one just undone.
        """
        rank_limit = len(self.ids)
        while self.merged.get((left, right), rank_limit) >= rank_limit:
            if left < N_BYTES and right < N_BYTES:
                return True
            if left > right:
                rank_limit, left = left, self.parts[left][1]
            else:
                # Merges of equal rank apply left to right, so the boundary pair also wins a tie.
                rank_limit = right + 1
                right = self.parts[right][0]
        return False


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a vocabulary from a tokenizer file at any path that Spark can read."""
    content = spark.read.format("binaryFile").load(path).select("content").first()[0]
    return build_vocabulary(json.loads(bytes(content)))


def build_vocabulary(tokenizer: dict) -> Vocabulary:
    """Build the lookup tables from a parsed tokenizer file. Unsupported settings raise an error."""
    _require_plain_byte_level(tokenizer)
    token_to_id = {
        _token_to_bytes(token): token_id
        for token, token_id in tokenizer["model"]["vocab"].items()
    }
    added_tokens = {
        token["content"]: token["id"] for token in tokenizer.get("added_tokens", [])
    }
    id_to_token = {token_id: token for token, token_id in token_to_id.items()}
    id_to_token |= {
        token_id: _token_to_bytes(content) for content, token_id in added_tokens.items()
    }
    token_to_rank = {bytes([byte]): byte for byte in range(N_BYTES)}
    if not token_to_rank.keys() <= token_to_id.keys():
        raise ValueError("the vocabulary lacks a token for some byte")
    vocabulary = Vocabulary(
        ids=[token_to_id[token] for token in token_to_rank],
        lengths=[1] * N_BYTES,
        parts=[(NO_TOKEN, NO_TOKEN)] * N_BYTES,
        merged={},
        shorter=[],
        matcher=ahocorasick.Automaton(ahocorasick.STORE_INTS),
        added={
            content.encode(): token_id for content, token_id in added_tokens.items()
        },
        classes=character_classes(),
        spellings=pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 2)], pa.binary()
        ),
    )
    seen_tokens = set(token_to_rank)
    for merge in tokenizer["model"]["merges"]:
        left, right = map(
            _token_to_bytes, merge.split(" ") if isinstance(merge, str) else merge
        )
        if not {left, right} <= seen_tokens:
            raise ValueError(
                f"the merge {merge} comes before those that make its parts"
            )
        seen_tokens.add(left + right)
        pair = token_to_rank.get(left), token_to_rank.get(right)
        # Skip merges that earlier merges always preempt, since their tokens are unreachable.
        if None not in pair and vocabulary.compatible(*pair):
            vocabulary.merged[pair] = token_to_rank[left + right] = len(vocabulary.ids)
            vocabulary.ids.append(token_to_id[left + right])
            vocabulary.lengths.append(len(left + right))
            vocabulary.parts.append(pair)
    for token, rank in token_to_rank.items():
        prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
        vocabulary.shorter.append(
            next((token_to_rank[p] for p in prefixes if p in token_to_rank), NO_TOKEN)
        )
        vocabulary.matcher.add_word(token[::-1].decode("latin-1"), rank)
    vocabulary.matcher.make_automaton()
    return vocabulary


def _token_to_bytes(token: str) -> bytes:
    if all(character in _CHAR_TO_BYTE for character in token):
        return bytes(_CHAR_TO_BYTE[character] for character in token)
    return token.encode()


def _require_plain_byte_level(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    added_tokens = tokenizer.get("added_tokens", [])
    unsupported = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "a normalizer": tokenizer.get("normalizer"),
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel",
        "no split pattern": not pre_tokenizer.get("use_regex", True),
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "dropout": model.get("dropout"),
        "word affixes": model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix"),
        "ignored merges": model.get("ignore_merges"),
        "added tokens that depend on their neighbours": any(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    }
    if violations := [name for name, is_set in unsupported.items() if is_set]:
        raise ValueError(
            f"not a plain byte-level BPE tokenizer: it has {', '.join(violations)}"
        )
