"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A byte string has exactly one tokenization in which all adjacent tokens are compatible, and it is
the one that applying the merges would produce. The encoder therefore never applies merges. It takes
the longest Aho-Corasick match at the current position, tries shorter tokens while the pair is
incompatible, and backtracks when none fits. No position is entered twice, so the running time is
linear even for an arbitrarily long word.

Encoding and decoding are map-only and need no shuffle. The vocabulary is broadcast.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from estiva.functions.columns import column
from estiva.llm.arrays import flatten_bytes, lengths_to_offsets, split_batches
from estiva.llm.bpe_pieces import pretokenize
from estiva.llm.bpe_vocabulary import NO_TOKEN, Vocabulary
from estiva.llm.corpus import select_id_and_text

# A task clears its piece cache or its token-pair cache once it exceeds this many entries.
MAX_REMEMBERED = 600_000

_BATCH_BYTES = 2**20


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each row's text without truncation and return ``(doc_id, ids, n_tokens)``.

    Null text is treated as empty and yields no tokens. Added tokens, such as an end-of-text marker,
    are recognised in the text but never inserted. Null and duplicate ids are passed through, other
    columns are ignored, and empty input produces empty output.

    If ``decode_again`` is set, a ``decoded`` column holds the ``decode`` result for the ids, so the
    round trip can be verified in the same pass.
    """
    tables = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if decode_again else ""
    )
    return (
        select_id_and_text(docs, id_col, text_col)
        .mapInArrow(partial(_encode_batches, tables, decode_again), schema)
        .withColumn("n_tokens", size("ids").cast("bigint"))
    )


def decode(
    rows: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Decode each row's token ids and return ``(doc_id, text)``.

    Null and unknown token ids are skipped, and a null list decodes to an empty string. Invalid
    UTF-8, for example at the end of a truncated sequence, is replaced with U+FFFD.
    """
    token_bytes = rows.sparkSession.sparkContext.broadcast(vocabulary.spellings)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                chunk = batch.slice(start, 256)
                texts = _decode_tokens(chunk["ids"], token_bytes.value)
                yield pa.record_batch({"doc_id": chunk["doc_id"], "text": texts})

    return rows.select(
        column(id_col).cast("bigint").alias("doc_id"), column(ids_col).alias("ids")
    ).mapInArrow(decode_batches, "doc_id bigint, text string")


class Encoder:
    """Per-task BPE encoder that caches encoded pieces and token-pair compatibility."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.encoded: dict[bytes, bytes] = {}
        self.compatible: dict[int, bool] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text. Each distinct piece is encoded once."""
        for cache in (self.encoded, self.compatible):
            if len(cache) > MAX_REMEMBERED:
                cache.clear()
        added_tokens = self.vocabulary.added
        self.encoded |= {
            token: array("i", [token_id]).tobytes()
            for token, token_id in added_tokens.items()
        }
        pieces, text_offsets = pretokenize(texts, self.vocabulary.classes, added_tokens)
        dict_array = pieces.dictionary_encode()
        distinct_pieces = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        if uncached := [
            piece for piece in distinct_pieces if piece not in self.encoded
        ]:
            self._work_out(uncached)
        packed_ids = pa.array(
            list(map(self.encoded.__getitem__, distinct_pieces)), pa.large_binary()
        )
        data, offsets = flatten_bytes(packed_ids.take(dict_array.indices))
        ids = data.view(np.int32)
        return pa.ListArray.from_arrays(
            (offsets[text_offsets] // ids.itemsize).astype(np.int32), ids
        )

    def _work_out(self, pieces: list[bytes]) -> None:
        data, offsets = flatten_bytes(pa.array(pieces, pa.large_binary()))
        longest = self._longest_matches(data)
        bounds = offsets.tolist()
        rank_to_id = self.vocabulary.ids.__getitem__
        for piece, start, end in zip(pieces, bounds, bounds[1:]):
            ranks = self._backtrack(longest, start, end)
            self.encoded[piece] = array("i", map(rank_to_id, ranks)).tobytes()

    def _longest_matches(self, data: np.ndarray) -> list[int]:
        """Return the rank of the longest token starting at each byte, in one automaton pass."""
        matches = self.vocabulary.matcher.iter(data[::-1].tobytes().decode("latin-1"))
        positions, ranks = (
            np.fromiter(chain.from_iterable(matches), np.int32).reshape(-1, 2).T
        )
        return ranks[np.diff(positions, prepend=-1) > 0][::-1].tolist()

    def _backtrack(self, longest: list[int], pos: int, end: int) -> list[int]:
        lengths = self.vocabulary.lengths
        longest_prefix = self.vocabulary.shorter
        cache = self.compatible
        tokens = []
        token = longest[pos]
        n_ranks = len(lengths)
        while True:
            next_pos = pos + lengths[token]
            is_valid = next_pos <= end
            if is_valid and tokens:
                pair_key = tokens[-1] * n_ranks + token
                if (is_valid := cache.get(pair_key)) is None:
                    is_valid = cache[pair_key] = self.vocabulary.compatible(
                        tokens[-1], token
                    )
            if is_valid:
                tokens.append(token)
                if next_pos == end:
                    return tokens
                pos, token = next_pos, longest[next_pos]
                continue
            while (token := longest_prefix[token]) == NO_TOKEN:
                token = tokens.pop()
                pos -= lengths[token]


def _encode_batches(
    tables: Broadcast, decode_again: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(Vocabulary(**tables.value))
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        result = {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
        if decode_again:
            result["decoded"] = _decode_tokens(
                result["ids"], encoder.vocabulary.spellings
            )
        yield pa.record_batch(result)


def _decode_tokens(sequences: pa.Array, spellings: pa.Array) -> pa.Array:
    """Decode token ids using the offset table. Unknown ids map to its empty last entry."""
    unknown_id = len(spellings) - 1
    ids = sequences.flatten().cast(pa.int64()).fill_null(unknown_id).to_numpy()
    data, offsets = flatten_bytes(
        spellings.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    bounds = offsets[
        lengths_to_offsets(pc.list_value_length(sequences).fill_null(0).to_numpy())
    ].tolist()
    texts = [
        str(data[start:end], "utf-8", "replace")
        for start, end in zip(bounds, bounds[1:])
    ]
    return pa.array(texts, pa.string())
