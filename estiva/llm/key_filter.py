"""A Bloom filter for tasks that generate far too many 64-bit keys to materialize as rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from estiva import filesystem
from estiva.llm.arrays import packed, run_start_mask, unpack_records
from estiva.session import PLAIN_PARQUET_OPTIONS, materialize, get_shared_folder

# Number of keys in a 32 MB filter. The size is capped at twice this many keys. Beyond that, the
# false positive rate rises, but there are never false negatives.
CAPACITY = 2**24

_KEYS_PER_WORD = 4
_KEYS_PER_PARTITION = 2**19
_KEYS_PER_BATCH = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.bitwise_or.reduce(
    1 << np.random.default_rng(0).integers(0, 32, (4, 4096), np.uint32)
)


@dataclass(frozen=True)
class KeyBloomFilter:
    """Bloom filter with one bitset for full keys and one for their 32-bit prefixes (``families``).

    In each bitset, a key's top ``part_bits`` bits select a range of words built by a single task.
    """

    families: np.ndarray
    keys: np.ndarray
    part_bits: int

    def find_families(self, prefixes: np.ndarray) -> np.ndarray:
        """Return the indices of prefixes that match an added key, plus a few false positives."""
        return _probe_filter(self.families, prefixes)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of keys that were added, plus a few false positives."""
        return _probe_filter(self.keys, _hash_to_32_bits(keys, self.part_bits))


@contextmanager
def key_filter(
    rows: DataFrame,
    keys_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    n_keys: int,
) -> Iterator[Callable[[], KeyBloomFilter]]:
    """Build a Bloom filter of the roughly ``n_keys`` unsigned keys ``keys_of`` extracts from rows.

    Yields a function that tasks inside the ``with`` block call to load the filter from the shared
    folder. The filter is collected and broadcast only if PyArrow can't open that folder.
    """
    index_bits = max(
        1, (max(min(n_keys, 2 * CAPACITY) - 1, 0) // _KEYS_PER_WORD).bit_length()
    )
    part_bits = min((n_keys // _KEYS_PER_PARTITION).bit_length(), index_bits - 1)
    word_bits = index_bits - part_bits

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.concatenate([np.empty(0, np.uint64), *keys_of(batch)])
            yield packed(keys, keys >> 1 >> 63 - part_bits)

    def build_bitsets(partition: pa.Table) -> pa.Table:
        keys = unpack_records(partition, np.dtype(np.uint64))
        bitsets = np.zeros((2, 2**word_bits), np.uint32)
        for words, hashes in zip(
            bitsets, (_key_prefixes(keys), _hash_to_32_bits(keys, part_bits))
        ):
            indices, masks = _word_indices_and_masks(np.sort(hashes), index_bits)
            starts = np.flatnonzero(run_start_mask(indices))
            words[indices[starts] & len(words) - 1] = np.bitwise_or.reduceat(
                masks, starts
            )
        return pa.table({"part": partition["part"][:1], "packed": [bitsets.tobytes()]})

    def merge_partitions(
        partitions: Iterable[tuple[int, bytes | pa.Buffer]],
    ) -> KeyBloomFilter:
        bitsets = np.zeros((2, 2**part_bits, 2**word_bits), np.uint32)
        for partition_id, words in partitions:
            bitsets[:, partition_id] = np.frombuffer(words, np.uint32).reshape(2, -1)
        return KeyBloomFilter(*bitsets.reshape(2, -1), part_bits)

    spark = rows.sparkSession
    schema = "part bigint, packed binary"
    bitsets_df = (
        rows.mapInArrow(partition_keys, schema)
        .groupBy("part")
        .applyInArrow(build_bitsets, schema)
    )
    if filesystem.opens_in_python(spark, get_shared_folder(spark)):
        files = materialize(bitsets_df, options=PLAIN_PARQUET_OPTIONS).inputFiles()
        yield lambda: merge_partitions(_read_partitions(files))
        return
    broadcast_filter = spark.sparkContext.broadcast(
        merge_partitions(bitsets_df.collect())
    )
    try:
        yield lambda: broadcast_filter.value
    finally:
        broadcast_filter.destroy()


def _read_partitions(files: list[str]) -> Iterator[tuple[int, pa.Buffer]]:
    for uri in files:
        fs, path = FileSystem.from_uri(uri)
        with fs.open_input_file(path) as source:
            for batch in pq.ParquetFile(source).iter_batches(1, use_threads=False):
                yield batch["part"][0].as_py(), batch["packed"][0].as_buffer()


def _key_prefixes(keys: np.ndarray) -> np.ndarray:
    return (keys >> 32).astype(np.uint32)


def _hash_to_32_bits(keys: np.ndarray, part_bits: int) -> np.ndarray:
    """Hash each full key to 32 bits, preserving its top ``part_bits`` bits."""
    return _key_prefixes(keys ^ keys * _HASH_MULTIPLIER >> part_bits)


def _probe_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    is_hit = np.empty(len(hashes), bool)
    for start in range(0, len(hashes), _KEYS_PER_BATCH):
        batch = slice(start, start + _KEYS_PER_BATCH)
        indices, masks = _word_indices_and_masks(
            hashes[batch], len(words).bit_length() - 1
        )
        is_hit[batch] = words.take(indices, mode="clip") & masks == masks
    return np.flatnonzero(is_hit)


def _word_indices_and_masks(
    hashes: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    return hashes >> 32 - index_bits, _MASKS.take(hashes & len(_MASKS) - 1, mode="clip")
