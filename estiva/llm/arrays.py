"""Arrow and NumPy helpers that keep per-task memory usage low and predictable."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``max_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        limit = ends[start] - sizes[start] + max_bytes
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], text_col: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` in ``text_col``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[text_col], max_bytes):
            yield batch[row_slice]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flatten_bytes``, but with values and offsets in code points."""
    utf32 = str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def flatten_last_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flatten_code_points``, but keep only each character's last byte (enough to hash)."""
    data = flatten_bytes(texts)[0]
    is_last = np.roll(data & 0xC0 != 0x80, -1)
    return data[is_last], lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def packed(records: np.ndarray, partition_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize records to ``(part, packed)`` rows, one per partition if ids are below 65,536."""
    order = np.argsort(partition_ids.astype(np.uint16), kind="stable")
    records = records.take(order)
    partition_ids = partition_ids[order].astype(np.int64)
    starts = np.flatnonzero(run_start_mask(partition_ids))
    offsets = (np.append(starts, len(partition_ids)) * records.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
    payloads = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch({"part": partition_ids[starts], "packed": payloads})


def unpack_records(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize the ``packed`` column into an array of records."""
    return np.frombuffer(flatten_bytes(table["packed"].combine_chunks())[0], dtype)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def element_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's parent index and position in its list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return is_start
