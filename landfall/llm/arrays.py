"""Helpers for converting between Arrow batches and NumPy arrays within a task, in size-bounded batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20


def batch_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return contiguous row slices of about ``batch_bytes`` bytes each. An oversized text is never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = run_starts((np.cumsum(lengths) - lengths) // batch_bytes)
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by the byte size of ``column``, using :func:`batch_slices`."""
    for batch in batches:
        for row_slice in batch_slices(batch[column], batch_bytes):
            yield batch[row_slice]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets: each text's start, then the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from concatenated bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        data_type
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words and their source row indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return a zero-padded 8-byte sliding window at every offset, including the end, as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts)])


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0, 1, ..., count - 1`` for all counts."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def list_row_slices(lists: pa.Array) -> list[slice]:
    """Return each row's slice of ``lists.flatten()``. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return [
        slice(start, end)
        for start, end in pairwise(counts_to_offsets(lengths).tolist())
    ]


def extract_fields(structs: pa.Array, *names: str) -> list[np.ndarray]:
    """Return the named fields of a struct array as NumPy arrays."""
    return [structs.field(name).to_numpy(zero_copy_only=False) for name in names]
