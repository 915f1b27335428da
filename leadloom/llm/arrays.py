"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into even slices of about ``target_bytes`` of ``column``."""
    for batch in batches:
        if batch.num_rows:
            offsets = get_bytes_and_offsets(batch[column])[1]
            targets = np.linspace(
                0, offsets[-1], offsets[-1] // target_bytes + 1, endpoint=False
            )
            bounds = np.unique(
                np.append(np.searchsorted(offsets, targets), batch.num_rows)
            )
            yield from (
                batch.slice(start, end - start)
                for start, end in zip(bounds, bounds[1:])
            )


def split_array_by_size(values: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Split a string or binary array between values into even slices of about ``target_bytes``."""
    batches = split_batches_by_size(
        [pa.record_batch({"value": values})], "value", target_bytes
    )
    return (batch["value"] for batch in batches)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of a string or binary array's bytes, and its ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View ``data`` as an Arrow binary array, with values delimited by element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with a bijective bit mixer."""
    # The shifts and multipliers come from the SplitMix64 finalizer.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
