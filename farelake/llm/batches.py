"""Vectorized access to the Arrow batches that Python tasks receive."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its value offsets."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(data.itemsize)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive slice sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_batch_slices(values: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of about `target_bytes` to bound memory use. Values are never split."""
    _, offsets = flatten(values)
    start = 0
    while start < len(values):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + target_bytes)), len(values)
        )
        yield slice(start, stop)
        start = stop
