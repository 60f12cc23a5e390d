"""NumPy views of Arrow batches, and batch slicing to limit per-task memory usage."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def runs(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices totaling at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each string, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices containing about ``SLICE_BYTES`` of ``text_col`` each."""
    for batch in batches:
        for row_slice in runs(byte_lengths(batch[text_col]), SLICE_BYTES):
            yield batch[row_slice]


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets, treating null as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(list_lengths(lists))


def unflatten_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets; the inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
