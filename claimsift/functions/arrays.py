"""Conversions between Arrow and NumPy for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_BYTES = 4


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and its offsets. Nulls become empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices, each exceeding ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff((sizes.cumsum() - sizes) // max_bytes)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts[start:end]


def strings_from_buffers(data, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy()
    return offsets[1:] - offsets[:-1]


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into parallel arrays of row indices and values."""
    offsets = lists.offsets.to_numpy()
    values = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).to_numpy()
    return np.arange(len(lists)).repeat(offsets[1:] - offsets[:-1]), values


def unflatten_lists(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Invert ``flatten_lists``. ``row_indices`` must be sorted in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def truncate_lists(lists: pa.ListArray, limit: int) -> pa.ListArray:
    """Truncate each list to its first ``limit`` elements. Null lists stay null."""
    lengths = np.minimum(list_lengths(lists), min(limit, len(lists.values)))
    offsets = np.append(0, lengths.cumsum())
    offset_shifts = (lists.offsets.to_numpy() - offsets)[:-1]
    values = lists.values.take(np.arange(offsets[-1]) + offset_shifts.repeat(lengths))
    return pa.ListArray.from_arrays(offsets, values, mask=lists.is_null())


def pack_ids(lists: pa.ListArray) -> pa.Array:
    """Pack lists of 32-bit ids as binary values, which Spark copies in bulk, not per element."""
    offsets = pa.array(lists.offsets.to_numpy().astype(np.int64) * ID_BYTES, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(lists.values.to_numpy())]
    return pa.Array.from_buffers(pa.binary(), len(lists), buffers)


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64)[packed.offset :][: len(packed) + 1] // ID_BYTES
    )
    return pa.ListArray.from_arrays(offsets, np.frombuffer(data, np.int32, offsets[-1]))


def lists_from_matrix(
    matrix: np.ndarray, null_mask: pa.Array | None = None
) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(np.float64).ravel(), mask=null_mask
    )


def gather_sum(
    matrix: np.ndarray, sources: np.ndarray, targets: np.ndarray, n_rows: int
):
    """Compute a sparse product by adding matrix row ``sources[i]`` to output row ``targets[i]``."""
    sources, targets = sources.astype(np.intp, copy=False), targets.astype(
        np.intp, copy=False
    )
    sums = [np.bincount(targets, column.take(sources), n_rows) for column in matrix.T]
    return np.stack(sums, axis=1, dtype=np.float64)


def sum_rows_by_index(matrix: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Sum the matrix rows indexed by each list, accumulating in list order.

    Lists are sorted by descending length, so those with an n-th element are contiguous and can be
    updated in one vectorized step.
    """
    lengths = list_lengths(lists)
    ids = lists.values.to_numpy()
    order = np.argsort(-lengths)
    starts = lists.offsets.to_numpy()[order].astype(np.intp)
    sums = np.zeros((len(lists), matrix.shape[1]))
    for position, n_lists in enumerate(len(lists) - np.bincount(lengths).cumsum()[:-1]):
        sums[:n_lists] += matrix.take(ids[position:].take(starts[:n_lists]), axis=0)
    result = np.empty_like(sums)
    result[order] = sums
    return result


def scatter_add_rows(
    matrix: np.ndarray, lists: pa.ListArray, updates: np.ndarray
) -> None:
    """Add ``updates[i]`` to the matrix rows indexed by ``lists[i]``. Requires float64 matrices."""
    lengths = list_lengths(lists)
    ids = lists.flatten().to_numpy().astype(np.intp)
    n_paired = matrix.shape[1] // 2 * 2

    def get_column_views(array: np.ndarray) -> list[np.ndarray]:
        # View each pair of columns as one complex column to add both in a single pass.
        return [*array[:, :n_paired].view(np.complex128).T, *array[:, n_paired:].T]

    for totals, values in zip(
        get_column_views(matrix), get_column_views(updates), strict=True
    ):
        np.add.at(totals, ids, values.repeat(lengths))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def cross_entropy_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the gradient of each row's cross-entropy loss with respect to its logits."""
    gradient = np.exp(logits - logits.max(axis=1, keepdims=True))
    gradient /= gradient.sum(axis=1, keepdims=True)
    gradient[np.arange(len(targets)), targets] -= 1
    return gradient
