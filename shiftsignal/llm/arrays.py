"""Small NumPy and Arrow helpers for the work inside a task."""

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_in_sorted(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``wanted`` of the values found in sorted ``keys``, and their places there."""
    places = np.searchsorted(keys, wanted)
    inside = np.flatnonzero(places < len(keys))
    found = inside[keys[places[inside]] == wanted[inside]]
    return found, places[found]


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists, with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_struct_array(**fields) -> pa.Array:
    """A column of structs from equally long arrays."""
    return pa.record_batch(fields).to_struct_array()
