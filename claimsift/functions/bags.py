"""Bag-of-words count matrix for matrix products that run on executors."""

import numpy as np
import pyarrow as pa

from claimsift.functions.arrays import (
    scatter_add_rows,
    flatten_lists,
    list_lengths,
    unflatten_lists,
    sum_rows_by_index,
)


class BagOfWordsMatrix:
    """A count matrix with one row per text and one column per id.

    Ids that average at least one occurrence per ``dense_interval`` texts are stored in a dense
    block, where multiplication is much cheaper. The rest are stored as sparse id lists. The split
    affects results only through floating-point rounding.
    """

    def __init__(self, id_lists: pa.ListArray, dense_interval: int = 0):
        self.lengths = list_lengths(id_lists)
        self._listed = id_lists
        self._common = None
        if not dense_interval:
            return
        row_indices, ids = flatten_lists(id_lists)
        ids = ids.astype(np.intp)
        counts = np.bincount(ids)
        self._common = np.flatnonzero(counts >= -(-len(id_lists) // dense_interval))
        n_common = len(self._common)
        id_to_column = np.full(len(counts), n_common)
        id_to_column[self._common] = np.arange(n_common)
        col_indices = id_to_column.take(ids)
        dense_block = np.zeros((len(id_lists), n_common + 1))
        np.add.at(dense_block.ravel(), row_indices * (n_common + 1) + col_indices, 1.0)
        sparse = np.flatnonzero(col_indices == n_common)
        self._block = dense_block[:, :n_common]
        self._listed = unflatten_lists(
            row_indices.take(sparse), ids.take(sparse), len(id_lists)
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the counts by ``matrix``, summing the rows indexed by each text's ids."""
        sums = sum_rows_by_index(matrix, self._listed)
        if self._common is not None:
            sums += self._block @ matrix[self._common]
        return sums

    def add_to(self, matrix: np.ndarray, updates: np.ndarray) -> None:
        """Add each text's row of ``updates`` in place to the matrix rows indexed by its ids."""
        scatter_add_rows(matrix, self._listed, updates)
        if self._common is not None:
            matrix[self._common] += self._block.T @ updates
