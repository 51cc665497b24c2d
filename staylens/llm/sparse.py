"""A sparse matrix in compressed sparse row (CSR) format."""

from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np

from staylens.llm.arrays import sizes_to_offsets, concat_ranges


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix whose operators follow NumPy semantics.

    Row `i` is stored in the slice `bounds[i]:bounds[i + 1]` of `columns` and `values`.
    """

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    # Make NumPy defer `array @ rows` to `__rmatmul__`.
    __array_ufunc__ = None

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.bounds) - 1, self.width

    def __getitem__(self, rows: np.ndarray) -> Self:
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], sizes)
        return type(self)(
            sizes_to_offsets(sizes),
            self.columns[indices],
            self.values[indices],
            self.width,
        )

    def __pow__(self, exponent: int) -> Self:
        return replace(self, values=self.values**exponent)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        product = np.empty((self.shape[0], *dense.shape[1:]))
        for row, (start, end) in enumerate(pairwise(self.bounds.tolist())):
            product[row] = self.values[start:end].dot(
                dense.take(self.columns[start:end], axis=0)
            )
        return product

    def __rmatmul__(self, dense: np.ndarray) -> np.ndarray:
        product = np.empty(
            (*dense.shape[:-1], self.width), self.values.dtype, order="F"
        )
        for row in np.ndindex(dense.shape[:-1]):
            addends = np.repeat(dense[row], np.diff(self.bounds))
            addends *= self.values
            product[row] = np.bincount(self.columns, addends, self.width)
        return product
