"""Feature expansions for linear models."""

from enum import StrEnum

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col

from tallyfit.functions import vectors

Term = tuple[int, int]
"""``(i, j)`` is the product of features i and j, counted from 1. ``(0, j)`` is feature j itself."""


class Expansion(StrEnum):
    """``LINEAR``: the features. ``PRODUCTS``: their pairwise products. ``POLYNOMIAL``: both."""

    LINEAR = "linear"
    PRODUCTS = "products"
    POLYNOMIAL = "polynomial"

    def terms(self, width: int) -> list[Term]:
        """Return the distinct terms for ``width`` features, in the same order as :meth:`column`."""
        if self is Expansion.LINEAR:
            return [(0, j) for j in range(1, width + 1)]
        start = 1 if self is Expansion.PRODUCTS else 0
        return [(i, j) for j in range(1, width + 1) for i in range(start, j + 1)]

    def copies(self, width: int) -> list[int]:
        """Return the multiplicity of each term in the model.

        ``PRODUCTS`` represents all d*d ordered products, where ``x_i*x_j`` duplicates
        ``x_j*x_i``. Such pairs split their weight evenly, so one column with half the ridge penalty
        gives the same model without making the problem singular.
        """
        has_symmetric_terms = self is Expansion.PRODUCTS
        return [
            2 if has_symmetric_terms and i != j else 1 for i, j in self.terms(width)
        ]

    def column(self, features_col: str) -> Column:
        """Return the expanded features for the array column named ``features_col``."""
        if self is Expansion.PRODUCTS:
            return vectors.distinct_products(features_col)
        if self is Expansion.POLYNOMIAL:
            return vectors.polynomial_terms(features_col)
        return col(features_col)


def merge_symmetric_weights(weights: np.ndarray) -> np.ndarray:
    """Convert a d-by-d weight matrix for all ordered products into ``PRODUCTS`` term weights."""
    merged = weights + weights.T - np.diag(np.diag(weights))
    return merged[np.tril_indices(len(weights))]
