"""Per-group means and covariances of the label and terms, computed in a single pass.

These moments are sufficient statistics for the squared error of any linear model. Once computed,
they support any number of fits, folds, penalties and gradient descent steps without rescanning the
data. Their size depends only on the number of terms, not on the row count. With thousands of terms,
the matrix is computed in row *bands*, one pass each, so a task holds at most one band per group.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallyfit.learning.expansion import Term
from tallyfit.sources.scratch import materialize

MOMENTS_SCHEMA = (
    "key string, first_row bigint, n bigint,"
    " mean array<double>, scatter array<double>, low array<double>, high array<double>"
)

# Per-group limits on the count and total size of the partial moments collected to the driver.
# Task results are merged on the executors first to stay within these limits.
MAX_COLLECTED_PER_GROUP = 64
MAX_COLLECTED_BYTES_PER_GROUP = 64 * 2**20

# Maximum size of one band, and of each chunk of expanded points that a task processes.
BAND_BYTES = 32 * 2**20

_ARRAY_FIELDS = ("mean", "scatter", "low", "high")


@dataclass(frozen=True, eq=False)
class Moments:
    """Summary statistics for ``n`` numeric rows, with the label in the first column.

    ``scatter`` holds the sums of products of deviations from the mean. Unlike raw sums of
    products, these are numerically stable when the mean is large relative to the spread, as with
    years. For a band, ``scatter`` holds only the band's rows, starting at ``first_row``, and the
    moments can only be merged with others for the same band.
    """

    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first_row: int = 0

    @classmethod
    def empty(cls, n_terms: int) -> "Moments":
        n_columns = n_terms + 1
        bound = np.full(n_columns, np.inf)
        return cls(
            0, np.zeros(n_columns), np.zeros((n_columns, n_columns)), bound, -bound
        )

    @classmethod
    def of(cls, rows: np.ndarray, band: slice = slice(0, None)) -> "Moments":
        mean = rows.mean(axis=0)
        deviations = rows - mean
        scatter = deviations[:, band].T @ deviations
        return cls(
            len(rows), mean, scatter, rows.min(axis=0), rows.max(axis=0), band.start
        )

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        band_delta = delta[self.first_row :][: len(self.scatter)]
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter
            + other.scatter
            + np.outer(band_delta, delta) * (self.n * other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.first_row,
        )

    def select(self, columns: Sequence[int]) -> "Moments":
        scatter = self.scatter[np.ix_(columns, columns)]
        return Moments(
            self.n, self.mean[columns], scatter, self.low[columns], self.high[columns]
        )

    def zeroed(self, columns: Sequence[int]) -> "Moments":
        """Return the moments with the given columns set to 0 in every row."""
        mask = ~np.isin(np.arange(len(self.mean)), columns)
        mean, low, high = (
            np.where(mask, values, 0) for values in (self.mean, self.low, self.high)
        )
        return Moments(
            self.n, mean, np.where(np.outer(mask, mask), self.scatter, 0), low, high
        )

    def shift_label(self, offset: float) -> "Moments":
        """Return the moments with ``offset`` subtracted from every label."""
        shift = np.zeros_like(self.mean)
        shift[0] = offset
        return replace(
            self, mean=self.mean - shift, low=self.low - shift, high=self.high - shift
        )

    def covariance(self) -> np.ndarray:
        """Return the population covariance matrix, with exact zeros for constant columns."""
        nonconstant = self.high > self.low
        return np.where(
            np.outer(nonconstant, nonconstant), self.scatter / max(self.n, 1), 0.0
        )

    def sd(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance()))

    def gradient_and_rmse(
        self, weights: Sequence[float], intercept: float = 0.0
    ) -> tuple[np.ndarray, float]:
        """Return a linear model's gradient (the mean of residual times term) and RMSE.

        The residual is a linear combination of the columns, so its moments follow from theirs.
        """
        residual_coeffs = np.array([-1.0, *weights])
        with np.errstate(over="ignore", invalid="ignore"):
            bias = self.mean @ residual_coeffs + intercept
            covariances = self.covariance() @ residual_coeffs
            mse = np.abs(residual_coeffs @ covariances) + bias * bias
            return (covariances + bias * self.mean)[1:], float(np.sqrt(mse))

    def to_dict(self) -> dict:
        return {"n": self.n} | {
            name: getattr(self, name).ravel().tolist() for name in _ARRAY_FIELDS
        }

    @classmethod
    def from_dict(cls, data: dict) -> "Moments":
        mean, low, high = (np.array(data[name]) for name in ("mean", "low", "high"))
        return cls(
            data["n"], mean, np.reshape(data["scatter"], (-1, len(mean))), low, high
        )


def extract_labels_and_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Convert a non-empty batch of equal-width points to a label vector and a feature matrix."""
    features = batch.column("features").flatten().to_numpy()
    return batch.column("label").to_numpy(), features.reshape(batch.num_rows, -1)


def compute_grouped_moments(
    points: DataFrame, terms: Sequence[Term], keys: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Compute the moments of ``label`` and the given terms of ``features``, grouped by ``keys``.

    The keys must have low cardinality, such as splits or folds. Groups can be of any size because
    each task pre-aggregates its own partition.
    """
    bands = [
        merge_partial_moments(band_df.toArrow().to_batches())
        for band_df in compute_partial_moments_by_band(points, terms, keys)
    ]
    return {
        tuple(json.loads(key)): replace(
            moments, scatter=np.vstack([b[key].scatter for b in bands])
        )
        for key, moments in bands[0].items()
    }


def compute_partial_moments_by_band(
    points: DataFrame, terms: Sequence[Term], keys: Sequence[str] = ()
) -> list[DataFrame]:
    """Return each band's per-group partial moments, as input to :func:`merge_partial_moments`."""
    n_columns = len(terms) + 1
    band_rows = min(n_columns, max(1, BAND_BYTES // (8 * n_columns)))
    points = points.select(*keys, "label", "features")
    if band_rows < n_columns:
        points = materialize(points, "points")
    band_starts = range(0, n_columns, band_rows)
    return [
        _compute_partial_moments(
            points, terms, list(keys), slice(start, start + band_rows)
        )
        for start in band_starts
    ]


def merge_partial_moments(batches: Iterable[pa.RecordBatch]) -> dict[str, Moments]:
    """Merge one band's partial moments by group key."""
    return _add_up(_from_arrow(batches))


def _compute_partial_moments(
    points: DataFrame, terms: Sequence[Term], keys: list[str], band: slice
) -> DataFrame:
    row_bytes = 8 * (len(terms) + 1)
    max_shards_by_size = MAX_COLLECTED_BYTES_PER_GROUP // (
        row_bytes * (band.stop - band.start)
    )
    n_shards = max(1, min(MAX_COLLECTED_PER_GROUP, max_shards_by_size))
    chunk_size = max(1, BAND_BYTES // row_bytes)
    left, right = np.array(terms, dtype=int).reshape(-1, 2).T

    def summarize_batch(batch: pa.RecordBatch) -> Iterator[tuple[str, Moments]]:
        labels, features = extract_labels_and_features(batch)
        design_matrix = np.column_stack([np.ones(len(labels)), features])
        for key, indices in _group_indices_by_key(batch, keys):
            for chunk in np.split(indices, range(chunk_size, len(indices), chunk_size)):
                values = design_matrix[chunk]
                rows = np.column_stack(
                    [labels[chunk], values[:, left] * values[:, right]]
                )
                yield key, Moments.of(rows, band)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_arrow(
            _add_up(
                partial
                for batch in filter(len, batches)
                for partial in summarize_batch(batch)
            )
        )

    return (
        points.mapInArrow(summarize_partition, MOMENTS_SCHEMA)
        .withColumn("shard", spark_partition_id() % n_shards)
        .repartition("key", "shard")
        .mapInArrow(
            lambda batches: _to_arrow(merge_partial_moments(batches)), MOMENTS_SCHEMA
        )
    )


def compute_total_moments(points: DataFrame, terms: Sequence[Term]) -> Moments:
    """Compute the moments over all points, without grouping."""
    return compute_grouped_moments(points, terms).get((), Moments.empty(len(terms)))


def _group_indices_by_key(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[tuple[str, np.ndarray]]:
    row_indices = np.arange(batch.num_rows)
    if not keys:
        yield json.dumps([]), row_indices
        return
    indexed_table = pa.table(batch.select(keys)).append_column(
        "row", pa.array(row_indices)
    )
    groups = indexed_table.group_by(keys, use_threads=False).aggregate(
        [("row", "list")]
    )
    for key, indices in zip(groups.select(keys).to_pylist(), groups.column("row_list")):
        yield json.dumps(list(key.values())), indices.values.to_numpy()


def _add_up(partials: Iterable[tuple[str, Moments]]) -> dict[str, Moments]:
    totals: dict[str, Moments] = {}
    for key, moments in partials:
        totals[key] = totals[key] + moments if key in totals else moments
    return totals


def _to_arrow(moments_by_key: dict[str, Moments]) -> Iterator[pa.RecordBatch]:
    for key, moments in moments_by_key.items():
        scalars = {"key": [key], "first_row": [moments.first_row], "n": [moments.n]}
        yield pa.record_batch(
            scalars | {name: [getattr(moments, name).ravel()] for name in _ARRAY_FIELDS}
        )


def _from_arrow(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Moments]]:
    for batch in batches:
        for row in batch.to_struct_array():
            arrays = {name: row[name].values.to_numpy() for name in _ARRAY_FIELDS}
            moments = Moments.from_dict({"n": row["n"].as_py()} | arrays)
            yield row["key"].as_py(), replace(
                moments, first_row=row["first_row"].as_py()
            )
