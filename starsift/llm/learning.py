"""Shared classifier utilities: bounded sampling, feature hashing and logistic regression."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

FEATURE_BITS = 18
FEATURES_TYPE = "struct<columns: array<int>, values: array<float>>"

# A sparse vector: unique column indices and their values.
Features = tuple[np.ndarray, np.ndarray]

_BIAS_COLUMN = 1 << FEATURE_BITS
_BIAS_VALUE = 0.1
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_ERROR_TOLERANCE = 1e-3


def lot(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def compute_sample_fraction(sample_size: int, row_count: int) -> float:
    """Return a fraction that oversamples slightly to reach ``sample_size`` with high probability."""
    return min(1.0, (1.2 * sample_size + 50) / max(row_count, 1))


def bounded_sample(df: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Return one row for each of the ``limit`` keys with the lowest seeded hashes.

    A pre-filter shuffles only about that many rows in total, and deduplication prevents repeated
    keys from displacing other keys.
    """
    sampled_df = df.filter(lot(seed, key) < compute_sample_fraction(limit, df.count()))
    return sampled_df.dropDuplicates([key]).orderBy(lot(seed, key)).limit(limit)


def hash_features(items: np.ndarray) -> Features:
    """Hash integers into an L2-normalized sparse vector and append a constant bias feature.

    Values are square roots of relative frequencies, so that repeated items do not dominate.
    """
    indices, counts = np.unique(_feature_indices(items), return_counts=True)
    return (
        np.append(indices, _BIAS_COLUMN).astype(np.int32),
        np.append(np.sqrt(counts / max(len(items), 1)), _BIAS_VALUE).astype(np.float32),
    )


def hash_features_batch(
    row_indices: np.ndarray, items: np.ndarray, row_count: int
) -> list[Features]:
    """Vectorize ``hash_features`` over many small rows. ``row_indices`` maps each item to its row."""
    index_bits = FEATURE_BITS + 1
    keys = [
        row_indices << index_bits | _feature_indices(items),
        np.arange(row_count) << index_bits | _BIAS_COLUMN,
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_sizes = np.bincount(row_indices, minlength=row_count).clip(1)
    indices = (keys % (1 << index_bits)).astype(np.int32)
    values = np.sqrt(counts / row_sizes[keys >> index_bits]).astype(np.float32)
    bias_positions = np.flatnonzero(indices == _BIAS_COLUMN)
    values[bias_positions] = _BIAS_VALUE
    return [
        (indices[start:stop], values[start:stop])
        for start, stop in pairwise([0, *(bias_positions + 1).tolist()])
    ]


def _feature_indices(items: np.ndarray) -> np.ndarray:
    return (items.astype(np.uint32, copy=False) * _GOLDEN_RATIO) >> (32 - FEATURE_BITS)


def features_to_arrow(features: Sequence[Features]) -> pa.StructArray:
    """Convert sparse vectors to an Arrow column of ``FEATURES_TYPE``."""
    indices = pa.array([indices for indices, _ in features], pa.list_(pa.int32()))
    values = pa.array([values for _, values in features], pa.list_(pa.float32()))
    return pa.StructArray.from_arrays([indices, values], ["columns", "values"])


def features_from_arrow(features: pa.ChunkedArray) -> list[Features]:
    """Convert an Arrow column of ``FEATURES_TYPE`` to sparse vectors."""
    return [
        (row["columns"].values.to_numpy(), row["values"].values.to_numpy())
        for row in features
    ]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def compute_margins(weights: np.ndarray, features: Sequence[Features]) -> np.ndarray:
    """Compute the log odds of each feature vector for each column of ``weights``."""
    margins = [values @ weights.take(indices, axis=0) for indices, values in features]
    return np.array(margins, np.float64).reshape(len(features), weights.shape[1])


def fit_logistic(
    features: Sequence[Features],
    targets: np.ndarray,
    seed: int,
    epochs: int = 3,
    learning_rate: float = 0.5,
) -> np.ndarray:
    """Fit a logistic regression per binary ``targets`` column, using AdaGrad with seeded shuffling."""
    weights = np.zeros((_BIAS_COLUMN + 1, targets.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-3)
    targets = targets.astype(np.float32)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for row_index in rng.permutation(len(features)):
            indices, values = features[row_index]
            active_weights = weights.take(indices, axis=0)
            error = sigmoid(values @ active_weights) - targets[row_index]
            if np.abs(error).max() > _ERROR_TOLERANCE:
                gradient = np.outer(values, error)
                squared_grad_sums[indices] = updated_sums = (
                    squared_grad_sums.take(indices, axis=0) + gradient**2
                )
                weights[indices] = active_weights - learning_rate * gradient / np.sqrt(
                    updated_sums
                )
    return weights
