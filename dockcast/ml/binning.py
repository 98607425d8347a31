"""Feature binning (one byte per feature) and serialization of binned row blocks for shuffling and storage."""

import io
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.ml.trees import BINS

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUANTILE_ROWS = 20_000


def find_thresholds(df: DataFrame, distinct_count: int) -> list[list[float]]:
    """Compute each feature's bin edges from sample quantiles.

    This follows MLlib, except that the sample is independent of row order and partitioning.
    """
    sampled_df = df.filter(
        F.pmod(F.xxhash64(*df.columns), F.lit(distinct_count)) < _QUANTILE_ROWS
    )
    sample = sampled_df.groupBy("point").count().toArrow()
    return [
        _compute_bin_edges(values, sample["count"].to_numpy())
        for values in _to_feature_matrix(sample["point"].combine_chunks())
    ]


def bin_features(thresholds: list[list[float]]) -> Column:
    """Encode the bin indices of ``point`` as a binary key. Rows with the same key are identical to every tree."""

    @F.arrow_udf("binary")
    def encode_bins(points: pa.Array) -> pa.Array:
        return bin_keys(to_bins(thresholds, _to_feature_matrix(points)))

    return encode_bins("point")


def to_bins(thresholds: list[list[float]], features: np.ndarray) -> np.ndarray:
    return np.array(
        [np.searchsorted(*pair) for pair in zip(thresholds, features, strict=True)],
        np.uint8,
    )


def bin_keys(bins: np.ndarray) -> pa.Array:
    """Convert a bin matrix with one row per feature to binary keys in the ``bin_features`` format."""
    num_features, num_rows = bins.shape
    return pa.Array.from_buffers(
        pa.binary(num_features), num_rows, [None, pa.py_buffer(bins.T.tobytes())]
    ).cast(pa.binary())


def bin_matrix(keys: pa.ChunkedArray) -> np.ndarray:
    """Convert binary keys from ``bin_features`` to a bin matrix with one row per feature."""
    num_features = len(keys[0].as_py())
    combined = keys.combine_chunks().cast(pa.binary(num_features))
    flat = np.frombuffer(
        combined.buffers()[1],
        np.uint8,
        len(combined) * num_features,
        combined.offset * num_features,
    )
    return np.ascontiguousarray(flat.reshape(-1, num_features).T)


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into one compressed blob, which Spark can transfer without per-element conversion."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, np.ascontiguousarray(array))
    return buffer.tell().to_bytes(8) + pa.compress(
        buffer.getbuffer(), "zstd", asbytes=True
    )


def deserialize_arrays(payload: bytes) -> Iterator[np.ndarray]:
    size = int.from_bytes(payload[:8])
    buffer = io.BytesIO(pa.decompress(payload[8:], size, "zstd", asbytes=True))
    while buffer.tell() < size:
        yield np.load(buffer)


def _to_feature_matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1).T


def _compute_bin_edges(sample: np.ndarray, counts: np.ndarray) -> list[float]:
    """Compute equal-frequency bin edges.

    Each bin gets an equal share of the remaining rows, so a very frequent value occupies only one bin.
    """
    values, inverse_indices = np.unique(sample, return_inverse=True)
    midpoints = (values[:-1] + values[1:]) / 2
    cumulative_counts = np.bincount(inverse_indices, counts).cumsum()
    edges, first, assigned_count = [], 0, 0
    while len(values) - first > (remaining_bins := BINS - len(edges)):
        if remaining_bins == 1:
            return edges
        last = np.searchsorted(
            cumulative_counts,
            assigned_count + (cumulative_counts[-1] - assigned_count) / remaining_bins,
        )
        last = min(last, len(values) - remaining_bins)
        edges.append(float(midpoints[last]))
        first = last + 1
        assigned_count = cumulative_counts[last]
    return edges + midpoints[first:].tolist()
