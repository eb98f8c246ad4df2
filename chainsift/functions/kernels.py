"""NumPy kernels over Arrow batches, the library's only Python code that runs on executors.

They cover the two cases where built-in functions need one pass over the data per result: counting
many byte values in a contract's bytecode, and evaluating many models on the same rows.

This module is pickled by value, so executors don't need the package installed. It must therefore
import nothing from the package and receive only plain values.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A model's feature standard deviations and its cluster centres in scaled coordinates.
Geometry = tuple[Sequence[float], Sequence[Sequence[float]]]


def _to_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)


def _to_list_array(
    matrix: np.ndarray, mask: pa.BooleanArray | None = None
) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.int32).ravel(), mask=mask)


def byte_counts(codes: pa.Array, values: Sequence[int]) -> pa.ListArray:
    """Count occurrences of the given byte ``values`` in each binary code, preserving nulls."""
    counts = np.zeros((len(codes), 256), np.int32)
    for row, code in zip(counts, codes.to_pylist()):
        if code:
            row[:] = np.bincount(np.frombuffer(code, np.uint8), minlength=256)
    return _to_list_array(counts[:, values], mask=codes.is_null())


def scale(values: np.ndarray, feature_std: Sequence[float]) -> np.ndarray:
    """Divide each column by its standard deviation. Zero-variance columns become 0."""
    return values / np.where(np.equal(feature_std, 0), np.inf, feature_std)


def _find_nearest_centre(counts: np.ndarray, geometry: Geometry) -> np.ndarray:
    feature_std, centres = geometry
    scaled = scale(counts, feature_std)
    return np.argmin(
        [np.square(scaled - centre).sum(axis=1) for centre in centres], axis=0
    )


def find_nearest_centres(
    counts: pa.ListArray, models: Sequence[Geometry]
) -> pa.ListArray:
    """Assign each row to its nearest cluster in each model. Ties go to the lowest index."""
    matrix = _to_matrix(counts, width=len(models[0][0]))
    return _to_list_array(
        np.column_stack([_find_nearest_centre(matrix, model) for model in models])
    )


def cluster_products(
    batches: Iterable[pa.RecordBatch],
    models: Sequence[Geometry],
    horizons: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    """Compute the weighted sum of outer products of ``[1, *counts]`` per model and cluster.

    Input rows have ``counts``, ``weight`` and ``time``; each model uses only rows with ``time`` at
    or before its horizon. Yields one batch of flattened sums over all input batches, with one
    ``value`` per ``slot``.
    """
    width = len(models[0][0])
    sums = [np.zeros((len(centres), width + 1, width + 1)) for _, centres in models]
    for batch in batches:
        counts = _to_matrix(batch["counts"], width)
        terms = np.column_stack([np.ones(len(counts)), counts])
        weighted = terms * batch["weight"].to_numpy()[:, None]
        times = batch["time"].to_numpy()
        for model, horizon, cluster_sums in zip(models, horizons, sums):
            row_indices = np.flatnonzero(times <= horizon)
            clusters = _find_nearest_centre(counts[row_indices], model)
            for cluster, products in enumerate(cluster_sums):
                members = row_indices[clusters == cluster]
                products += weighted[members].T @ terms[members]
    values = np.concatenate(sums).ravel()
    yield pa.record_batch({"slot": np.arange(len(values)), "value": values})
