"""Helpers for ragged arrays: short sequences stored as one flat array plus start ``offsets``."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.cumulative_sum(lengths, include_initial=True)


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's sequence index and its position within that sequence."""
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        sequence_ids,
        np.arange(len(sequence_ids)) - lengths_to_offsets(lengths)[sequence_ids],
    )


def split_balanced_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into size-balanced ranges. Only a range's last item can push it over ``limit``."""
    offsets = lengths_to_offsets(sizes)
    target_size = offsets[-1] // (offsets[-1] // limit + 1) + 1
    return pairwise(
        [*np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1)), len(sizes)]
    )


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize keys in first-seen order. Return each key's code and one input index per code."""
    codes, uniques = pd.factorize(keys)
    indices = np.empty(len(uniques), np.int64)
    indices[codes] = np.arange(len(keys))
    return codes, indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash of each span of uint64 values."""
    powers = np.cumulative_prod(
        np.full(len(values), GOLDEN_RATIO_64), include_initial=True
    )
    sums = lengths_to_offsets(values * powers[:-1])
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -len(values), 2**64))
    return mix64((sums[ends] - sums[starts]) * powers[len(values) - starts] * inverse)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_sizes(values: pa.Array) -> np.ndarray:
    return np.diff(byte_view(values)[1])


def chunks(values: pa.Array, limit: int, overhead: int = 0) -> Iterator[pa.Array]:
    """Yield slices of up to roughly ``limit`` bytes, counting ``overhead`` extra bytes per value."""
    for start, end in split_balanced_ranges(byte_sizes(values) + overhead, limit):
        yield values[start:end]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the sequences in an Arrow binary array without copying ``values``."""
    byte_offsets = pa.py_buffer(np.multiply(offsets, values.itemsize, dtype=np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
