"""NumPy and Arrow helpers for runs of equal keys in sorted arrays within a task."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need segue installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def iter_key_aligned_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Yield chunks of about ``size`` rows, split only where the sorted first column changes."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= size:
            chunk = pa.Table.from_batches(buffer)
            last_run_start = pc.index(chunk[0], chunk[0][-1]).as_py()
            if last_run_start:
                yield chunk.slice(0, last_run_start)
            buffer = chunk.slice(last_run_start).to_batches()
            buffered_rows = buffered_rows - last_run_start
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run."""
    return np.arange(len(values)) - np.repeat(*runs(values))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers, using a faster plain sort if key and index fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def top_k_lower_bounds(groups: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """For each non-negative value, return a bound just below the k-th largest in its run of ``groups``."""
    starts, sizes = runs(groups)
    # Non-negative floats sort like their bit patterns, so one plain sort orders all runs.
    run_ids = np.repeat(np.arange(len(starts)), sizes)
    sorted_keys = np.sort(run_ids << 32 | values.astype(np.float32).view(np.uint32))
    kth_bits = sorted_keys[starts + np.maximum(sizes - min(k, len(values)), 0)].astype(
        np.uint32
    )
    return np.repeat(kth_bits.view(np.float32).astype(np.float64) * (1 - 1e-6), sizes)


def quantize(values: np.ndarray, decimals: int) -> np.ndarray:
    """Quantize values the same way as ``similarity_key`` and ``score_key``."""
    return np.floor(values * 10.0**decimals + 0.5)
