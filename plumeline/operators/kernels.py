"""NumPy and Arrow kernels that run inside tasks, on blocks of bounded size."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component, given edges ``src`` to ``dst``."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``target_rows`` rows. The last may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def compute_slope_statistics(
    times: np.ndarray, values: np.ndarray, budget: int = 1 << 22
) -> tuple[float | None, int]:
    """Return the exact Theil-Sen slope and the Mann-Kendall S statistic.

    These are the median pairwise slope and the number of increasing minus decreasing pairs.
    About ``budget`` slopes are kept in memory at a time. Larger sets use a form of quickselect.
    """

    def iter_slopes(low: float = -np.inf, high: float = np.inf) -> Iterator[np.ndarray]:
        for lag in range(1, len(times)):
            later, earlier = values[lag:], values[:-lag]
            deltas = np.subtract(
                later, earlier, out=np.zeros(len(later)), where=later != earlier
            )
            slopes = deltas / (times[lag:] - times[:-lag])
            yield slopes[(slopes >= low) & (slopes <= high)]

    def select_slope(rank: int) -> float:
        low, high, start, end = -np.inf, np.inf, 0, num_pairs
        while end - start > budget:
            stride = (end - start) // budget + 1
            sample = np.concatenate(
                [chunk[::stride].copy() for chunk in iter_slopes(low, high)]
            )
            pivot = np.quantile(sample, 0.5, method="lower")
            counts = [
                ((chunk < pivot).sum(), (chunk <= pivot).sum())
                for chunk in iter_slopes()
            ]
            num_below, num_at_or_below = np.sum(counts, axis=0)
            if rank < num_below:
                high, end = np.nextafter(pivot, -np.inf), num_below
            elif rank >= num_at_or_below:
                low, start = np.nextafter(pivot, np.inf), num_at_or_below
            else:
                return pivot
        return np.partition(np.concatenate(list(iter_slopes(low, high))), rank - start)[
            rank - start
        ]

    num_pairs = len(times) * (len(times) - 1) // 2
    if not num_pairs:
        return None, 0
    median = np.mean(
        [select_slope(rank) for rank in {(num_pairs - 1) // 2, num_pairs // 2}]
    )
    return median, int(sum(np.sign(chunk).sum() for chunk in iter_slopes()))


def find_middle_values_in_range(
    query_points: np.ndarray,
    points: np.ndarray,
    values: np.ndarray,
    min_dot_product: float,
) -> tuple[np.ndarray, np.ndarray]:
    """For each query point, return the count n of points in range and their three middle values.

    The middle values start at index n // 2 - 1 in sorted order. All points lie on a sphere, where
    the dot product decreases with distance.
    """
    order = np.argsort(values)
    points, values = points[order], values[order]
    counts, middle_values = [], []
    chunk_size = max(1, (1 << 22) // len(values))
    for start in range(0, len(query_points), chunk_size):
        running_counts = np.cumsum(
            query_points[start : start + chunk_size] @ points.T >= min_dot_product,
            1,
            np.int32,
        )
        target_ranks = np.clip(
            running_counts[:, -1:] // 2 + np.arange(3), 1, running_counts[:, -1:]
        )
        counts.append(running_counts[:, -1].astype(np.int64))
        middle_values.append(
            values[(running_counts[:, None, :] < target_ranks[:, :, None]).sum(2)]
        )
    return np.concatenate(counts), np.concatenate(middle_values)


def find_singleton_values(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the values that occur exactly once within each single-column batch."""
    for batch in batches:
        values, counts = batch.column(0).value_counts().flatten()
        yield pa.record_batch(
            [values.filter(counts.to_numpy() == 1)], schema=batch.schema
        )
