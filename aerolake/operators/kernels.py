"""The two NumPy routines that run inside Spark tasks, each on a bounded batch of rows."""

import math
import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SHORT_SPAN_POINTS = 256


def douglas_peucker(
    x: np.ndarray, y: np.ndarray, sizes: np.ndarray, tolerance: float
) -> np.ndarray:
    """Simplify concatenated polylines of ``sizes`` points each, returning a boolean mask of the points to keep.

    Long polylines are first split into short spans. Then, instead of recursing, each vectorized pass splits
    all pending spans of all polylines at once.
    """
    keep_mask = np.zeros(len(x), dtype=bool)
    last = np.cumsum(sizes) - 1
    lines = np.stack([last - sizes + 1, last], axis=1)
    is_long = sizes > _SHORT_SPAN_POINTS
    keep_mask[lines] = True
    spans = np.concatenate(
        [
            lines[~is_long],
            *(
                _split_into_short_spans(x, y, *line, tolerance, keep_mask)
                for line in lines[is_long]
            ),
        ]
    )
    num_interior = (spans[:, 1] - spans[:, 0] - 1).clip(0)
    start, end = np.repeat(spans, num_interior, axis=0).T
    idx = (
        start
        + 1
        + np.arange(len(start))
        - np.repeat(np.cumsum(num_interior) - num_interior, num_interior)
    )
    while len(idx):
        distance = _distance(x[idx], y[idx], x[start], y[start], x[end], y[end])
        is_span_start = np.diff(start, prepend=-1) != 0
        span_offsets = np.flatnonzero(is_span_start)
        span_ids = np.cumsum(is_span_start) - 1
        max_distance = np.maximum.reduceat(distance, span_offsets)[span_ids]
        split_idx = np.minimum.reduceat(
            np.where(distance == max_distance, idx, len(x)), span_offsets
        )[span_ids]
        keep_mask[split_idx[max_distance > tolerance]] = True

        is_pending = (max_distance > tolerance) & (idx != split_idx)
        start = np.where(idx < split_idx, start, split_idx)[is_pending]
        end = np.where(idx < split_idx, split_idx, end)[is_pending]
        idx = idx[is_pending]
    return keep_mask


def _split_into_short_spans(
    x: np.ndarray,
    y: np.ndarray,
    first: int,
    last: int,
    tolerance: float,
    keep_mask: np.ndarray,
) -> np.ndarray:
    """Apply Douglas-Peucker splits to one long polyline, updating ``keep_mask``, and return the pending short spans.

    The track of an ICAO address shared by several aircraft zigzags between them, so each split removes only
    a point or two. To avoid rescanning all remaining points every time, the polyline is divided into blocks.
    Distance to a segment is convex, so no point is farther than the farthest vertex of its block's convex hull,
    and most blocks can be pruned. Within a block, only the first occurrence of a position can be a split point.
    """
    block_size = math.isqrt(last - first)
    block_starts = np.arange(first, last + 1, block_size)
    blocks = (
        np.arange(block_start, min(block_start + block_size, last + 1))
        for block_start in block_starts
    )
    unique_indices = [
        block[np.unique(x[block] + 1j * y[block], return_index=True)[1]]
        for block in blocks
    ]
    hulls = [
        _convex_hull(list(zip(x[indices].tolist(), y[indices].tolist())))
        for indices in unique_indices
    ]
    vertices = np.concatenate(hulls).T.copy()
    hull_starts = np.cumsum([0, *map(len, hulls)])

    short_spans, stack = [], [(first, last)]
    while stack:
        start, end = stack.pop()
        if end - start <= _SHORT_SPAN_POINTS:
            short_spans.append((start, end))
            continue
        segment = x[start], y[start], x[end], y[end]
        low, high = (start - first) // block_size + 1, (end - first) // block_size
        if low < high:
            vertex_distances = _distance(
                *vertices[:, hull_starts[low] : hull_starts[high]], *segment
            )
            upper_bounds = np.maximum.reduceat(
                vertex_distances, hull_starts[low:high] - hull_starts[low]
            )
            partial_blocks = np.arange(start + 1, block_starts[low]), np.arange(
                block_starts[high], end
            )
            probe_idx = np.concatenate(
                [*partial_blocks, unique_indices[low + upper_bounds.argmax()]]
            )
            candidate_blocks = np.flatnonzero(
                upper_bounds + 1e-9
                >= _distance(x[probe_idx], y[probe_idx], *segment).max()
            )
            candidates = np.concatenate(
                [
                    *partial_blocks,
                    *(
                        unique_indices[block]
                        for block in (low + candidate_blocks).tolist()
                    ),
                ]
            )
        else:
            candidates = np.arange(start + 1, end)
        distance = _distance(x[candidates], y[candidates], *segment)
        if (max_distance := distance.max()) > tolerance:
            split_idx = int(candidates[distance == max_distance].min())
            keep_mask[split_idx] = True
            stack += [(start, split_idx), (split_idx, end)]
    return np.array(short_spans, np.int64).reshape(-1, 2)


def _convex_hull(points: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Return the convex hull vertices of sorted, distinct points, using Andrew's monotone chain algorithm."""
    vertices = []
    for sweep in (points, reversed(points)):
        chain = []
        for x, y in sweep:
            while len(chain) > 1:
                (x0, y0), (x1, y1) = chain[-2:]
                if (x1 - x0) * (y - y0) > (y1 - y0) * (x - x0):
                    break
                chain.pop()
            chain.append((x, y))
        vertices += chain
    return vertices


def _distance(x, y, start_x, start_y, end_x, end_y) -> np.ndarray:
    """Return the Euclidean distance from each point to its line segment."""
    dx, dy = end_x - start_x, end_y - start_y
    length_sq = dx * dx + dy * dy
    projection = np.minimum(
        np.maximum(
            ((x - start_x) * dx + (y - start_y) * dy) / (length_sq + (length_sq == 0)),
            0,
        ),
        1,
    )
    offset_x = x - (start_x + projection * dx)
    offset_y = y - (start_y + projection * dy)
    return np.sqrt(offset_x * offset_x + offset_y * offset_y)


def label_components(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node from 0 to ``num_nodes`` - 1 with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots
