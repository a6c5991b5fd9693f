"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance")."""

import numpy as np

_ROTATION_STEPS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the fast orthonormal Walsh-Hadamard transform to each column. Column length must be a power of two."""
    result, stride = np.array(columns, order="C"), 1
    while stride < len(result):
        upper, lower = result.reshape(len(result) // (2 * stride), 2, -1).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
        stride *= 2
    return result / len(result) ** 0.5


class CrossPolytopeHash:
    """Cross-polytope LSH with ``tables`` independent hash tables of roughly ``buckets`` buckets each.

    Each hash applies a pseudo-random rotation to a unit vector (three rounds of sign flips and Hadamard
    transforms) and selects the nearest signed axis. Multiple rotations are combined if one has too few axes.

    Vectors are mapped onto the unit sphere by inverse stereographic projection around ``centre``, with distance
    ``radius`` mapping to the equator. Unlike L2 normalization, this separates vectors that differ only in magnitude.
    """

    def __init__(
        self, centre: np.ndarray, radius: float, tables: int, buckets: float, seed: int
    ):
        self._centre, self._radius = centre, radius
        self._dimension = 1 << len(centre).bit_length()
        self._axes, self.buckets = [], 1
        while not self._axes or buckets >= 2 * self.buckets:
            self._axes.append(
                int(np.clip(buckets / self.buckets // 2, 1, self._dimension))
            )
            self.buckets *= 2 * self._axes[-1]
        shape = (tables, len(self._axes), _ROTATION_STEPS, self._dimension, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def probes(self, vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return the ``num_probes`` nearest bucket ids per vector and table, starting with the vector's own bucket.

        Bucket ids are unique across tables.
        """
        points = self._on_sphere(vectors)
        buckets_by_table = [
            self._nearest_buckets(points, signs, num_probes) for signs in self._signs
        ]
        return (
            np.stack(buckets_by_table, axis=1)
            + self.buckets * np.arange(len(buckets_by_table))[:, None]
        )

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        scaled = ((vectors - self._centre) / self._radius).T
        squared_norms = (scaled**2).sum(axis=0)
        points = np.zeros((self._dimension, len(vectors)), np.float32)
        points[: len(scaled)], points[-1] = 2 * scaled / (squared_norms + 1), 1 - 2 / (
            squared_norms + 1
        )
        return points

    def _nearest_buckets(
        self, points: np.ndarray, signs: np.ndarray, num_probes: int
    ) -> np.ndarray:
        """Return each point's top buckets (one signed axis per rotation), ranked by summed projection on those axes."""
        buckets = np.zeros((points.shape[1], 1), np.int64)
        scores = np.zeros((points.shape[1], 1), np.float32)
        for num_axes, flips in zip(self._axes, signs):
            rotated = points
            for flip in flips:
                rotated = hadamard_transform(rotated * flip)
            projections = np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
            combined = (scores[:, :, None] + projections[:, None, :]).reshape(
                len(projections), -1
            )
            best = (
                combined.argmax(axis=1)[:, None]
                if num_probes == 1
                else np.argsort(-combined, kind="stable")[:, :num_probes]
            )
            scores = np.take_along_axis(combined, best, axis=1)
            buckets = np.take_along_axis(
                buckets, best // (2 * num_axes), axis=1
            ) * 2 * num_axes + best % (2 * num_axes)
        return buckets
