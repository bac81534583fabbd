"""Multiprobe cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each vector is rotated by three rounds of random sign flips and a fast Hadamard transform. Its hash is the nearest
vertex of the cross-polytope: the index and sign of its largest absolute coordinate. Each table combines several such
hashes into a bucket key.
"""

import math

import numpy as np

ROTATION_ROUNDS = 3
# Below this size there are too few distinct rotations to approximate a random rotation.
MIN_ROTATION_SIZE = 64
CANDIDATE_VERTICES = 4
VALUES_PER_BATCH = 1 << 18
CALIBRATION_PAIRS = 2000


def hadamard_transform(values: np.ndarray) -> None:
    """Apply the unscaled Walsh-Hadamard transform along the first axis of a contiguous array, in place."""
    stride = len(values) // 2
    while stride:
        pairs = values.reshape(len(values) // (2 * stride), 2, -1)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        stride //= 2


def _rotation_size(dimensions: int) -> int:
    return max(1 << (dimensions - 1).bit_length(), MIN_ROTATION_SIZE)


class CrossPolytopeHash:
    """LSH with `tables` independent tables, each combining `polytopes` hashes and probing `probes` buckets."""

    def __init__(
        self, dimensions: int, tables: int, polytopes: int, probes: int, seed: int
    ):
        self.dimensions = dimensions
        self.tables = tables
        self.polytopes = polytopes
        self.probes = min(probes, 1 + polytopes * (CANDIDATE_VERTICES - 1))
        self._size = _rotation_size(dimensions)
        rng = np.random.default_rng(seed)
        self._signs = rng.choice(
            np.float32([-1, 1]), (ROTATION_ROUNDS, self._size, tables * polytopes, 1)
        )
        self._multipliers = (
            rng.integers(2**63, size=(polytopes, 1), dtype=np.uint64) * 2 + 1
        )

    @classmethod
    def tuned(
        cls,
        dimensions: int,
        num_rows: int,
        cosine: float,
        miss_rate: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytopeHash":
        """Build a hash with far more buckets than `num_rows` and enough tables to meet `miss_rate` at `cosine`.

        The per-table collision probability depends only on the angle, so it is estimated from random vector pairs.
        """
        size = _rotation_size(dimensions)
        polytopes = max(math.ceil(math.log(4 * probes * max(num_rows, 1), 2 * size)), 2)
        left, noise = np.random.default_rng(seed).standard_normal(
            (2, CALIBRATION_PAIRS, size)
        )
        left /= np.linalg.norm(left, axis=1, keepdims=True)
        noise -= left * np.vecdot(left, noise)[:, None]
        right = cosine * left + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(
            noise, axis=1, keepdims=True
        )
        trial_hash = cls(size, 1, polytopes, probes, seed)
        left_sigs = trial_hash.signatures(left)[:, 0]
        right_sigs = trial_hash.signatures(right)[:, 0]
        collisions = np.count_nonzero(
            probes_bucket(left_sigs, right_sigs) | probes_bucket(right_sigs, left_sigs)
        )
        tables = math.ceil(
            math.log(miss_rate)
            / math.log1p(-(collisions + 1) / (CALIBRATION_PAIRS + 2))
        )
        return cls(dimensions, tables, polytopes, probes, seed)

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys with shape (vectors, tables, probes). The first probe is the vector's own bucket."""
        step = max(VALUES_PER_BATCH // self._signs[0].size, 1)
        return np.concatenate(
            [
                self._probe(vectors[start : start + step])
                for start in range(0, len(vectors), step)
            ]
        )

    def _rotate(self, vectors: np.ndarray) -> np.ndarray:
        rotated = np.zeros(
            (self._size, self.tables * self.polytopes, len(vectors)), np.float32
        )
        rotated[: self.dimensions] = vectors.T[:, None]
        for signs in self._signs:
            rotated *= signs
            hadamard_transform(rotated)
        return rotated.T.reshape(-1, self._size)

    def _probe(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the probe sequence. Each extra probe replaces one polytope's vertex, smallest score gap first."""
        rotated = self._rotate(vectors)
        row_indices = np.arange(len(rotated))
        magnitudes = np.abs(rotated)
        vertices, scores = [], []
        for _ in range(CANDIDATE_VERTICES):
            axis = magnitudes.argmax(axis=1)
            vertices.append(2 * axis + (rotated[row_indices, axis] < 0))
            scores.append(magnitudes[row_indices, axis])
            magnitudes[row_indices, axis] = -1
        shape = (len(vectors), self.tables, self.polytopes, CANDIDATE_VERTICES)
        terms = (
            np.stack(vertices, axis=1).reshape(shape).astype(np.uint64)
            * self._multipliers
        )
        scores = np.stack(scores, axis=1).reshape(shape)

        primary_bucket = terms[..., 0].sum(axis=2, keepdims=True)
        deltas = (terms[..., 1:] - terms[..., :1]).reshape(*shape[:2], -1)
        gaps = (scores[..., :1] - scores[..., 1:]).reshape(*shape[:2], -1)
        probe_deltas = np.take_along_axis(
            deltas, np.argsort(gaps, kind="stable")[..., : self.probes - 1], axis=2
        )
        return np.concatenate(
            [primary_bucket, primary_bucket + probe_deltas], axis=2
        ).view(np.int64)


def probes_bucket(probing: np.ndarray, indexed: np.ndarray) -> np.ndarray:
    """For each pair of signatures in one table, return whether `probing` includes the primary bucket of `indexed`."""
    return (probing == indexed[:, :1]).any(axis=1)
