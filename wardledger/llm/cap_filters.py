"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

Each filter is a direction, and a unit vector passes it if their inner product meets a threshold.
The directions are all concatenations of one codeword per block of coordinates, so evaluating
millions of filters takes a few hundred inner products and the matches can be enumerated directly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

# In fewer dimensions, caps narrow enough to separate unrelated vectors would miss near-duplicates.
_MIN_COORDINATES = 64
_MAX_CODEWORDS = 256
_FILTERS_PER_VECTOR = 256

# Fraction of vectors that pass at least one filter per rotation. Narrower caps need more rotations,
# but wider caps let some vectors pass hundreds of filters and collide with unrelated vectors.
_PASS_RATE = 0.25

_TRIAL_PAIRS = 4000
_MIN_COLLISION_RATE = 0.05


@dataclass(frozen=True)
class CapFilters:
    """A product code, applied after each of several random rotations."""

    codewords: np.ndarray
    threshold: float
    rotations: int
    seed: int

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter IDs for every filter a row passes."""
        rows, filter_ids = [], []
        for rotation, scores in enumerate(self._block_scores(unit_vectors)):
            matched_rows, codes = list_decode(scores, self.threshold)
            rows.append(matched_rows)
            filter_ids.append(codes * self.rotations + rotation)
        return np.concatenate(rows), np.concatenate(filter_ids)

    def _block_scores(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the inner products for each rotation, with shape (blocks, rows, codewords)."""
        num_blocks, block_size, _ = self.codewords.shape
        rotated = np.pad(
            unit_vectors.astype(np.float32),
            [(0, 0), (0, num_blocks * block_size - unit_vectors.shape[1])],
        )
        rng = np.random.default_rng(self.seed)
        for _ in range(self.rotations):
            # Repeated random sign flips and Hartley transforms avoid an explicit rotation matrix.
            for signs in rng.choice(np.float32([-1, 1]), (3, num_blocks * block_size)):
                spectrum = np.fft.fft(rotated * signs, norm="ortho")
                rotated = spectrum.real - spectrum.imag
            yield rotated.reshape(-1, num_blocks, block_size).swapaxes(
                0, 1
            ) @ self.codewords


def list_decode(scores: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and codes (one codeword per block) that score at least `threshold`.

    Candidates are extended block by block and pruned as soon as the best scores of the remaining
    blocks cannot reach the threshold, so no work is spent on candidates that would fail later.
    """
    max_scores = scores.max(axis=2)
    slack = max_scores.sum(axis=0) - threshold
    rows = np.flatnonzero(slack >= 0)
    codes = np.zeros(len(rows), np.int64)
    slack = slack[rows]
    for block_scores, block_max in zip(scores, max_scores):
        remaining_slack = (slack - block_max[rows])[:, None] + block_scores[rows]
        candidates, codewords = np.nonzero(remaining_slack >= 0)
        rows = rows[candidates]
        slack = remaining_slack[candidates, codewords]
        codes = codes[candidates] * block_scores.shape[1] + codewords
    return rows, codes


def design_filters(
    dimension: int, num_vectors: int, min_cosine: float, recall: float, seed: int
) -> CapFilters:
    """Tune filters for few collisions among `num_vectors` vectors and `recall` at `min_cosine`.

    Random rotations give all pairs at `min_cosine` the same per-rotation collision probability, so
    it is estimated on random pairs and used to derive the number of rotations. More similar pairs
    collide more often.
    """
    rng = np.random.default_rng([seed, dimension])
    num_filters = _FILTERS_PER_VECTOR * max(num_vectors, 1)
    num_blocks = max(2, math.ceil(math.log(num_filters, _MAX_CODEWORDS)))
    block_size = math.ceil(max(dimension, _MIN_COORDINATES) / num_blocks)
    left, right = _generate_random_pairs(rng, num_blocks * block_size, min_cosine)
    num_codewords = math.ceil(num_filters ** (1 / num_blocks))
    while True:
        codewords = rng.normal(size=(num_blocks, block_size, num_codewords))
        codewords /= np.linalg.norm(codewords, axis=1, keepdims=True) * math.sqrt(
            num_blocks
        )
        candidate = CapFilters(codewords.astype(np.float32), 0.0, 1, seed)
        max_scores = next(candidate._block_scores(left)).max(axis=2).sum(axis=0)
        candidate = replace(
            candidate, threshold=float(np.quantile(max_scores, 1 - _PASS_RATE))
        )
        collisions = set(zip(*candidate.passed(left))) & set(
            zip(*candidate.passed(right))
        )
        collision_rate = len({row for row, _ in collisions}) / _TRIAL_PAIRS
        if collision_rate >= _MIN_COLLISION_RATE or num_codewords == 1:
            return replace(
                candidate, rotations=math.ceil(math.log(1 - recall, 1 - collision_rate))
            )
        num_codewords //= 2


def _generate_random_pairs(
    rng: np.random.Generator, dimension: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    bases, _ = np.linalg.qr(rng.normal(size=(_TRIAL_PAIRS, dimension, 2)))
    bases *= rng.choice([-1, 1], (_TRIAL_PAIRS, 1, 2))
    return bases[..., 0], bases @ [cosine, math.sqrt(1 - cosine**2)]
