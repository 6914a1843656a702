"""Spherical-cap filters whose directions are the codewords of random product codes.

Each code splits the rotated space into three blocks, each with a small codebook of random subwords.
A filter direction concatenates one subword per block, so millions of directions need only a few hundred
dot products, and list decoding finds the filters a vector matches without enumerating the rest.
"""

import math
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np

from tillhouse.llm.arrays import mix64

BLOCKS = 3
# Expected number of filters a vector matches per code, and the number of filters allocated per such entry.
FILTERS_PER_CODE = 1
FILTERS_PER_ENTRY = 64
# Shorter vectors are zero-padded, because subwords in a low-dimensional block would be too similar.
MIN_DIMENSIONS = 64

_TRIAL_PAIRS = 1000


@dataclass(frozen=True)
class CapFilters:
    """Filters built from ``codes`` independent product codes, each with ``subwords`` subwords per block."""

    subwords: int
    codes: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int = 0
    ) -> "CapFilters":
        """Size the filters so that unrelated vectors rarely collide and pairs at ``min_cosine`` reach ``recall``.

        The collision probability of a single code is estimated from random pairs at that similarity.
        """
        if not (0 < min_cosine <= 1 and 0 < recall < 1):
            raise ValueError(
                "The cosine must be above 0 and at most 1, and the recall between 0 and 1"
            )
        subwords = math.ceil(
            (max(num_vectors, 32) * FILTERS_PER_CODE * FILTERS_PER_ENTRY)
            ** (1 / BLOCKS)
        )
        single_code = cls(subwords, 1, seed)

        left, noise = np.random.default_rng(seed).standard_normal(
            (2, _TRIAL_PAIRS, MIN_DIMENSIONS)
        )
        left = normalize_rows(left)
        orthogonal = normalize_rows(
            noise - (noise * left).sum(axis=1, keepdims=True) * left
        )
        right = min_cosine * left + math.sqrt(1 - min_cosine**2) * orthogonal
        collisions = set(zip(*single_code.decode(left))) & set(
            zip(*single_code.decode(right))
        )
        hit_rate = (len({pair for pair, _ in collisions}) + 1) / (_TRIAL_PAIRS + 2)
        return replace(
            single_code, codes=math.ceil(math.log(1 - recall) / math.log(1 - hit_rate))
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter ids of all matches for unit vectors of equal dimension.

        A vector that matches no filter in a code is assigned to that code's highest-scoring filter.
        """
        dimensions = unit_vectors.shape[1]
        num_directions = self.subwords**BLOCKS
        threshold = _cap_threshold(
            FILTERS_PER_CODE / num_directions, max(dimensions, MIN_DIMENSIONS)
        )
        row_indices, filter_ids = [], []
        for code in range(self.codes):
            rows, codewords = list_decode(
                self.block_scores(unit_vectors, code), threshold
            )
            row_indices.append(rows)
            filter_ids.append(
                mix64((codewords + code * num_directions).astype(np.uint64))
                + np.uint64(dimensions)
            )
        return np.concatenate(row_indices), np.concatenate(filter_ids).view(np.int64)

    def block_scores(self, unit_vectors: np.ndarray, code: int) -> list[np.ndarray]:
        """Return, for each block of a code, the dot products of every vector with its equal-norm subwords."""
        dimensions = max(unit_vectors.shape[1], MIN_DIMENSIONS)
        padded = np.pad(unit_vectors, [(0, 0), (0, dimensions - unit_vectors.shape[1])])
        rng = np.random.default_rng([self.seed, code, dimensions])
        # Rotate with random sign flips and a Hartley transform to spread each vector's norm evenly across blocks.
        spectrum = np.fft.fft(padded * rng.choice([-1, 1], dimensions), norm="ortho")
        rotated = (spectrum.real - spectrum.imag)[:, rng.permutation(dimensions)]
        blocks = np.array_split(rotated, BLOCKS, axis=1)
        codebooks = (
            normalize_rows(rng.standard_normal((self.subwords, block.shape[1])))
            for block in blocks
        )
        return [
            math.sqrt(block.shape[1]) * block @ codebook.T
            for block, codebook in zip(blocks, codebooks)
        ]


def list_decode(
    scores: list[np.ndarray], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and codewords whose summed block scores reach ``threshold``, or the row's maximum if lower.

    A codeword prefix is pruned as soon as the best remaining subwords cannot bring it to that score.
    """
    max_scores = np.array([block.max(axis=1) for block in scores])
    rows = np.arange(max_scores.shape[1])
    codewords = np.zeros(max_scores.shape[1], np.int64)
    slack = np.maximum(max_scores.sum(axis=0) - threshold, 0)
    for block, block_max in zip(scores, max_scores):
        remaining = slack[:, None] - (block_max[rows, None] - block[rows])
        prefix, subword = np.nonzero(remaining >= 0)
        rows = rows[prefix]
        codewords = codewords[prefix] * block.shape[1] + subword
        slack = remaining[prefix, subword]
    return rows, codewords


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, pre-scaling them to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cap_threshold(fraction: float, dimensions: int) -> float:
    """Estimate the dot product with a direction of norm ``sqrt(dimensions)`` exceeded by ``fraction`` of unit vectors."""
    z_score = NormalDist().inv_cdf(1 - fraction)
    return math.sqrt(-dimensions * math.expm1(-(z_score**2) / (dimensions - 1.5)))
