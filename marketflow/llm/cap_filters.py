"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds a threshold. Similar vectors tend
to pass the same filters; unrelated ones rarely do, given enough directions. A product code represents billions of
directions implicitly: the rotated space is split into subspaces, each with a few hundred random unit codewords, and a
direction is one codeword per subspace. Its inner product is a sum over subspaces, so matching directions can be
enumerated without an exhaustive search.
"""

from math import ceil, log, sqrt

import numpy as np

from marketflow.llm.words import mix_hashes

_CODEWORDS_PER_SUBCODE = 256
_MIN_SUBCODE_DIM = 16
_CALIBRATION_PAIRS = 2000


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


class ProductCode:
    """A product code with at least ``directions`` filters for ``length``-dimensional vectors, deterministic per seed."""

    def __init__(self, length: int, directions: int, seed: list[int]):
        rng = np.random.default_rng(seed)
        n_subcodes = max(2, ceil(log(directions, _CODEWORDS_PER_SUBCODE)))
        sub_dim = max(_MIN_SUBCODE_DIM, ceil(length / n_subcodes))
        self.dimension = n_subcodes * sub_dim
        self.words = _l2_normalize(
            rng.standard_normal(
                (n_subcodes, ceil(directions ** (1 / n_subcodes)), sub_dim)
            )
        ) / sqrt(n_subcodes)
        self._signs = rng.choice([-1.0, 1.0], (3, self.dimension))

    def part_scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return inner products indexed by (subspace, vector, codeword).

        Sign flips and Hartley transforms apply the rotation without a dense matrix.
        """
        rotated = np.pad(vectors, [(0, 0), (0, self.dimension - vectors.shape[1])])
        for signs in self._signs:
            spectrum = np.fft.fft(rotated * signs, norm="ortho")
            rotated = spectrum.real - spectrum.imag
        return rotated.reshape(len(vectors), len(self.words), -1).swapaxes(
            0, 1
        ) @ self.words.swapaxes(1, 2)

    def decode(
        self, vectors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (vector, direction) index pairs whose inner product is at least ``threshold``.

        A codeword prefix is pruned if the best codewords in the remaining subspaces cannot bring it to the threshold,
        so every surviving prefix yields a result.
        """
        scores = self.part_scores(vectors)
        score_gaps = scores.max(axis=2, keepdims=True) - scores
        slack = scores.max(axis=2).sum(axis=0) - threshold
        rows = np.flatnonzero(slack >= 0)
        slack = slack[rows]
        directions = np.zeros(len(rows), np.int64)
        for gap in score_gaps:
            prefix_idx, codeword_idx = np.nonzero(gap[rows] <= slack[:, None])
            rows = rows[prefix_idx]
            directions = directions[prefix_idx] * gap.shape[1] + codeword_idx
            slack = slack[prefix_idx] - gap[rows, codeword_idx]
        return rows, directions


class CapFilters:
    """Independent product codes, sized so vectors with similarity ``cosine`` collide with probability ``recall``.

    Rotations are random, so all such pairs are equally likely to share a filter and the probability can be estimated
    from random pairs. The threshold is calibrated so a third of vectors reach it per code, keeping filter lists short.
    """

    def __init__(
        self, length: int, directions: int, cosine: float, recall: float, seed: int
    ):
        code = ProductCode(length, directions, [seed, 0])
        rng = np.random.default_rng(seed)
        vectors, noise = _l2_normalize(
            rng.standard_normal((2, _CALIBRATION_PAIRS, code.dimension))
        )
        orthogonal = _l2_normalize(
            noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
        )
        neighbours = cosine * vectors + sqrt(1 - cosine**2) * orthogonal
        self.threshold = round(
            float(
                np.quantile(code.part_scores(vectors).max(axis=2).sum(axis=0), 2 / 3)
            ),
            4,
        )
        left, right = (
            set(zip(*code.decode(side, self.threshold), strict=True))
            for side in (vectors, neighbours)
        )
        collision_rate = (
            max(1, len({row for row, _ in left & right})) / _CALIBRATION_PAIRS
        )
        n_codes = ceil(log(1 - recall) / log(1 - collision_rate))
        self.codes = [
            ProductCode(length, directions, [seed, code_idx])
            for code_idx in range(1, n_codes + 1)
        ]

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of matching filters per vector and their 64-bit ids, ordered by vector."""
        unit_vectors = _l2_normalize(vectors)
        rows = []
        filter_ids = []
        for code_idx, code in enumerate(self.codes):
            matched_rows, directions = code.decode(unit_vectors, self.threshold)
            rows.append(matched_rows)
            filter_ids.append(
                mix_hashes(directions.view(np.uint64)) + np.uint64(code_idx)
            )
        rows = np.concatenate(rows)
        return np.bincount(rows, minlength=len(vectors)), np.concatenate(filter_ids)[
            np.argsort(rows)
        ].view(np.int64)
