"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, 2016)."""

import numpy as np

from cytoloom.llm.words import ranges

_MIN_BLOCK_DIMENSION = 8


class ProductCode:
    """An implicit set of ``n_codewords ** n_blocks`` filter directions on the unit sphere, never fully enumerated.

    The space is randomly rotated and split into ``n_blocks`` blocks, each with ``n_codewords`` random directions.
    A filter combines one codeword from each block, so its inner product with a vector is a sum of per-block terms.

    The cap height (inner product threshold) is calibrated so that 10% of vectors pass more than ``filters`` filters.
    A vector in a poorly covered region would pass few or none and miss its neighbours, so its threshold is lowered
    until it passes that many.
    """

    def __init__(
        self, dimension: int, n_blocks: int, n_codewords: int, filters: int, seed: int
    ):
        if not filters <= n_codewords**n_blocks < 2**63:
            raise ValueError(
                "The code must have at least as many directions as filters, and fewer than 2^63."
            )
        rng = np.random.default_rng([seed, dimension])
        width = max(-(-dimension // n_blocks), _MIN_BLOCK_DIMENSION)
        rotation = np.linalg.qr(
            rng.standard_normal((n_blocks * width, dimension))
        ).Q.reshape(n_blocks, width, dimension)
        self._directions = (
            _l2_normalise(rng.standard_normal((n_blocks, n_codewords, width)))
            @ rotation
        ).reshape(-1, dimension)
        self._directions /= np.sqrt(n_blocks)
        self._blocks = n_blocks
        self._words = n_codewords
        self._filters = filters
        samples = _l2_normalise(rng.standard_normal((256, dimension)))
        self.height = np.quantile(self._last_needed(self.terms(samples)), 0.9)

    def terms(self, vectors: np.ndarray) -> np.ndarray:
        """Return each codeword's contribution to a filter's inner product, indexed by (block, vector, codeword)."""
        return (
            (vectors @ self._directions.T)
            .reshape(len(vectors), self._blocks, self._words)
            .swapaxes(0, 1)
        )

    def decode(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the ids of all filters that each unit vector passes.

        Filters are built block by block, and a prefix is pruned as soon as it cannot reach the threshold even with
        the best codewords of the remaining blocks. The cost is therefore proportional to the output size.
        """
        terms = self.terms(vectors)
        thresholds = np.minimum(self.height, self._last_needed(terms)) - 1e-12
        ranked_codewords = np.argsort(-terms)
        sorted_terms = -np.sort(-terms)
        vector_idx = np.arange(len(vectors))
        filter_ids = np.zeros(len(vectors), np.int64)
        slack = sorted_terms[:, :, 0].sum(axis=0) - thresholds
        for codewords, block_terms in zip(ranked_codewords, sorted_terms):
            losses = block_terms[:, :1] - block_terms
            counts = np.count_nonzero(losses[vector_idx] <= slack[:, None], axis=1)
            vector_idx = np.repeat(vector_idx, counts)
            ranks = ranges(0, counts)
            filter_ids = (
                np.repeat(filter_ids, counts) * self._words
                + codewords[vector_idx, ranks]
            )
            slack = np.repeat(slack, counts) - losses[vector_idx, ranks]
        return np.split(
            filter_ids, np.searchsorted(vector_idx, np.arange(1, len(vectors)))
        )

    def _last_needed(self, terms: np.ndarray) -> np.ndarray:
        """Return each vector's k-th largest inner product with a filter direction, where k is ``filters``."""
        top_k = np.zeros((terms.shape[1], 1))
        for block in np.sort(terms)[:, :, -self._filters :]:
            top_k = np.sort(
                (top_k[:, :, None] + block[:, None, :]).reshape(len(top_k), -1)
            )[:, -self._filters :]
        return top_k[:, 0]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
