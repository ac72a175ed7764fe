"""Vectorised routines for passage deduplication: sampling suffixes and comparing them once sorted.

A window is ``min_words`` consecutive words. Its minimiser is the ``head``-word n-gram in it with the smallest hash,
and the suffix that starts there is sampled. Equal windows select the same offset, so the sampled suffixes find every
duplicate. Bit ``a`` of a suffix's bitmask represents the window that starts ``a`` words to its left.
"""

import numpy as np
import pyarrow as pa

from cytoloom.llm.words import Words, ngram_hashes, mix64, ranges

WORD_BYTES = 4


class SparseSuffixes:
    """Suffix sampling and matching for a given ``min_words``. A window is a head plus ``reach`` context words."""

    def __init__(self, min_words: int):
        if min_words < 2:
            raise ValueError("A passage has at least two words.")
        self.min_words = min_words
        self.reach = min(2 * min_words // 3, 31)
        self.head = min_words - self.reach

    def choose(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample suffixes at minimiser positions and return their word indices, head hashes and window bitmasks."""
        heads = ngram_hashes(words.hashes(), self.head)
        min_hash = heads
        offset = np.zeros(len(heads), np.uint8)
        span = 1
        while span <= self.reach:
            step = min(span, self.reach + 1 - span)
            offset = np.where(
                min_hash[step:] < min_hash[:-step], offset[step:] + step, offset[:-step]
            )
            min_hash = np.minimum(min_hash[step:], min_hash[:-step])
            span = span + step
        window_starts = ranges(
            words.bounds[:-1], np.maximum(words.counts - self.min_words + 1, 0)
        )
        offset = offset[window_starts].astype(np.int64)
        run_starts = np.flatnonzero(np.diff(window_starts + offset, prepend=-1))
        suffix_starts = window_starts[run_starts] + offset[run_starts]
        return (
            suffix_starts,
            heads[suffix_starts].view(np.int64),
            np.bitwise_or.reduceat(1 << offset, run_starts),
        )

    def surroundings(
        self, words: Words, suffix_starts: np.ndarray, masks: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Return 32-bit hashes of each head's left and right context, nearest word first, zero outside its windows."""
        hashes = words.hashes().astype(np.uint32)
        steps = np.arange(self.reach)
        left = hashes.take(suffix_starts[:, None] - 1 - steps, mode="clip")
        right = hashes.take(suffix_starts[:, None] + self.head + steps, mode="clip")
        left[masks[:, None] >> (steps + 1) == 0] = 0
        right[masks[:, None] & ((1 << (self.reach - steps)) - 1) == 0] = 0
        return self._to_binary(left), self._to_binary(right)

    def compare(
        self, suffixes: pa.RecordBatch, is_group_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bitmasks of the windows that are duplicated in their group, and of those with an earlier occurrence.

        Suffixes in a group must share a head and be sorted by right context. The longest common prefix (LCP) of
        adjacent suffixes identifies runs with enough matching right context. Within a run, the match is extended to
        the left one word at a time.
        """
        left = self._from_binary(suffixes["left"])
        right = self._from_binary(suffixes["right"])
        mismatch = right != np.roll(right, 1, axis=0)
        lcp = np.where(
            is_group_start,
            -1,
            np.where(mismatch.any(axis=1), mismatch.argmax(axis=1), self.reach),
        )
        masks = suffixes["windows"].to_numpy()
        ranks = _dense_ranks(suffixes, ["place", "text_hash", "position"])

        repeated, later = np.zeros((2, len(suffixes)), np.int64)
        left_hash = np.zeros(len(suffixes), np.uint64)
        for extent in range(self.reach + 1):
            if extent:
                left_hash = mix64(left_hash + left[:, extent - 1])
            row_idx = np.flatnonzero(masks >> extent & 1)
            run_ids = np.cumsum(lcp < self.reach - extent)[row_idx]
            window_keys, match_ids = np.unique(
                mix64(run_ids << 32) ^ left_hash[row_idx], return_inverse=True
            )
            min_rank = np.full(len(window_keys), len(suffixes))
            max_rank = np.zeros(len(window_keys), np.int64)
            np.minimum.at(min_rank, match_ids, ranks[row_idx])
            np.maximum.at(max_rank, match_ids, ranks[row_idx])
            repeated[row_idx[min_rank[match_ids] < max_rank[match_ids]]] |= 1 << extent
            later[row_idx[min_rank[match_ids] < ranks[row_idx]]] |= 1 << extent
        return repeated, later

    def covered(
        self, n_words: int, suffix_starts: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        """Return a boolean array marking the words covered by any window in ``masks``."""
        suffix_idx, extent = np.nonzero(masks[:, None] >> np.arange(self.reach + 1) & 1)
        n_started = np.cumsum(
            np.bincount(suffix_starts[suffix_idx] - extent, minlength=n_words)
        )
        return (
            n_started
            > np.concatenate([np.zeros(self.min_words, np.int64), n_started])[:n_words]
        )

    def _to_binary(self, hashes: np.ndarray) -> pa.Array:
        fixed = pa.Array.from_buffers(
            pa.binary(WORD_BYTES * self.reach),
            len(hashes),
            [None, pa.py_buffer(hashes)],
        )
        return fixed.cast(pa.binary())

    def _from_binary(self, column: pa.Array) -> np.ndarray:
        fixed = column.cast(pa.binary(WORD_BYTES * self.reach))
        return np.ndarray((len(column), self.reach), np.uint32, fixed.buffers()[1])


def _dense_ranks(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Return each row's zero-based dense rank, ordered by the integer columns in ``keys``."""
    columns = np.array([batch[key].to_numpy() for key in reversed(keys)])
    order = np.lexsort(columns)
    ranks = np.zeros(len(batch), np.int64)
    ranks[order[1:]] = np.cumsum(np.diff(columns[:, order]).any(axis=0))
    return ranks
