"""Vectorized word tokenization and hashing over batches of UTF-8 encoded text."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NOT_WHITE_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_STRIDE = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

# Limit the slice size so that intermediate arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 19
_SLICE_ROWS = 512


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices within the byte and row limits. An oversized text gets its own slice."""
    offsets = prefix_sums(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = np.searchsorted(offsets, offsets[start] + _SLICE_BYTES, "right") - 1
        stop = int(np.clip(max_stop, start + 1, start + _SLICE_ROWS))
        yield slice(start, stop)
        start = stop


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying :func:`text_slices` to their ``text`` column."""
    return (batch[chunk] for batch in batches for chunk in text_slices(batch["text"]))


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


class Words:
    """Tokenized texts, stored as spans of one buffer. Text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes], word_bytes: bytes = _NOT_WHITE_SPACE):
        """Tokenize ``texts`` with the ``word_bytes`` lookup table, which maps word bytes to 1 and delimiters to 0."""
        self.data = b" ".join([b"", *texts, b" " * 8])
        self.origins = prefix_sums([len(text) + 1 for text in texts]) + 1
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._chunks(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads() + lengths.view(np.uint64) * _STRIDE)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        chunk_idx = ranges(1, n_extra_chunks)
        chunks = self._chunks(
            self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx]
        )
        np.add.at(hashes, word_idx, mix64(chunks + mix64(chunk_idx)))
        return hashes

    def _chunks(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return sliding_windows[starts] & _LOW_BYTES[np.minimum(ends - starts, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` consecutive word hashes."""
    count = max(len(hashes) - length + 1, 0)
    ngrams = np.zeros(count, np.uint64)
    for offset in range(length):
        ngrams *= _STRIDE
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


def to_code_point_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


def prefix_sums(counts: Sequence[int]) -> np.ndarray:
    """Return the cumulative sums of ``counts`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = prefix_sums(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
