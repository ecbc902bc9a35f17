"""Vectorized word splitting and hashing for text columns, avoiding a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Padding after each text, so an 8-byte read from the start of any word stays in bounds.
_TEXT_SEPARATOR = "\n" * 8
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def not_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, tab, LF, VT, FF or CR)."""
    return (data != 32) & (data - np.uint8(9) > 4)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    ``data`` holds the UTF-8 texts, each padded with line feeds. Text ``i`` starts at ``offsets[i]``
    and its words are the slice ``bounds[i]:bounds[i + 1]`` of ``starts`` and ``lengths``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, vectorized across words in 8-byte blocks."""
        blocks = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,))

        def mix_block(
            state: np.ndarray, starts: np.ndarray, remaining: np.ndarray
        ) -> np.ndarray:
            return mix64(
                state ^ (blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)])
            )

        hashes = mix_block(
            self.lengths.astype(np.uint64) * _GOLDEN_RATIO_64, self.starts, self.lengths
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            hashes[pending] = mix_block(
                hashes[pending], self.starts[pending] + offset, remaining
            )
            pending = pending[remaining > 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spelled(pending)), np.uint64
        )
        return hashes

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at ``indices``."""
        data = memoryview(self.data)
        spans = zip(self.starts[indices].tolist(), self.lengths[indices].tolist())
        return [data[start : start + length].tobytes() for start, length in spans]


def split_words(
    texts: pa.Array,
    fold_case: bool = False,
    in_word: Callable[[np.ndarray], np.ndarray] = not_white_space,
) -> Words:
    """Split texts into runs of ``in_word`` bytes. ``fold_case`` lowercases A-Z; null has no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    empty = pa.scalar("", texts.type)
    separator = pa.scalar(_TEXT_SEPARATOR, texts.type)
    padded = pc.binary_join_element_wise(texts, empty, separator)
    if fold_case:
        # Must run after the copy above: ``ascii_lower`` corrupts a sliced array that was cast.
        padded = pc.ascii_lower(padded)
    offsets = np.frombuffer(padded.buffers()[1], np.int64, len(texts) + 1)
    data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
    edges = np.flatnonzero(np.diff(in_word(data), prepend=False))
    starts = edges[::2].copy()
    return Words(
        data, offsets, starts, edges[1::2] - starts, np.searchsorted(starts, offsets)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * _GOLDEN_RATIO_64 + second)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every complete sliding window of ``window_size`` words."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)
