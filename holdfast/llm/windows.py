"""Sliding-window SimHash fingerprints over a word sequence, at a cost independent of the window size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from holdfast.llm.characters import WORD_SEPARATOR, TokenizedTexts
from holdfast.llm.hamming import BITS

WINDOWS_AT_ONCE = 32_768

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


class ShingleHasher:
    """Vectorized hasher for word shingles. Caches powers of the hash base between calls."""

    def __init__(self, width: int):
        self._width = width
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(self, words: TokenizedTexts) -> np.ndarray:
        """Return one hash per complete shingle, ordered by starting word."""
        num_shingles = len(words.starts) - self._width + 1
        num_chars = len(words.codes)
        if num_shingles <= 0:
            return np.empty(0, np.uint64)
        if num_chars > len(self._powers):
            self._powers = np.cumprod(np.full(num_chars, _HASH_BASE, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(num_chars, pow(_HASH_BASE, -1, 1 << BITS), np.uint64)
            )
        # Polynomial hash per word. Separators contribute zero, and the inverse power cancels the word's offset.
        terms = (words.codes - WORD_SEPARATOR) * self._powers[:num_chars]
        word_hashes = _mix_bits(
            np.add.reduceat(terms, words.starts)
            * self._inverse_powers.take(words.starts)
        )
        shingle_hashes = word_hashes[:num_shingles]
        for offset in range(1, self._width):
            shingle_hashes = (
                shingle_hashes * np.uint64(_HASH_BASE)
                + word_hashes[offset : offset + num_shingles]
            )
        return _mix_bits(shingle_hashes)


def window_fingerprints(
    hashes: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Fingerprint every window of each size, yielding chunks of (window size, first window offset, fingerprints).

    A window's per-bit counts are the difference of two prefix sums. Several counters are packed into one machine word;
    carries between adjacent counters cancel out in the subtraction.
    """
    counter_dtype = np.min_scalar_type(max(window_sizes))
    for offset in range(0, len(hashes), WINDOWS_AT_ONCE):
        chunk = hashes[offset : offset + WINDOWS_AT_ONCE + max(window_sizes) - 1]
        bits = (
            np.unpackbits(chunk.view(np.uint8))
            .astype(counter_dtype, copy=False)
            .view(np.uint64)
            .reshape(len(chunk), -1)
        )
        prefix_sums = np.zeros((len(chunk) + 1, bits.shape[1]), np.uint64)
        np.cumsum(bits, axis=0, out=prefix_sums[1:])
        for size in window_sizes:
            num_windows = min(len(chunk) - size + 1, WINDOWS_AT_ONCE)
            if num_windows > 0:
                bit_counts = (
                    prefix_sums[size : size + num_windows] - prefix_sums[:num_windows]
                ).view(counter_dtype)
                yield size, offset, np.packbits(bit_counts > size // 2).view(np.uint64)
