"""Vectorised word splitting and hashing for batches of texts, without a Python object per word."""

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

from starvault.llm.workers import SLICE_BYTES, decode

_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_CLASSIFIED_CODE_POINT = 0x1FFFF
_GAP, _LETTER, _IDEOGRAPH = range(3)


class HashedWords:
    """Hashes of the lowercased words in a batch of texts.

    A word is a run of letters, marks and digits, or a single ideograph. ``hashes`` holds one 64-bit
    hash per word; those of text ``i`` run from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        lowercased = [decode(text).lower() for text in texts]
        code_points = np.frombuffer(
            f" {' '.join(lowercased)} ".encode("utf-32-le"), "<u4"
        )
        char_classes = _build_character_class_table().take(code_points, mode="clip")
        boundaries = (
            np.flatnonzero(
                (char_classes[1:] != char_classes[:-1])
                | (char_classes[1:] == _IDEOGRAPH)
            )
            + 1
        )
        start_indices = np.flatnonzero(char_classes[boundaries])
        self._starts = boundaries[start_indices]
        self._ends = boundaries[start_indices + 1]
        self.offsets = np.searchsorted(
            self._starts, np.cumsum([1, *(len(text) + 1 for text in lowercased)])
        )
        powers, inverses = (
            _get_default_hash_powers()
            if len(code_points) <= 2 * SLICE_BYTES
            else _compute_hash_powers(len(code_points))
        )
        self._sums = np.cumsum(code_points * powers[: len(code_points)])
        self._inverses = inverses[self._starts]
        self.hashes = self._hashes_up_to(self._ends)

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Return the hash of each word's first ``length`` characters."""
        return self._hashes_up_to(np.minimum(self._ends, self._starts + length))

    def _hashes_up_to(self, ends: np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._sums[ends - 1] - self._sums[self._starts - 1]) * self._inverses
        )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _compute_hash_powers(count: int) -> tuple[np.ndarray, ...]:
    """Compute powers of the base and its inverse modulo 2**64, to derive substring hashes from prefix sums."""
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


@cache
def _get_default_hash_powers() -> tuple[np.ndarray, ...]:
    return _compute_hash_powers(2 * SLICE_BYTES)


@cache
def _build_character_class_table() -> np.ndarray:
    """Map each code point to its character class. The last entry covers the higher ideographic planes."""
    is_word_char = [
        unicodedata.category(chr(code_point))[0] in "LMN"
        for code_point in range(_MAX_CLASSIFIED_CODE_POINT + 1)
    ]
    char_classes = np.append(np.where(is_word_char, _LETTER, _GAP), _IDEOGRAPH).astype(
        np.uint8
    )
    char_classes[0x3400:0xA000] = _IDEOGRAPH
    return char_classes
