"""Vectorized word splitting and hashing that avoids allocating a Python object per word."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from presstone.llm.batches import lengths_to_offsets

_HASH_BASE = 0x9E3779B97F4A7C15


def lower_alphanumeric(character: str) -> int:
    """Return the lowercase code point of a letter, mark or number, or 0 for anything else."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def lower_letter(character: str) -> int:
    """Return the lowercase code point of a letter or mark, or 0 for anything else."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def as_written(character: str) -> int:
    """Return 0 for whitespace, otherwise the code point plus 1, preserving case and punctuation."""
    return 0 if character.isspace() else ord(character) + 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of uint64 values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class WordHashes:
    """64-bit word hashes for a batch of texts. The hashes of text i start at ``bounds[i]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    stems: list[np.ndarray]


class WordSplitter:
    """Splits texts using a function that maps each character to a code, or to 0 for a separator.

    Lookup tables grow on demand, so reuse one instance per task.
    """

    def __init__(self, char_to_code: Callable[[str], int]) -> None:
        self._rule = char_to_code
        self._codes = np.zeros(0, np.uint32)
        self._powers = self._inverse_powers = np.zeros(0, np.uint64)

    def characters(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return character codes and text offsets, padding each text with a zero on both sides."""
        code_points = np.frombuffer(
            f" {'  '.join(texts)} ".encode("utf-32-le"), np.uint32
        )
        if uncached := range(len(self._codes), int(code_points.max()) + 1):
            new_codes = np.fromiter(map(self._rule, map(chr, uncached)), np.uint32)
            self._codes = np.concatenate([self._codes, new_codes])
        return self._codes.take(code_points), lengths_to_offsets(
            [len(text) + 2 for text in texts]
        )

    def words(
        self, texts: Sequence[str], stem_lengths: Sequence[int] = ()
    ) -> WordHashes:
        """Hash each word and its prefix for each length in ``stem_lengths``."""
        codes, text_offsets = self.characters(texts)
        is_word_char = codes != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
        before_starts = boundaries[0::2]
        word_ends = boundaries[1::2]
        if len(codes) > len(self._powers):
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(len(codes) * 5 // 4, base, np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
            )
        # A word's polynomial hash is a difference of prefix sums, divided by the power at its start.
        prefix_sums = codes * self._powers[: len(codes)]
        np.cumsum(prefix_sums, out=prefix_sums)
        start_sums = prefix_sums[before_starts]
        scales = self._inverse_powers[before_starts]

        def hash_prefixes(ends: np.ndarray) -> np.ndarray:
            return mix64((prefix_sums[ends] - start_sums) * scales)

        stems = [
            hash_prefixes(np.minimum(word_ends, before_starts + length))
            for length in stem_lengths
        ]
        return WordHashes(
            hash_prefixes(word_ends),
            np.searchsorted(before_starts, text_offsets),
            stems,
        )
