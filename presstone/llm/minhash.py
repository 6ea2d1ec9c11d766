"""Word shingling, MinHash signatures, Bayesian pruning and exact Jaccard similarity in NumPy."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from presstone.llm.batches import find_run_offsets
from presstone.llm.words import WordSplitter, mix64

_SHINGLES_PER_BATCH = 1_024
_COLUMNS_PER_BATCH = 2_048


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for linking texts whose word shingles reach a Jaccard similarity of ``threshold``.

    Pairs that match on any of ``bands`` LSH bands of ``band_values`` MinHash values are candidates.
    Their values are compared ``step`` at a time, and a pair is pruned once its probability of
    reaching the threshold falls below ``tolerance``. The default false negative rate is about 1 in
    100,000 exactly at the threshold and under 1 in 10,000,000 at 0.85, with no false positives.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    step: int = 32
    tolerance: float = 1e-6

    @property
    def values(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_values

    def least_matches(self, num_compared: int) -> int:
        """Return the minimum matches among ``num_compared`` values for a pair to avoid pruning.

        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior for the
        similarity. Its mass above the threshold is P(X <= m) for X ~ Binomial(n + 1, threshold).
        """
        trials = num_compared + 1
        rate = self.threshold
        posterior = 0.0
        for matches in range(num_compared):
            sequence_prob = rate**matches * (1 - rate) ** (trials - matches)
            posterior += math.comb(trials, matches) * sequence_prob
            if posterior >= self.tolerance:
                return matches
        return num_compared


def shingles(
    splitter: WordSplitter, texts: Sequence[str], width: int
) -> list[np.ndarray]:
    """Hash each text's word n-grams to 64 bits. A text of 1 to ``width`` words has one shingle."""
    words = splitter.words(texts)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    hashes_by_width = [np.zeros(len(words.hashes), np.uint64)]
    for offset in range(width):
        hashes_by_width.append(
            mix64(hashes_by_width[-1] + padded[offset : offset + len(words.hashes)])
        )
    return [
        hashes_by_width[min(width, stop - start)][
            start : min(stop, max(start + 1, stop - width + 1))
        ]
        for start, stop in zip(words.bounds, words.bounds[1:])
    ]


def compute_signatures(
    shingle_lists: Sequence[np.ndarray], num_permutations: int
) -> np.ndarray:
    """Return one MinHash signature row per text, keeping 16 bits of each permutation's minimum."""
    multipliers = (
        mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.full(
        (len(shingle_lists), num_permutations), np.iinfo(np.uint32).max, np.uint32
    )
    for row, hashes in zip(min_hashes, shingle_lists):
        hashes32 = hashes.astype(np.uint32) | 1
        for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
            permuted = (
                multipliers[:, None] * hashes32[start : start + _SHINGLES_PER_BATCH]
            )
            np.minimum(row, permuted.min(axis=1), out=row)
    return (min_hashes >> 1).astype(np.uint16)


def compute_band_keys(signatures: np.ndarray, config: MinHashConfig) -> np.ndarray:
    """Hash each signature's bands to keys, with one row per band and one column per signature."""
    keys = np.zeros((config.bands, len(signatures)), np.uint64)
    for offset in range(config.band_values):
        keys = mix64(keys + signatures[:, offset :: config.band_values].T)
    return keys


def filter_candidate_pairs(
    signatures: np.ndarray, pairs: np.ndarray, config: MinHashConfig
) -> np.ndarray:
    """Prune pairs unlikely to reach the threshold. Each column of ``pairs`` is two row indices."""
    matches = np.zeros(pairs.shape[1], np.int64)
    for start in range(0, config.values, config.step):
        chunk = signatures[:, start : start + config.step]
        matches += (chunk[pairs[0]] == chunk[pairs[1]]).sum(axis=1)
        is_candidate = matches >= config.least_matches(start + chunk.shape[1])
        pairs = pairs[:, is_candidate]
        matches = matches[is_candidate]
    return pairs


def meets_jaccard_threshold(
    shingle_lists: Sequence[np.ndarray], threshold: float
) -> np.ndarray:
    """Return a boolean matrix of text pairs whose exact Jaccard similarity meets the threshold."""
    sets = [np.sort(hashes) for hashes in shingle_lists]
    sets = [hashes[find_run_offsets(hashes)[:-1]] for hashes in sets]
    sizes = np.array([len(hashes) for hashes in sets], np.int32)
    hashes = np.concatenate(sets)
    order = np.argsort(hashes, kind="stable")
    doc_freqs = np.diff(find_run_offsets(hashes[order]))
    # Intersection sizes are the text-by-shingle matrix times its transpose. Shingles that occur in
    # only one text contribute nothing, so they are dropped.
    text_ids = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    text_ids = text_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    columns = np.repeat(
        np.arange(np.count_nonzero(doc_freqs > 1), dtype=np.int32),
        doc_freqs[doc_freqs > 1],
    )
    intersections = np.zeros((len(sets), len(sets)), np.int32)
    batch_offsets = find_run_offsets(columns // _COLUMNS_PER_BATCH)
    for start, stop in zip(batch_offsets, batch_offsets[1:]):
        incidence = np.zeros(
            (len(sets), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[text_ids[start:stop], columns[start:stop] - columns[start]] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections / (sizes[:, None] + sizes - intersections) >= threshold
