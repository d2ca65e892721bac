"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020), vectorized over a batch of texts.

Each element has a (weight, rank) quadrant in which darts follow a Poisson process with one dart per unit square.
Darts are derived from hashes, so they are identical for all texts. A dart hits an element of weight w if it lies
below w. Each dart maps to a signature coordinate, and the signature stores the lowest-ranked hit per coordinate. The
probability that two texts match in a coordinate then equals their weighted Jaccard similarity. Only the lowest ranks
need to be sampled, so k coordinates cost about ``k ln k`` darts plus one per element, rather than k hashes per element.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyframe.llm.batches import (
    NgramHasher,
    EncodedWords,
    expand_runs,
    lengths_to_offsets,
    splitmix64,
    split_by_budget,
)

# Lookup table from 16 random bits to the number of darts in a unit square, which is Poisson with mean 1.
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])
_DART_COUNT_LUT = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)

# Odd multipliers that decorrelate the hashes of an element's rows, columns and darts.
_ROW_STEP, _COLUMN_STEP, _DART_STEP = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
)

_EMPTY_DART = np.iinfo(np.uint64).max
_LOW_16_BITS = np.uint64(0xFFFF)

# Sized so that a batch of darts fits in the CPU cache.
_DART_BATCH_SIZE = 30_000


@dataclass(frozen=True)
class WeightedSets:
    """A batch of non-empty sets, stored as flat arrays of each set's distinct ``elements`` and ``weights`` (>= 1)."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_words: int) -> WeightedSets:
        """Build a weighted shingle set for each text.

        A shingle that occurs n times has weight ``1 + ln n``, so that a repeated line does not dominate. A text that
        is empty or shorter than ``shingle_words`` is treated as a single shingle.
        """
        words = EncodedWords.of(texts)
        shingle_counts = np.maximum(words.counts - shingle_words + 1, 1)
        text_idx, position = expand_runs(shingle_counts)
        starts = words.offsets[text_idx] + position
        hashes = NgramHasher(words).between(
            starts, np.minimum(starts + shingle_words, words.offsets[text_idx + 1])
        )
        shingle_offsets = lengths_to_offsets(shingle_counts)
        for start, stop in zip(shingle_offsets.tolist(), shingle_offsets[1:].tolist()):
            hashes[start:stop].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[shingle_offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts[:-1]],
            1 + np.log(np.diff(run_starts)),
            np.searchsorted(run_starts, shingle_offsets),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the set that each element belongs to."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @cached_property
    def norms(self) -> np.ndarray:
        """The total weight (L1 norm) of each set."""
        return np.add.reduceat(self.weights, self.offsets[:-1])


def compute_signatures(
    sets: WeightedSets, signature_size: int, seed: int = 0
) -> np.ndarray:
    """Return the DartMinHash signature of each set as a row of ``signature_size`` dart fingerprints."""
    signatures = np.full((len(sets), signature_size), _EMPTY_DART, np.uint64)
    # Enough darts to fill every coordinate for about 7 in 8 sets. The rest continue with higher ranks in later rounds.
    expected_darts = signature_size * (math.log(signature_size) + 2)
    ranks_per_round = np.ceil(expected_darts / sets.norms).astype(np.int64)
    pending = np.arange(len(sets))
    completed_rounds = 0
    while len(pending):
        for start, stop in split_by_budget(
            sets.sizes[pending] * ranks_per_round[pending], _DART_BATCH_SIZE
        ):
            set_indices = pending[start:stop]
            rank_counts = ranks_per_round[set_indices]
            set_idx, dart_hash, rank = _sample_darts(
                sets, set_indices, rank_counts * completed_rounds, rank_counts, seed
            )
            coordinate = ((dart_hash >> np.uint64(16)) & _LOW_16_BITS).view(
                np.int64
            ) * signature_size >> 16
            # The upper bits of a dart's hash are the fractional part of its rank. Prefixing the integer rank gives
            # a value that serves as both sort key and identifier.
            fingerprint = (rank << np.uint64(40)) | (dart_hash >> np.uint64(24))
            np.minimum.at(
                signatures.reshape(-1),
                set_idx * signature_size + coordinate,
                fingerprint,
            )
        pending = pending[(signatures[pending] == _EMPTY_DART).any(axis=1)]
        completed_rounds += 1
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a 64-bit LSH key per band of each signature. Each dart maps to one coordinate, so no band id is needed."""
    return (
        splitmix64(signatures)
        .reshape(len(signatures), n_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def _sample_darts(
    sets: WeightedSets,
    set_indices: np.ndarray,
    start_ranks: np.ndarray,
    rank_counts: np.ndarray,
    seed: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, hash and integer rank of each dart that hits the selected sets in the given rank ranges."""
    batch_idx, position = expand_runs(sets.sizes[set_indices])
    element_idx = sets.offsets[set_indices][batch_idx] + position

    # Split each element's region into rows of unit height. The top row may be only partially covered.
    repeat_idx, height = expand_runs(
        np.ceil(sets.weights[element_idx]).astype(np.int64)
    )
    batch_idx = batch_idx[repeat_idx]
    element_idx = element_idx[repeat_idx]
    row_hash = splitmix64(
        sets.elements[element_idx]
        + (height + (seed << 32) + 1).view(np.uint64) * _ROW_STEP
    )
    row_coverage = (
        np.minimum(sets.weights[element_idx] - height, 1) * (1 << 16)
    ).astype(np.uint64)

    row_idx, rank = expand_runs(rank_counts[batch_idx])
    rank = (rank + start_ranks[batch_idx][row_idx]).view(np.uint64)
    cell_hash = splitmix64(row_hash[row_idx] + rank * _COLUMN_STEP)

    cell_idx, dart_idx = expand_runs(
        _DART_COUNT_LUT[(cell_hash & _LOW_16_BITS).view(np.int64)]
    )
    dart_hash = splitmix64(
        cell_hash[cell_idx] + (dart_idx + 1).view(np.uint64) * _DART_STEP
    )
    row_idx = row_idx[cell_idx]
    is_hit = (dart_hash & _LOW_16_BITS) < row_coverage[row_idx]
    return (
        set_indices[batch_idx][row_idx[is_hit]],
        dart_hash[is_hit],
        rank[cell_idx[is_hit]],
    )
