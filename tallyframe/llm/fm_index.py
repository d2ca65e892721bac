"""An FM-index over the words of one shard, and matching statistics by backward search (Ohlebusch et al., 2010).

The index stores neither the text nor its suffix array. It holds the Burrows-Wheeler transform and the owner id of each
suffix in wavelet trees, plus the longest common prefix (LCP) array, used to shorten a match that cannot be extended.
Thousands of searches run in lockstep, so every operation is vectorized.
"""

from __future__ import annotations

import numpy as np

_BLOCK_BITS = 32


class WaveletTree:
    """A sequence of small integers stored as one bit vector per bit position, in wavelet matrix layout.

    Each 32-bit block shares a machine word with the count of preceding ones, so a rank query costs one memory access.
    """

    def __init__(self, values: np.ndarray, max_value: int):
        self._levels = []
        for bit in reversed(range(max(max_value, 1).bit_length())):
            is_one = (values >> bit) & 1 == 1
            blocks = np.zeros(len(values) // _BLOCK_BITS + 1, "<u4")
            packed_bits = np.packbits(is_one, bitorder="little")
            blocks.view(np.uint8)[: len(packed_bits)] = packed_bits
            popcounts = np.bitwise_count(blocks).astype(np.int64)
            self._levels.append(
                (
                    bit,
                    (np.cumsum(popcounts) - popcounts) << _BLOCK_BITS | blocks,
                    len(values) - popcounts.sum(),
                )
            )
            values = np.concatenate(
                [np.compress(~is_one, values), np.compress(is_one, values)]
            )

    def descend(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the rank of each value (its occurrences before the given position) plus a constant per-value offset."""
        for bit, blocks, n_zeros in self._levels:
            rank1 = _rank1(blocks, positions)
            positions = np.where(
                (values >> bit) & 1, n_zeros + rank1, positions - rank1
            )
        return positions

    def count_below(self, ranges: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Count the values less than ``bounds`` in each position range ``[ranges[0], ranges[1])``."""
        counts = np.zeros(len(bounds), np.int64)
        for bit, blocks, n_zeros in self._levels:
            rank1 = _rank1(blocks, ranges)
            goes_right = (bounds >> bit) & 1
            rank0 = ranges - rank1
            counts += goes_right * (rank0[1] - rank0[0])
            ranges = np.where(goes_right, n_zeros + rank1, rank0)
        return counts


class FmIndex:
    """An FM-index of concatenated passages delimited by ``offsets``. ``symbols`` and ``owners`` are zero-based ids."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray):
        # Shift symbols up by one to reserve 0 as the passage terminator.
        text = np.insert(symbols.astype(np.int32) + 1, offsets[1:], 0)
        self._size = len(text)
        max_symbol = int(text.max())
        suffix_array, ranks_by_depth = _build_suffix_array(text)
        self._transform = WaveletTree(text[suffix_array - 1], max_symbol)
        suffix_owners = np.repeat(owners.astype(np.int32), np.diff(offsets) + 1)[
            suffix_array
        ]
        self._owners = WaveletTree(suffix_owners, int(owners.max()) + 1)

        alphabet = np.arange(max_symbol + 1)
        counts = np.bincount(text)
        self._first_rows = (
            np.cumsum(counts)
            - counts
            - self._transform.descend(np.zeros_like(alphabet), alphabet)
        )

        self._common = _build_lcp_array(suffix_array, ranks_by_depth)
        self._around = np.stack(
            [_nearest_smaller(self._common, -1), _nearest_smaller(self._common, 1)]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        owner_bounds: np.ndarray,
        min_length: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match each query ``symbols[start:stop]`` against the passages whose owner id is below its bound.

        The matching statistic of a position is the length of the longest indexed phrase that starts there. Returns
        the query, position and statistic wherever it is at least ``min_length``, sorted by query and position.
        Queries may only contain symbols from the index's alphabet.
        """
        query = np.flatnonzero(stops - starts >= min_length)
        position = stops[query] - 1
        length = np.zeros(len(query), np.int64)
        intervals = np.tile([[0], [self._size]], len(query))
        matches = [np.zeros((3, 0), np.int64)]
        while len(query):
            symbol = symbols[position] + 1
            extended = self._first_rows[symbol] + self._transform.descend(
                intervals, symbol
            )
            can_extend = self._owners.count_below(extended, owner_bounds[query]) > 0
            # If a match cannot be extended, retry from its parent interval. If it is already empty, skip the symbol.
            advances = can_extend | (length == 0)
            parents, parent_length = self._parents(intervals)
            intervals = np.where(can_extend, extended, parents)
            length = np.where(can_extend, length + 1, parent_length)
            matches.append(
                np.stack([query, position - starts[query], length])[
                    :, can_extend & (length >= min_length)
                ]
            )

            position = position - advances
            remaining = position + 1 - starts[query]
            active = (remaining > 0) & (remaining + length >= min_length)
            query = query[active]
            position = position[active]
            length = length[active]
            intervals = intervals[:, active]
        matches = np.concatenate(matches, axis=1)
        return tuple(matches[:, np.argsort(matches[0] << 32 | matches[1])])

    def _parents(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's parent LCP interval and length: its longest prefix that has more occurrences."""
        boundary = np.where(
            self._common[intervals[0]] >= self._common[intervals[1]],
            intervals[0],
            intervals[1],
        )
        return self._around[:, boundary], self._common[boundary]


def _rank1(blocks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    block = blocks[positions >> 5]
    return (block >> _BLOCK_BITS) + np.bitwise_count(
        block & ((1 << (positions & 31)) - 1)
    )


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling. Also returns the suffix ranks by their first 1, 2, 4, ... symbols.

    Passage terminators are ranked by position. No two are equal, so doubling stops at the longest passage's length.
    """
    size = len(text)
    keys = np.where(text == 0, np.arange(size) - size, text)
    ranks_by_depth = []
    while True:
        order = np.argsort(keys)
        sorted_keys = keys[order]
        ranks = np.zeros(size, np.int32)
        ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
        if ranks[order[-1]] == size - 1:
            return order, ranks_by_depth
        keys = ranks.astype(np.int64) << 32 | np.roll(
            ranks, -(1 << len(ranks_by_depth))
        )
        ranks_by_depth.append(ranks)


def _build_lcp_array(
    suffix_array: np.ndarray, ranks_by_depth: list[np.ndarray]
) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, padded with a zero at both ends."""
    lcp = np.zeros(len(suffix_array) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_depth))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return np.pad(lcp, 1).astype(np.min_scalar_type(1 << len(ranks_by_depth)))


def _nearest_smaller(values: np.ndarray, step: int) -> np.ndarray:
    """Return the index of the nearest smaller value in the direction of ``step``; zeros map to that end of the array."""
    unresolved = np.flatnonzero(values)
    nearest = np.full(len(values), 0 if step < 0 else len(values) - 1, np.int32)
    nearest[unresolved] = unresolved + step
    while len(
        unresolved := unresolved[values[nearest[unresolved]] >= values[unresolved]]
    ):
        nearest[unresolved] = nearest[nearest[unresolved]]
    return nearest
