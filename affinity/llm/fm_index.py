"""FM-index over an integer sequence, with vectorized multi-pattern search."""

import numpy as np

from affinity.llm.spans import get_parent_indices, expand_ranges


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. `symbols` must end with a unique 0 sentinel."""
    size = len(symbols)
    bits_per_symbol = max(1, int(symbols.max()).bit_length())
    prefix_length = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - shift] |= symbols[shift:]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        suffix_array[slots], rank[suffixes] = suffixes, np.maximum.accumulate(
            slots * is_boundary[:-1]
        )
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class BitVector:
    """Packed bit vector with a rank directory that counts the set bits before any position in constant time."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map `positions` to the next level, where zeros precede ones; `bits` selects the zero or one branch."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class FMIndex:
    """Burrows-Wheeler transform of positive `symbols`, stored in a wavelet tree, with a sampled suffix array.

    The tree is stored level by level from the least significant bit, so its leaves are sorted by symbol. A descent
    therefore yields a symbol's rank plus the count of all smaller symbols, which is one LF-mapping step.
    """

    def __init__(self, symbols: np.ndarray, sample_interval: int = 16):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % sample_interval == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._size = len(symbols)
        self._levels = []
        bwt = symbols[suffix_array - 1]
        for level in range(int(symbols.max()).bit_length()):
            bits = (bwt & 1 << level) != 0
            self._levels.append(BitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and position of every occurrence of the patterns ``symbols[start:start + size]``.

        Patterns must be non-empty and contain only symbols present in the index.
        """
        ranges = np.tile([[0], [self._size]], len(starts))
        for matched_length in range(sizes.max(initial=0)):
            active = np.flatnonzero((sizes > matched_length) & (ranges[0] < ranges[1]))
            next_symbols = symbols[starts[active] + sizes[active] - 1 - matched_length]
            active_ranges = ranges[:, active]
            for level, bit_vector in enumerate(self._levels):
                active_ranges = bit_vector.descend(
                    active_ranges, next_symbols >> level & 1
                )
            ranges[:, active] = active_ranges
        counts = ranges[1] - ranges[0]
        return get_parent_indices(counts), self._locate(
            expand_ranges(ranges[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying LF-mapping until each reaches a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            steps = steps + 1
            for bit_vector in self._levels:
                rows = bit_vector.descend(rows, bit_vector.at(rows))
        return positions
