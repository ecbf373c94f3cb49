"""An FM-index over a sequence of integer symbols, with batched phrase search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications", 2000.
"""

import numpy as np

# Suffix array sampling interval, in text positions.
_SAMPLE_STEP = 16


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(16 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        shifts = (positions & 63).astype(np.uint64)
        return (self._words.take(positions >> 6) >> shifts & np.uint64(1)).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before.take(word_indices) + np.bitwise_count(
            self._words.take(word_indices) & mask
        )

    def partitioned(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each position and bit to its index after a stable partition of zeros before ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletTree:
    """Answers symbol rank queries using one bit vector per level instead of one per node.

    Levels start from the least significant bit, so the leaves are in symbol order (Claude et al.,
    "The Wavelet Matrix", 2015).
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(_RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the symbol's own occurrences before each position."""
        for level, bits in enumerate(self._levels):
            positions = bits.partitioned(positions, (symbols & (1 << level)) != 0)
        return positions

    def own_sorted_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the ``sorted_rank`` of the symbol stored at each position (the LF mapping)."""
        for bits in self._levels:
            positions = bits.partitioned(positions, bits.at(positions))
        return positions


class FMIndex:
    """Finds phrases in a text of positive symbols. A row is an index into the suffix array."""

    def __init__(self, text: np.ndarray) -> None:
        text = np.append(text, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % _SAMPLE_STEP == 0
        self._rows, self._largest = len(text), text.max()
        self._preceding = WaveletTree(text.take(suffix_array - 1))
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open row range of the suffixes that start with each phrase.

        Phrase ``i`` is ``symbols[starts[i] : starts[i] + lengths[i]]``. Uses backward search,
        stopping early once a range is empty. Phrases with a symbol outside the text's symbol range
        are skipped.
        """
        invalid_counts = np.append(
            0, np.cumsum((symbols <= 0) | (symbols > self._largest))
        )
        is_valid = invalid_counts[starts] == invalid_counts[starts + lengths]
        ranges = np.stack([np.zeros_like(starts), self._rows * is_valid])
        active = np.flatnonzero(is_valid & (lengths > 0))
        matched_length = 0
        while len(active):
            matched_length += 1
            next_symbols = symbols[starts[active] + lengths[active] - matched_length]
            rows = self._preceding.sorted_rank(next_symbols, ranges[:, active])
            ranges[:, active] = rows
            active = active[(rows[0] < rows[1]) & (lengths[active] > matched_length)]
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by stepping back to the nearest sampled position."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.own_sorted_rank(rows[~is_sampled])
            steps += 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique 0 sentinel.

    Uses prefix doubling, sorting only the suffixes that are still tied in each pass.
    """
    ranks = text.astype(np.int64)
    suffix_array = np.arange(len(text))
    tied = np.arange(len(text))
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array.take(tied)
        keys = ranks.take(suffixes) << 31 | ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        sort_order = np.argsort(keys)
        suffixes = suffixes.take(sort_order)
        keys = keys.take(sort_order)
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_length *= 2
    return suffix_array
