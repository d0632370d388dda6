"""FM-index for a single shard, with vectorized search across thousands of passages."""

import numpy as np

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """Rank structure using ``log2(alphabet)`` bits per symbol plus a prefix count per 64 bits.

    The nodes of each level are stored contiguously (Claude and Navarro's wavelet matrix layout).
    Levels partition on the least significant bit first, so symbols are sorted after the last level.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            padded = np.pad(is_set, (0, 64 - len(is_set) % 64))
            packed = np.packbits(padded, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(packed).astype(np.int32)
            block_ranks = popcounts.cumsum(dtype=np.int32) - popcounts
            self._levels.append(
                (packed, block_ranks, len(is_set) - int(popcounts.sum()))
            )
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols that precede each position."""
        for bit, (packed, block_ranks, n_zeros) in enumerate(self._levels):
            blocks = positions >> 6
            prefix_bits = packed.take(blocks) & _LOW_BIT_MASKS.take(positions & 63)
            n_ones = block_ranks.take(blocks) + np.bitwise_count(prefix_bits)
            positions = np.where(
                symbols >> bit & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling."""
    is_end = text == 0
    ranks = [np.where(is_end, np.cumsum(is_end), text + is_end.sum()).astype(np.int32)]
    while True:
        keys = ranks[-1].astype(np.int64) << 32 | np.roll(
            ranks[-1], -(1 << len(ranks) - 1)
        )
        suffixes = np.argsort(keys)
        is_new_rank = np.diff(keys[suffixes], prepend=-1) != 0
        if is_new_rank.all():
            break
        ranks.append(np.empty(len(text), np.int32))
        ranks[-1][suffixes] = np.cumsum(is_new_rank)

    lcp = np.zeros(len(text) - 1, np.int32)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffixes[:-1] + lcp] == rank[suffixes[1:] + lcp]) * np.int32(
            1 << level
        )
    return suffixes, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value. Both ends must be sentinels."""
    previous = np.arange(-1, len(values) - 1, dtype=np.int32)
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous


class FMIndex:
    """FM-index over concatenated, zero-terminated passages of positive symbols.

    The text is stored only as a wavelet tree of its Burrows-Wheeler transform. An LCP array is used
    to shorten matches, and a range-minimum sparse table locates their first occurrence.
    """

    def __init__(self, text: np.ndarray) -> None:
        suffixes, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._max_symbol = text.max()
        self._transform = WaveletTree(text[suffixes - 1])
        self._shared = np.pad(lcp, 1, constant_values=-1)
        next_smaller = self._size - _previous_smaller(self._shared[::-1])[::-1]
        self._enclosing = np.stack([_previous_smaller(self._shared), next_smaller])
        self._minima = np.tile(suffixes.astype(np.int32), (self._size.bit_length(), 1))
        for level, (minima, next_minima) in enumerate(
            zip(self._minima, self._minima[1:])
        ):
            step = 1 << level
            np.minimum(minima[:-step], minima[step:], out=next_minima[:-step])

    def _first_occurrence(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )

    def matching_statistics(self, query: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the length of the longest match starting at each position of ``query``.

        ``query`` holds zero-terminated passages. A match at position ``i`` counts only if it starts
        before ``limits[i]`` in the indexed text. Within a passage, the limit must increase by one
        per position or lie past the end of the text. Backward search consumes one symbol per step.
        A match that cannot be extended falls back to its parent LCP interval (Ohlebusch, Gog and
        Kügel, 2010), so the amortized cost is at most two steps per symbol.
        """
        statistics = np.zeros(len(query), np.int32)
        cursors = np.flatnonzero(query == 0) - 1
        lengths = np.zeros(len(cursors), np.int32)
        intervals = np.repeat([[0], [self._size]], len(cursors), axis=1)
        while (active := query[cursors] != 0).any():
            cursors = cursors[active]
            lengths = lengths[active]
            intervals = intervals.compress(active, axis=1)
            symbols = query[cursors]

            narrowed = self._transform.sorted_rank(symbols, intervals)
            extend = (narrowed[0] < narrowed[1]) & (symbols <= self._max_symbol)
            extend[extend] = (
                self._first_occurrence(*narrowed[:, extend]) < limits[cursors[extend]]
            )
            intervals = np.where(extend, narrowed, intervals)
            lengths += extend

            shorten = ~extend & (lengths > 0)
            low, high = intervals[:, shorten]
            lcp_index = np.where(self._shared[low] >= self._shared[high], low, high)
            intervals[:, shorten] = self._enclosing[:, lcp_index]
            lengths[shorten] = self._shared[lcp_index]

            statistics[cursors] = lengths
            cursors -= ~shorten
        return statistics
