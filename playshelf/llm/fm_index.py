"""A compressed FM-index over short symbol sequences, with vectorized multi-pattern search.

The Burrows-Wheeler transform is stored in a frequency-balanced wavelet tree, so its size in bits is close to the
entropy of the symbols. Matching statistics follow Ohlebusch et al., "Computing Matching Statistics and Maximal Exact
Matches on Compressed Full-Text Indexes". Symbols are positive integers, and ``END_SYMBOL`` terminates each sequence.
"""

import numpy as np

from playshelf.llm.arrays import group_offsets, lengths_to_offsets, parent_indices

END_SYMBOL = 0


class WaveletTree:
    """Answers rank queries over a sequence. All nodes share one bit vector, with a cumulative popcount per word."""

    def __init__(self, symbols: np.ndarray):
        self.smaller = lengths_to_offsets(np.bincount(symbols, minlength=2))
        # Each node of the current level covers the symbol range [low, high) and has its bit offset in ``starts``.
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        starts = np.array([0])
        all_bits = []
        splits = []
        children = []
        shifts = []
        num_ones = 0
        num_nodes = 0
        num_bits = 0
        while len(low):
            median = np.searchsorted(
                self.smaller, (self.smaller[low] + self.smaller[high]) // 2
            )
            split = np.clip(median, low + 1, high - 1)
            bits = symbols >= np.repeat(split, self.smaller[high] - self.smaller[low])
            ones_before = num_ones + lengths_to_offsets(
                self.smaller[high] - self.smaller[split]
            )
            num_ones = ones_before[-1]
            num_nodes = num_nodes + len(low)
            num_bits = num_bits + len(bits)
            start_ranks = np.concatenate([starts - ones_before[:-1], ones_before[:-1]])

            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            sizes = self.smaller[high] - self.smaller[low]
            is_internal = high - low > 1
            starts = np.where(
                is_internal,
                num_bits + lengths_to_offsets(sizes * is_internal)[:-1],
                self.smaller[low],
            )
            all_bits.append(bits)
            splits.append(split)
            children.append(
                np.where(is_internal, num_nodes + np.cumsum(is_internal) - 1, 0)
                .reshape(2, -1)
                .T.ravel()
            )
            shifts.append((starts - start_ranks).reshape(2, -1).T.ravel())
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])[
                np.repeat(is_internal, sizes)
            ]
            low = low[is_internal]
            high = high[is_internal]
            starts = starts[is_internal]

        self.splits, self.children, self.shifts = (
            np.concatenate(parts) for parts in (splits, children, shifts)
        )
        padded_bits = np.concatenate([*all_bits, np.zeros(64 - num_bits % 64, bool)])
        self.words = np.packbits(padded_bits, bitorder="little").view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words))

    def _ones(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self.ones_before.take(word_idx) + np.bitwise_count(
            self.words.take(word_idx) & mask
        )

    def last_to_first(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Apply the LF mapping to each symbol's column of positions: the count of smaller symbols plus its rank."""
        result = np.empty_like(positions)
        pending = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(pending):
            bits = symbols >= self.splits.take(nodes)
            ones = self._ones(positions)
            edges = 2 * nodes + bits
            positions = np.where(bits, ones, positions - ones) + self.shifts.take(edges)
            nodes = self.children.take(edges)
            if not nodes.all():
                leaf_idx = np.flatnonzero(nodes == 0)
                internal_idx = np.flatnonzero(nodes)
                result[:, pending[leaf_idx]] = positions.take(leaf_idx, axis=1)
                pending = pending[internal_idx]
                nodes = nodes[internal_idx]
                symbols = symbols[internal_idx]
                positions = positions.take(internal_idx, axis=1)
        return result


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its longest common prefix (LCP) array."""
    is_end = text == END_SYMBOL
    # Give each terminator a unique rank so that matches cannot cross sequence boundaries.
    levels = [np.where(is_end, np.cumsum(is_end), text + is_end.sum())]
    while True:
        prefix_length = 1 << len(levels) - 1
        keys = levels[-1] << 32
        keys[:-prefix_length] += levels[-1][prefix_length:]
        order = np.argsort(keys)
        group_sizes = np.diff(group_offsets(keys[order]))
        if len(group_sizes) == len(text):
            break
        levels.append(np.empty_like(keys))
        levels[-1][order] = parent_indices(group_sizes)

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(levels))):
        lcp += (ranks[order[1:] + lcp] == ranks[order[:-1] + lcp]) * (1 << level)
    return order, np.concatenate([[0], lcp, [0]]).astype(
        np.min_scalar_type(1 << len(levels))
    )


class FMIndex:
    """An FM-index of a text. A substring is represented by the suffix array interval of suffixes starting with it."""

    def __init__(self, text: np.ndarray):
        suffix_array, self.common = _build_suffix_and_lcp_arrays(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        # For each LCP entry, store the indices of the previous and next smaller values (PSV/NSV).
        self.wider = np.repeat(np.int32([[0], [self.size]]), self.size + 1, axis=1)
        for depth in range(1, int(self.common.max()) + 1):
            indices = np.flatnonzero(self.common <= depth)
            is_smaller = self.common[indices] < depth
            self.wider[:, indices[~is_smaller]] = indices[is_smaller][
                np.cumsum(is_smaller)[~is_smaller] + [[-1], [0]]
            ]

    def _shortened(
        self, intervals: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Truncate matches to their parent LCP intervals, but not below ``lengths``."""
        lcp = self.common[intervals]
        lengths = np.maximum(lengths, lcp.max(axis=0))
        return (
            np.where(
                lcp == lengths,
                np.take_along_axis(self.wider, intervals, axis=1),
                intervals,
            ),
            lengths,
        )

    def matching_statistics(
        self, patterns: np.ndarray, limit: int, least: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match at each position of ``patterns`` that occurs ``least`` or more times in the text.

        Return each match's length, capped at ``limit``, and its interval start, which is the same for equal strings.
        Each sequence is processed by backward search: a symbol extends the match to the left, and if that leaves too
        few occurrences, the match is first truncated on the right.
        """
        match_lengths = np.zeros(len(patterns), np.int64)
        interval_starts = np.zeros(len(patterns), np.int64)
        patterns = np.where(
            patterns < len(self.transform.smaller) - 1, patterns, END_SYMBOL
        )
        positions = np.flatnonzero(patterns == END_SYMBOL) - 1
        intervals = np.repeat([[0], [self.size]], len(positions), axis=1)
        lengths = np.zeros(len(positions), np.int64)
        while len(active := np.flatnonzero(patterns[positions] != END_SYMBOL)):
            positions = positions[active]
            intervals = intervals.take(active, axis=1)
            lengths = lengths[active]
            at_limit = np.flatnonzero(lengths == limit)
            intervals[:, at_limit], lengths[at_limit] = self._shortened(
                intervals[:, at_limit], lengths[at_limit] - 1
            )

            extended = self.transform.last_to_first(patterns[positions], intervals)
            can_extend = extended[1] - extended[0] >= least
            intervals = np.where(can_extend, extended, intervals)
            lengths = lengths + can_extend
            match_lengths[positions], interval_starts[positions] = lengths, intervals[0]
            positions = positions - (can_extend | (lengths == 0))
            failed = np.flatnonzero(~can_extend)
            intervals[:, failed], lengths[failed] = self._shortened(
                intervals[:, failed], np.zeros_like(failed)
            )
        return match_lengths, interval_starts
