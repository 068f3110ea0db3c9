"""Multikey quicksort (Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching Strings").

Each vectorized iteration processes all unsorted partitions at once, comparing seven bytes of each string.
"""

import numpy as np
import pyarrow as pa

from playshelf.llm.arrays import (
    keep_leading_bytes,
    flatten_bytes,
    sliding_uint64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

DIGIT_BYTES = 7


def sort_strings_with_lcp(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort binary strings, and the longest common prefix (LCP) array in that order."""
    data, offsets = flatten_bytes(strings)
    byte_windows = sliding_uint64(data)
    lengths = np.diff(offsets)

    def get_sort_keys(indices: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Pack the bytes at ``depths`` into integers. The lowest byte holds the byte count, so prefixes sort first."""
        counts = np.minimum(lengths[indices] - depths, DIGIT_BYTES)
        return keep_leading_bytes(
            byte_windows[offsets[indices] + depths], counts
        ).byteswap() | counts.astype(np.uint64)

    # During the sort, ``lcp`` holds the depth at which each string was partitioned from its predecessor.
    order = np.arange(len(strings))
    lcp = np.zeros(len(strings), np.int64)
    starts, sizes, depths = np.array([0]), np.array([len(strings)]), np.array([0])
    rng = np.random.default_rng(0)
    while (unsorted := sizes > 1).any():
        starts, sizes, depths = starts[unsorted], sizes[unsorted], depths[unsorted]
        positions = concat_ranges(starts, sizes)
        partition_ids = parent_indices(sizes)
        boundary_lcp = lcp[starts]
        lcp[positions], lcp[starts] = depths[partition_ids], boundary_lcp
        keys = get_sort_keys(order[positions], depths[partition_ids])
        pivots = keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)]
        bucket_ids = (
            3 * partition_ids
            + (keys >= pivots[partition_ids])
            + (keys > pivots[partition_ids])
        )
        order[positions] = order[positions[np.argsort(bucket_ids, kind="stable")]]

        sizes = np.bincount(bucket_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + np.cumsum(sizes, axis=1) - sizes).ravel()
        # Strings whose key equals the pivot advance to the next digit, unless they have no bytes left.
        sizes[pivots & np.uint64(0xFF) < DIGIT_BYTES, 1] = 0
        sizes, depths = sizes.ravel(), (depths[:, None] + [0, DIGIT_BYTES, 0]).ravel()

    diff_bits = (
        get_sort_keys(order[:-1], lcp[1:]) ^ get_sort_keys(order[1:], lcp[1:])
    ).byteswap()
    lcp[1:] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
    lcp[1:] = np.minimum(lcp[1:], np.minimum(lengths[order[:-1]], lengths[order[1:]]))
    return order, lcp
