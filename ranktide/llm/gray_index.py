"""A hierarchical index of 64-bit fingerprints in Gray order, for Hamming-distance self-joins (Tang et al., 2015).

Neighbours in Gray order share most of their leading bits. Each internal node covers a contiguous range of them and
stores their common bits as a masked pattern. The Hamming distance over the bits fixed in both of two nodes is a lower
bound on the distance between their descendants, so a node pair is pruned once that bound exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_NODE_PAIR_BATCH_SIZE = 100_000


class _Level(NamedTuple):
    """The nodes of one level. Node ``i`` is the parent of nodes ``2i`` and ``2i + 1`` of the level below."""

    pattern: np.ndarray
    mask: np.ndarray
    first_bucket: np.ndarray
    last_bucket: np.ndarray

    def parents(self) -> "_Level":
        left = np.arange(0, len(self.mask), 2)
        right = np.minimum(left + 1, len(self.mask) - 1)
        mask = (
            self.mask[left]
            & self.mask[right]
            & ~(self.pattern[left] ^ self.pattern[right])
        )
        return _Level(
            self.pattern[left] & mask,
            mask,
            self.first_bucket[left],
            self.last_bucket[right],
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> np.ndarray:
        lower_bound = np.bitwise_count(
            (self.pattern[left] ^ self.pattern[right])
            & self.mask[left]
            & self.mask[right]
        )
        return (lower_bound <= max_distance) & (
            self.last_bucket[left] >= self.first_bucket[right]
        )


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit value in the reflected Gray code."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


def find_hamming_pairs(
    fingerprints: np.ndarray, buckets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all same-bucket pairs within Hamming distance ``max_distance``, in bounded batches."""
    codes = fingerprints.view(np.uint64)
    order = np.lexsort((gray_rank(codes), buckets))
    levels = [
        _Level(codes[order], ~np.zeros_like(codes), buckets[order], buckets[order])
    ]
    while len(levels[-1].mask) > 1:
        levels.append(levels[-1].parents())

    root = np.zeros(1, np.int64)
    stack = [(len(levels) - 1, root, root)]
    while stack:
        height, left, right = stack.pop()
        if height == 0:
            yield order[left[left < right]], order[right[left < right]]
            continue
        child_level = levels[height - 1]
        left = (2 * left[:, None] + [0, 0, 1, 1]).ravel()
        right = (2 * right[:, None] + [0, 1, 0, 1]).ravel()
        valid_pairs = np.flatnonzero((left <= right) & (right < len(child_level.mask)))
        candidates = valid_pairs[
            child_level.may_link(left[valid_pairs], right[valid_pairs], max_distance)
        ]
        for start in range(0, len(candidates), _NODE_PAIR_BATCH_SIZE):
            batch = candidates[start : start + _NODE_PAIR_BATCH_SIZE]
            stack.append((height - 1, left[batch], right[batch]))
