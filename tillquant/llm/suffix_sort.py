"""Suffix array construction by merge sort, using polynomial prefix hashes for comparison and bytewise verification."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillquant.llm.batches import expand_counts
from tillquant.llm.hashing import read_blocks, mix64


class SuffixArray(NamedTuple):
    """``rank[i]`` is the rank of suffix i, and ``common[r]`` the longest common prefix (LCP) length of ranks r - 1 and r."""

    rank: np.ndarray
    common: np.ndarray

    def longest_match(self) -> np.ndarray:
        """Return each suffix's maximum LCP length with any other suffix in its group."""
        return np.maximum(self.common, np.append(self.common[1:], 0))[self.rank]

    def classes(self, depth: int, suffixes: np.ndarray) -> np.ndarray:
        """Return equivalence class ids. Suffixes in a group share an id if and only if their first ``depth`` bytes match."""
        return np.cumsum(self.common < depth)[self.rank[suffixes]]


def hash_bases() -> Iterator[int]:
    """Yield odd bases for the polynomial hash, one per sort attempt."""
    rng = np.random.default_rng(0)
    while True:
        yield int(rng.integers(2**63)) * 2 + 1


def suffix_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, group_sizes: np.ndarray
) -> SuffixArray:
    """Sort the suffixes of ``data`` at ``starts``, truncated to ``lengths``, within consecutive groups.

    A hash collision could misplace a suffix, so adjacent suffixes are compared bytewise afterwards, which also gives
    their exact LCP lengths. The sort is retried with another base if any pair is out of order.
    """
    block_offsets = 8 * np.arange(lengths.max() // 8 + 1)
    # Big-endian blocks compare in lexicographic byte order. The length is appended so that a prefix sorts first.
    blocks = read_blocks(
        data, starts[:, None] + block_offsets, lengths[:, None] - block_offsets
    ).byteswap()
    blocks = np.column_stack([blocks, lengths.astype(np.uint64)])
    has_predecessor = expand_counts(group_sizes)[1] > 0

    for base in hash_bases():
        order = _merge_sort(_HashedSuffixes(blocks, base), group_sizes)
        previous = order[np.flatnonzero(has_predecessor) - 1]
        current = order[has_predecessor]
        block_mismatch = blocks[previous] != blocks[current]
        block_mismatch[:, -1] = True
        first_diff = block_mismatch.argmax(axis=1)
        if (blocks[previous, first_diff] <= blocks[current, first_diff]).all():
            break

    byte_mismatch = (blocks[previous, first_diff] ^ blocks[current, first_diff]).astype(
        ">u8"
    ).view(np.uint8).reshape(-1, 8) != 0
    lcp = np.full(len(order), -1)
    lcp[has_predecessor] = np.minimum(
        8 * first_diff + byte_mismatch.argmax(axis=1),
        np.minimum(lengths[previous], lengths[current]),
    )
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return SuffixArray(rank, lcp)


class _HashedSuffixes:
    """Vectorized suffix comparator. Each comparison takes time logarithmic in the suffix length."""

    def __init__(self, blocks: np.ndarray, base: int):
        self._width = blocks.shape[1]
        self._blocks = blocks.ravel()
        powers = np.cumprod(np.full(self._width, base, np.uint64))
        self._prefix_hashes = np.cumsum(
            mix64(blocks ^ np.uint64(base)) * powers, axis=1
        ).ravel()

    def precedes(self, suffixes: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return whether each of ``suffixes`` sorts strictly before the corresponding suffix in ``other``."""
        suffixes = suffixes * self._width
        other = other * self._width
        first_diff = self._common_blocks(suffixes, other)
        return self._blocks[suffixes + first_diff] < self._blocks[other + first_diff]

    def _common_blocks(self, suffixes: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Binary search for the length in blocks of the longest prefixes with equal hashes, excluding the last block."""
        lcp = np.zeros(len(suffixes), np.int64)
        for bit in reversed(range((self._width - 1).bit_length())):
            candidate = np.minimum(lcp + 2**bit, self._width - 1)
            hashes_match = (
                self._prefix_hashes[suffixes + candidate - 1]
                == self._prefix_hashes[other + candidate - 1]
            )
            lcp = np.where(hashes_match, candidate, lcp)
        return lcp


def _merge_sort(suffixes: _HashedSuffixes, group_sizes: np.ndarray) -> np.ndarray:
    """Sort all groups at once with a vectorized bottom-up merge sort.

    In each merge, binary search finds the insertion point of every right-run suffix in the left run, and the left run
    fills the remaining slots. This lets a single pass perform all merges of a given width.
    """
    groups, positions = expand_counts(group_sizes)
    order, width = np.arange(len(groups)), 1
    while width < group_sizes.max():
        in_right_run = positions // width % 2 == 1
        right_indices = np.flatnonzero(in_right_run)
        right_suffixes = order[right_indices]
        mid = right_indices - positions[right_indices] % width
        shift = np.zeros(len(right_indices), np.int64)
        for bit in reversed(range(width.bit_length())):
            candidate = np.minimum(shift + 2**bit, width)
            shift = np.where(
                suffixes.precedes(right_suffixes, order[mid - candidate]),
                candidate,
                shift,
            )
        is_free = np.ones(len(order), bool)
        is_free[right_indices - shift] = False
        order[is_free] = order[~in_right_run]
        order[right_indices - shift] = right_suffixes
        width *= 2
    return order
