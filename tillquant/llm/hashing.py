"""Vectorized word tokenization and 64-bit hashing over batches of texts stored as bytes."""

import numpy as np

from tillquant.llm.batches import expand_counts, lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def read_blocks(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to 8 bytes at each start offset as a little-endian integer. Bytes beyond the length are zeroed."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return (
        strided_view[np.minimum(starts, len(data))]
        & _LOW_BYTE_MASKS[np.clip(lengths, 0, 8)]
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span. Spans must be non-empty."""
    block_counts = (lengths + 7) // 8
    span_ids, block_indices = expand_counts(block_counts)
    remaining = lengths[span_ids] - 8 * block_indices
    block_hashes = mix64(
        read_blocks(data, starts[span_ids] + 8 * block_indices, remaining)
        + remaining.astype(np.uint64) * GOLDEN_GAMMA
    )
    return np.diff(
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(block_hashes)])[
            lengths_to_offsets(block_counts)
        ]
    )


def find_word_spans(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values in ``word_mask``. Runs never cross text boundaries."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    return starts, np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
