"""Minimizer-based text segmentation, so that equal substrings get the same key anywhere in the corpus.

A *window* is a substring of the minimum repeat length, and a *core* is a fixed-length k-gram within it. The window's
*anchor* is its minimizer: the core with the lowest hash, which depends only on the window's content (Schleimer,
Wilkerson and Aiken, 2003). Equal windows therefore have equal cores at the same offset. A *segment* covers consecutive
windows that share an anchor, and ``lead`` is the offset of that anchor in the segment. Each window of a text belongs to
exactly one segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillquant.llm.batches import SLICE_BYTES, expand_counts, find_run_starts
from tillquant.llm.suffix_sort import suffix_array

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Segments(NamedTuple):
    """Spans of a byte buffer, each with its source row index and anchor position."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray

    def only(self, mask: np.ndarray) -> "Segments":
        return Segments(*(column[mask] for column in self))


def core_lengths(window: int) -> list[int]:
    """Return the core length at each refinement level, from the initial length up to the full window."""
    lengths = [2 ** max((window // 3).bit_length() - 1, 0)]
    while lengths[-1] < window:
        lengths.append(window - (window - lengths[-1]) // 4)
    return lengths


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[Segments]:
    """Yield the segments of concatenated texts, processing the buffer in chunks of bounded size."""
    core = core_lengths(window)[0]
    for chunk_start in range(0, len(data) - window + 1, 2 * SLICE_BYTES):
        anchors = _find_window_minimizers(
            data[chunk_start : chunk_start + 2 * SLICE_BYTES + window - 1], window, core
        )
        chunk_end = chunk_start + len(anchors)
        text_bounds = np.clip(
            np.concatenate([offsets, offsets - window + 1]), chunk_start, chunk_end
        )
        splits = np.unique(
            np.concatenate([chunk_start + find_run_starts(anchors), text_bounds])
        )
        rows = np.searchsorted(offsets, splits[:-1], side="right") - 1
        segments = Segments(
            rows,
            splits[:-1],
            splits[1:] + window - 1,
            chunk_start + anchors[splits[:-1] - chunk_start].astype(np.int64),
        )
        yield segments.only(segments.end <= offsets[rows + 1])


def refine_segments(
    offsets: np.ndarray, leads: np.ndarray, window: int, core: int
) -> Segments:
    """Split concatenated segments into subsegments whose windows share a longer core.

    Windows are bucketed by anchor offset, so equal windows still get equal cores at the same offset.
    """
    bucket_width = window - core + 1
    min_lead = leads - (np.diff(offsets) - window)
    rows, bucket_indices = expand_counts(
        leads // bucket_width - min_lead // bucket_width + 1
    )
    anchors = (
        offsets[rows]
        + leads[rows]
        - (min_lead[rows] // bucket_width + bucket_indices) * bucket_width
    )
    return Segments(
        rows,
        np.maximum(anchors - bucket_width + 1, offsets[rows]),
        np.minimum(anchors + window, offsets[rows + 1]),
        anchors,
    )


def repeated_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    leads: np.ndarray,
    group_sizes: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end, relative to each segment, of the span covered by its repeated windows.

    Segments must be concatenated in group order. One suffix array sorts the text from each anchor onwards, and another
    sorts the reversed text before it. Two windows are equal if they are in the same equivalence class in both. All
    windows of a segment overlap, so the result is a single span, with ``end <= start`` if nothing repeats.
    """
    anchors = offsets[:-1] + leads
    forward = suffix_array(data, anchors, offsets[1:] - anchors, group_sizes)
    backward = suffix_array(data[::-1], len(data) - anchors, leads, group_sizes)
    max_forward_lcp = forward.longest_match()
    max_backward_lcp = backward.longest_match()

    starts, ends = leads.copy(), np.zeros_like(leads)
    for lead in range(leads.max() + 1):
        candidates = np.flatnonzero(
            (max_backward_lcp >= lead) & (max_forward_lcp >= window - lead)
        )
        window_keys = backward.classes(lead, candidates) * (
            len(leads) + 1
        ) + forward.classes(window - lead, candidates)
        order = np.argsort(window_keys, kind="stable")
        matches = np.flatnonzero(np.diff(window_keys[order]) == 0)
        repeated = candidates[order[np.concatenate([matches, matches + 1])]]
        starts[repeated] = leads[repeated] - lead
        ends[repeated] = np.maximum(ends[repeated], starts[repeated] + window)
    return starts, ends


def _find_window_minimizers(data: np.ndarray, window: int, core: int) -> np.ndarray:
    """Return the position of each window's leftmost minimizer. Both the hash and the sliding minimum use doubling."""
    hashes, width = data.astype(np.uint32), 1
    while width < core:
        mixed = hashes * _HASH_MULTIPLIER
        hashes = (mixed ^ (mixed >> 15))[:-width] + hashes[width:]
        width *= 2
    minimizers = (hashes * _HASH_MULTIPLIER).astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    cores_per_window, width = window - core + 1, 1
    while width < cores_per_window:
        step = min(width, cores_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    return minimizers.astype(np.uint32)
