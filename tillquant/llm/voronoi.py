"""Metric-space routines for the Jaccard join: distances, Voronoi partitioning and the recursive join within a task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NUM_PIVOTS = 16
# Accept a split only if it leaves at most this fraction of the pairs to compare. Sets that are all close together or
# all far apart cannot be partitioned.
MAX_SPLIT_COST_RATIO = 0.75

# Partition types around a pivot. The last three are rings of residents; CLIQUE is the self-join of the core.
CLIQUE, CORE, INNER, OUTER = range(4)

_MAX_LEAF_PAIRS = 4_096
_ROWS_PER_BLOCK = 512
_COLUMNS_PER_BLOCK = 2_048
_ROUNDING_TOLERANCE = 1e-9


class Region(NamedTuple):
    """Set indices for the two sides of a join. Every visitor (probe side) is compared with every resident."""

    visitors: np.ndarray
    residents: np.ndarray

    @property
    def pairs(self) -> int:
        return len(self.visitors) * len(self.residents)


@dataclass
class MetricSpace:
    """A collection of sets under the Jaccard distance. Two sets match if their distance is at most ``radius``.

    Attributes:
        sizes: The size of each set.
        residuals: Each set's symmetric difference from a shared base set. Two residuals have the same symmetric
            difference as the original sets, and near-duplicates of the base have very short residuals.
        copies: The number of rows that each set represents.
        earlier: The sorted preceding neighbourhoods that contain each set. A pair is counted only in the first
            neighbourhood that contains both sets.
        every_link: Whether match counts must be exact. If false, they only indicate whether a set has any match.
    """

    sizes: np.ndarray
    residuals: Sequence[np.ndarray]
    copies: np.ndarray
    earlier: Sequence[np.ndarray]
    radius: float
    every_link: bool

    def distances(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return pairwise Jaccard distances.

        Each is a single correctly rounded division of integers, so comparing it with the radius is exact.
        """
        diff_sizes = _symmetric_difference_sizes(
            _take(self.residuals, rows), _take(self.residuals, columns)
        )
        return (
            2
            * diff_sizes
            / (np.add.outer(self.sizes[rows], self.sizes[columns]) + diff_sizes)
        )

    def split(
        self, region: Region, sample: np.ndarray
    ) -> dict[tuple[int, int], Region]:
        """Partition a region around pivots from the sample, so that each matching pair lands in exactly one partition.

        Each resident is assigned to its nearest pivot: to the core or inner ring if it matches the pivot, otherwise to
        the outer ring. By the triangle inequality, a visitor can match it only if that pivot is at most two radii
        further away than the visitor's own nearest pivot, and for the core and inner ring at most two radii away in
        total. Visitors in the core match the entire core, so they form a clique that needs no comparisons.

        Returns the partitions keyed by pivot and ring. Partitions with an empty side are included, because another task
        processing the same region may supply that side.
        """
        members = np.union1d(*region)
        max_distance = 2 * self.radius + _ROUNDING_TOLERANCE
        is_visitor, is_resident = (np.isin(members, side) for side in region)
        pivots = self._pivots(sample, max_distance)
        pivot_distances = self.distances(members, np.array(list(pivots)))
        nearest_pivot = pivot_distances.argmin(axis=1)
        min_distance = pivot_distances.min(axis=1)

        partitions = {}
        for i, (pivot, neighbours) in enumerate(pivots.items()):
            distance = pivot_distances[:, i]
            in_radius = distance <= self.radius
            in_core = np.isin(
                members, self._core(members[in_radius], pivot, neighbours)
            )
            ring_masks = {
                CLIQUE: (in_core, in_core),
                CORE: ((distance <= max_distance) & ~in_core, in_core),
                INNER: (distance <= max_distance, in_radius & ~in_core),
                OUTER: (distance - min_distance <= max_distance, ~in_radius),
            }
            for ring, (in_window, in_ring) in ring_masks.items():
                partitions[pivot, ring] = Region(
                    members[is_visitor & in_window],
                    members[is_resident & in_ring & (nearest_pivot == i)],
                )
        return partitions

    def join(self, region: Region) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's connected component root (smallest index) and its count of matching resident rows."""
        roots = np.arange(len(self.sizes))
        match_counts = np.zeros_like(self.copies)
        for (visitors, residents), is_clique in self._leaves(region):
            if is_clique:
                members = np.union1d(visitors, residents)
                merge_components(
                    roots, np.stack([members, np.full_like(members, members[0])])
                )
                if not len(self.earlier[members[0]]):
                    self_matches = self.copies[visitors] * np.isin(visitors, residents)
                    match_counts[visitors] += (
                        self.copies[residents].sum() - self_matches
                    )
            else:
                is_match = (self.distances(visitors, residents) <= self.radius) & (
                    visitors[:, None] != residents
                )
                rows, columns = np.nonzero(
                    is_match & (roots[visitors, None] != roots[residents])
                )
                merge_components(roots, np.stack([visitors[rows], residents[columns]]))
                is_match &= (
                    intersection_sizes(
                        _take(self.earlier, visitors), _take(self.earlier, residents)
                    )
                    == 0
                )
                match_counts[visitors] += is_match @ self.copies[residents]
        return roots, match_counts

    def _leaves(self, region: Region) -> Iterator[tuple[Region, bool]]:
        """Split recursively and yield ``(leaf, is_clique)``. Non-cliques are bounded blocks to compare pairwise."""
        if region.pairs > _MAX_LEAF_PAIRS and len(region.residents) > NUM_PIVOTS:
            sample = np.random.default_rng(region.pairs).choice(
                region.residents, NUM_PIVOTS, replace=False
            )
            partitions = [
                (part, ring == CLIQUE)
                for (_, ring), part in self.split(region, sample).items()
                if part.pairs
            ]
            if (
                sum(part.pairs for part, is_clique in partitions if not is_clique)
                <= MAX_SPLIT_COST_RATIO * region.pairs
            ):
                for part, is_clique in partitions:
                    yield from [(part, True)] if is_clique else self._leaves(part)
                return
        for start in range(
            0, len(region.visitors) if region.pairs else 0, _ROWS_PER_BLOCK
        ):
            yield Region(
                region.visitors[start : start + _ROWS_PER_BLOCK], region.residents
            ), False

    def _pivots(self, sample: np.ndarray, separation: float) -> dict[int, np.ndarray]:
        """Select the most central sampled sets that are more than ``separation`` apart.

        Each pivot maps to the sampled sets within that distance of it. Closer pivots would prune nothing, because each
        one's window would cover the other's region.
        """
        distances = self.distances(sample, sample)
        selected = []
        for i in np.argsort(distances.sum(axis=1), kind="stable"):
            if (distances[i, selected] > separation).all():
                selected.append(i)
        return {int(sample[i]): sample[distances[i] <= separation] for i in selected}

    def _core(
        self, pivot_matches: np.ndarray, pivot: int, neighbours: np.ndarray
    ) -> np.ndarray:
        """Return the pivot's matches that lie within half a radius of the majority-vote set of its neighbours.

        If ``every_link`` is false, the distance check is skipped, since being connected through the pivot is enough. In
        both cases the sets must share the pivot's first neighbourhood, so that either all or none of their pairs are
        counted here.
        """
        first_neighbourhood = self.earlier[pivot][:1].tolist()
        candidates = pivot_matches[
            np.fromiter(
                (
                    self.earlier[i][:1].tolist() == first_neighbourhood
                    for i in pivot_matches
                ),
                bool,
                len(pivot_matches),
            )
        ]
        if not self.every_link:
            return candidates
        values, counts = np.unique(
            np.concatenate(_take(self.residuals, neighbours)), return_counts=True
        )
        diff_sizes = _symmetric_difference_sizes(
            _take(self.residuals, candidates), [values[2 * counts > len(neighbours)]]
        )[:, 0]
        return candidates[
            2 * diff_sizes / (self.sizes[candidates] + diff_sizes) <= self.radius
        ]


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of each left set with each right set, by multiplying incidence matrices."""
    sizes = np.zeros((len(left), len(right)), np.int64)
    values, codes = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    if len(values) == len(codes):
        return sizes
    rows = np.repeat(np.arange(len(left) + len(right)), _lengths([*left, *right]))
    present_by_side = np.zeros((2, len(values)), bool)
    present_by_side[(rows >= len(left)).astype(int), codes] = True
    is_shared = present_by_side.all(axis=0)
    rows = rows[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, _COLUMNS_PER_BLOCK):
        in_block = (columns >= start) & (columns < start + _COLUMNS_PER_BLOCK)
        incidence = np.zeros(
            (len(left) + len(right), min(_COLUMNS_PER_BLOCK, n_columns - start)),
            np.float32,
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes


def merge_components(roots: np.ndarray, edges: np.ndarray) -> None:
    """Apply ``edges`` in place to the union-find array ``roots``, which maps each index to its component's smallest."""
    while (unmerged := roots[edges[0]] != roots[edges[1]]).any():
        edges = edges[:, unmerged]
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _symmetric_difference_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the size of the symmetric difference between each left set and each right set."""
    return np.add.outer(_lengths(left), _lengths(right)) - 2 * intersection_sizes(
        left, right
    )


def _take(arrays: Sequence[np.ndarray], indices: np.ndarray) -> list[np.ndarray]:
    return [arrays[i] for i in indices.tolist()]


def _lengths(arrays: Sequence[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, arrays), np.int64, len(arrays))
