"""Exact Jaccard similarity join within a single task, using recursive Voronoi partitioning around pivots.

Jaccard distance (one minus the similarity) satisfies the triangle inequality. A region holds query sets (`seekers`)
and candidate sets (`offers`), which include every possible match for those queries. Splitting a region assigns each
query to one subregion and replicates each candidate to all subregions whose distance window contains it, so a query
is paired with each of its matches exactly once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tabulark.llm.arrays import concat_ranges, mix64
from tabulark.llm.components import union_components
from tabulark.llm.words import Hashes

N_PIVOTS = 6
# A subregion that retains more than this fraction of its parent's candidates is not worth splitting again.
SHRINKAGE = 0.75

_SIGNATURES_PER_MATMUL = 1024
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class JoinCriteria:
    """The minimum similarity for a match, in percent, and whether every match must be counted."""

    percent: int
    count_links: bool


class Region(NamedTuple):
    """Indices of the query sets (`seekers`) and their candidate matches (`offers`)."""

    seekers: np.ndarray
    offers: np.ndarray


class MetricSpace:
    """The non-empty sets of one task, and the connected components (`classes`) of the matches found so far."""

    def __init__(self, sets: Hashes, criteria: JoinCriteria):
        self._sets, self._goal = sets, criteria
        self._sizes = np.diff(sets.offsets)
        self.classes = np.arange(len(self._sizes))

    def _members(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._sizes[indices]
        return self._sets.values[
            concat_ranges(self._sets.offsets[indices], sizes)
        ], np.repeat(np.arange(len(sizes)), sizes)

    def _overlaps(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute pairwise intersection sizes as a product of incidence matrices."""
        (row_values, row_ids), (column_values, column_ids) = self._members(
            rows
        ), self._members(columns)
        shingles, row_items = np.unique(row_values, return_inverse=True)
        column_items = np.searchsorted(shingles[:-1], column_values)
        is_shared = shingles[column_items] == column_values
        column_items = column_items[is_shared]
        column_ids = column_ids[is_shared]
        # Group shingles that occur in the same sets (e.g. those of one passage) and weight each group by its size.
        signatures = np.zeros(len(shingles), np.uint64)
        np.add.at(signatures, row_items, mix64(row_ids))
        np.add.at(signatures, column_items, mix64(column_ids + len(rows)))
        _, group_ids, weights = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        row_groups = group_ids[row_items]
        column_groups = group_ids[column_items]
        overlaps = np.zeros((len(rows), len(columns)))
        for start in range(0, len(weights), _SIGNATURES_PER_MATMUL):
            weight = weights[start : start + _SIGNATURES_PER_MATMUL]
            weighted = (
                _build_incidence_matrix(
                    row_ids, row_groups - start, (len(rows), len(weight))
                )
                * weight
            )
            overlaps += (
                weighted
                @ _build_incidence_matrix(
                    column_ids, column_groups - start, (len(columns), len(weight))
                ).T
            )
        return overlaps

    def compare(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distance and match matrices for two groups of sets, and merge the components of matching sets."""
        overlaps = self._overlaps(rows, columns)
        unions = self._sizes[rows, None] + self._sizes[columns] - overlaps
        is_match = 100 * overlaps >= self._goal.percent * unions
        row_ids, column_ids = np.nonzero(is_match)
        union_components(self.classes, rows[row_ids], columns[column_ids])
        return 1 - overlaps / unions, is_match

    def split(self, region: Region, pivots: np.ndarray) -> Iterator[Region]:
        """Yield the core and shell of each pivot's Voronoi cell, followed by the outliers far from all pivots.

        Given the maximum match distance r, a core extends to r from its pivot and a shell to 2r. A query's matches
        are at most r farther from its pivot than the query is, and at most 2r farther from that pivot than from
        their own nearest pivot.
        """
        set_ids = np.union1d(*region)
        is_query = np.isin(set_ids, region.seekers)
        is_candidate = np.isin(set_ids, region.offers)
        distances, is_match = self.compare(pivots, set_ids)
        cell_ids = distances.argmin(axis=0)
        min_distance = distances.min(axis=0)
        radius = 1 - self._goal.percent / 100
        in_cells = min_distance <= 2 * radius
        for cell, (pivot, distance, in_core) in enumerate(
            zip(pivots, distances, is_match, strict=True)
        ):
            assigned = is_query & in_cells & (cell_ids == cell)
            window = is_candidate & (distance <= min_distance + 2 * radius + _TOLERANCE)
            # The core is already in its pivot's component, so matches within that component only matter for counting.
            needed = (
                self.classes[set_ids] != self.classes[pivot]
            ) | self._goal.count_links
            yield Region(
                set_ids[assigned & in_core],
                set_ids[window & needed & (distance <= 2 * radius + _TOLERANCE)],
            )
            yield Region(
                set_ids[assigned & ~in_core],
                set_ids[window & (distance <= 3 * radius + _TOLERANCE)],
            )
        yield Region(
            set_ids[is_query & ~in_cells],
            set_ids[is_candidate & (min_distance >= radius - _TOLERANCE)],
        )

    def join(
        self, region: Region, centrality: np.ndarray, copy_counts: np.ndarray
    ) -> np.ndarray:
        """Find a region's matches by splitting while that prunes enough candidates, then comparing pairwise.

        If `count_links` is set, returns the number of other sets matching each query, weighted by `copy_counts`.
        """
        n_matches = np.zeros(len(copy_counts), np.int64)
        rng = np.random.default_rng(0)
        stack = [(region, np.inf)]
        while stack:
            (queries, candidates), n_parent_candidates = stack.pop()
            if not len(queries) or not len(candidates):
                continue
            if (
                len(queries) <= N_PIVOTS
                or len(candidates) > SHRINKAGE * n_parent_candidates
            ):
                _, is_match = self.compare(queries, candidates)
                n_matches[queries] += (
                    is_match & (queries[:, None] != candidates)
                ) @ copy_counts[candidates]
            else:
                pivots = np.append(
                    queries[centrality[queries].argmax()],
                    rng.choice(queries, N_PIVOTS - 1, False),
                )
                stack += [
                    (subregion, len(candidates))
                    for subregion in self.split(Region(queries, candidates), pivots)
                ]
        return n_matches


def _build_incidence_matrix(
    set_ids: np.ndarray, group_ids: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    matrix = np.zeros(shape)
    in_bounds = (group_ids >= 0) & (group_ids < shape[1])
    matrix[set_ids[in_bounds], group_ids[in_bounds]] = 1
    return matrix
