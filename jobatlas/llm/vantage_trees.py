"""Exact search for pairs of 64-bit fingerprints within a small Hamming distance, using vantage-point trees.

A node splits its fingerprints by their Hamming distance to a vantage point. By the triangle inequality,
those distances differ by at most r for two fingerprints within r bits of each other. The inner branch
therefore extends r past the split radius, and the two branches never have to be compared.

On all 64 bits with r = 3, that overlap would add 25% at every level. But if the bits are divided into
r // 2 + 1 sections, a near pair differs by at most one bit in at least one section. Each section thus
gets its own tree, which measures distance on those bits and needs an overlap of only 1. The upper levels
are built from a sample and partition the fingerprints into overlapping shards; each task then builds the
lower levels for its own shard. The sample affects shard balance, never the result.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, greatest, least, xxhash64

from jobatlas.operators.components import merge_roots
from jobatlas.session import get_shuffle_partitions
from jobatlas.sources.storage import materialize
from jobatlas.workers import ship_library

MIN_SHARD_ROWS, MAX_SHARD_ROWS = 4096, 1_000_000
MAX_SAMPLE_ROWS = 1_000_000

_SAMPLE_ROWS_PER_SHARD = 64
_LEAF_ROWS = 256
_VANTAGE_CANDIDATES = 4
# Minimum fraction of comparisons a split must save. Only a tight cluster has no such split.
_MIN_SPLIT_GAIN = 0.1
_PAIRS_PER_BATCH = 2**20

Pairs = tuple[np.ndarray, np.ndarray]


class Split(NamedTuple):
    """A split by Hamming distance to `vantage` on the bits of `mask`. Both branch bounds are inclusive."""

    vantage: np.ndarray
    mask: np.ndarray
    inner_to: np.ndarray
    outer_from: np.ndarray

    def branches(self, points: np.ndarray) -> Pairs:
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distances <= self.inner_to, distances >= self.outer_from


@dataclass(frozen=True)
class Search:
    """A single-tree search covering the pairs within `max_distance` that differ least on the `section` bitmask."""

    section: int
    max_distance: int

    @classmethod
    def covering(cls, max_distance: int) -> list["Search"]:
        if not 0 <= max_distance < 64:
            raise ValueError("The distance must be between 0 and 63 bits")
        num_sections = max_distance // 2 + 1
        return [
            cls(
                sum(1 << bit for bit in range(first_bit, 64, num_sections)),
                max_distance,
            )
            for first_bit in range(num_sections)
        ]

    def split(self, points: np.ndarray) -> Split | None:
        """Find the split that minimizes comparisons, falling back to all bits if the section has no useful split."""
        sample = points[:: len(points) // 1024 + 1]
        for mask, overlap in (
            (self.section, min(self.max_distance, 1)),
            (2**64 - 1, self.max_distance),
        ):
            best_split = None
            min_cost = (1 - _MIN_SPLIT_GAIN) * len(sample) ** 2
            for vantage in sample[:: len(sample) // _VANTAGE_CANDIDATES + 1]:
                cumulative_counts = np.bincount(
                    np.bitwise_count((sample ^ vantage) & np.uint64(mask)),
                    minlength=128,
                ).cumsum()
                costs = (
                    cumulative_counts[overlap : overlap + 64] ** 2
                    + (len(sample) - cumulative_counts[:64]) ** 2
                )
                if costs[radius := costs.argmin()] < min_cost:
                    best_split = Split(
                        *map(np.uint64, (vantage, mask, radius + overlap, radius + 1))
                    )
                    min_cost = costs[radius]
            if best_split:
                return best_split
        return None

    def pairs(self, points: np.ndarray) -> Iterator[Pairs]:
        """Yield index pairs of near points in bounded batches. Overlapping branches can produce duplicate pairs."""
        stack = [np.arange(len(points))]
        while stack:
            indices = stack.pop()
            node_points = points[indices]
            if split := len(indices) > _LEAF_ROWS and self.split(node_points):
                stack += [indices[branch] for branch in split.branches(node_points)]
                continue
            batch_size = _PAIRS_PER_BATCH // (len(node_points) + 1) + 1
            for start in range(0, len(node_points), batch_size):
                is_near = (
                    np.bitwise_count(
                        node_points[start : start + batch_size, None]
                        ^ node_points[start:]
                    )
                    <= self.max_distance
                )
                left, right = np.divmod(
                    np.flatnonzero(is_near), len(node_points) - start
                )
                yield indices[start + left[left < right]], indices[
                    start + right[left < right]
                ]

    def all_pairs(self, points: np.ndarray) -> Pairs:
        left, right = zip(*self.pairs(points))
        return np.concatenate(left), np.concatenate(right)

    def spanning_pairs(self, points: np.ndarray) -> Pairs:
        """Return at most one pair per point, preserving the connected components of the near-pair graph."""
        indices = roots = np.arange(len(points))
        buffer, num_buffered = [], 0
        for batch in self.pairs(points):
            if num_buffered > _PAIRS_PER_BATCH:
                roots = merge_roots(roots, *np.hstack(buffer))
                buffer = []
                num_buffered = 0
            buffer.append(batch)
            num_buffered += len(batch[0])
        roots = merge_roots(roots, *np.hstack(buffer))
        return indices[roots != indices], roots[roots != indices]


@dataclass(frozen=True)
class UpperTree:
    """A tree's upper levels, stored as arrays indexed by node. Siblings are adjacent, and each leaf is a shard."""

    splits: np.ndarray
    first_branch: np.ndarray

    @classmethod
    def grow(
        cls, search: Search, sample: np.ndarray, rows_per_shard: float
    ) -> "UpperTree":
        splits = []
        first_branch = []
        queue = deque([sample])
        while queue:
            points = queue.popleft()
            split = len(points) > rows_per_shard and search.split(points)
            splits.append(split or (0, 0, 0, 0))
            first_branch.append(len(splits) + len(queue) if split else 0)
            if split:
                queue += [points[branch] for branch in split.branches(points)]
        return cls(np.array(splits, np.uint64), np.array(first_branch))

    def deal(self, points: np.ndarray) -> Iterator[Pairs]:
        """Yield (leaf nodes, points), assigning each point to every shard the triangle inequality cannot rule out."""
        nodes = np.zeros(len(points), np.int64)
        while len(points):
            is_leaf = self.first_branch[nodes] == 0
            if is_leaf.any():
                yield nodes[is_leaf], points[is_leaf]
            nodes, points = nodes[~is_leaf], points[~is_leaf]
            inner, outer = Split(*self.splits[nodes].T).branches(points)
            first_child = self.first_branch[nodes]
            nodes = np.append(first_child[inner], first_child[outer] + 1)
            points = np.append(points[inner], points[outer])


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int, shard_rows: int | None = None
) -> DataFrame:
    """Return all pairs (`one`, `other`, `distance`) of distinct `fingerprint` values within `max_distance` bits."""
    shard_pairs = _search_shards(
        fingerprints, max_distance, shard_rows, Search.all_pairs
    )
    pairs = shard_pairs.select(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    ).distinct()
    return pairs.withColumn("distance", bit_count(col("one").bitwiseXOR(col("other"))))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_rows: int | None = None
) -> DataFrame:
    """Return edges (`one`, `other`, `shard`) with the components of `find_near_pairs`, avoiding quadratic output."""
    return _search_shards(fingerprints, max_distance, shard_rows, Search.spanning_pairs)


def _search_shards(
    fingerprints: DataFrame,
    max_distance: int,
    shard_rows: int | None,
    find_pairs: Callable[[Search, np.ndarray], Pairs],
) -> DataFrame:
    spark = fingerprints.sparkSession
    ship_library(spark)
    searches = Search.covering(max_distance)
    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    trees = spark.sparkContext.broadcast(
        _build_upper_trees(distinct_fingerprints, searches, shard_rows)
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_idx, tree in enumerate(trees.value):
                for nodes, points in tree.deal(_fingerprints_as_uint64(batch)):
                    shard_ids = nodes * len(searches) + tree_idx
                    yield pa.record_batch(
                        {"shard": shard_ids, "fingerprint": points.view(np.int64)}
                    )

    def search_shard(shard: pa.Table) -> pa.Table:
        shard_id = shard["shard"][0].as_py()
        points = np.sort(_fingerprints_as_uint64(shard))
        left, right = (
            points[indices].view(np.int64)
            for indices in find_pairs(searches[shard_id % len(searches)], points)
        )
        return pa.table(
            {"one": left, "other": right, "shard": np.full(len(left), shard_id)}
        )

    shards = distinct_fingerprints.mapInArrow(
        assign_shards, "shard long, fingerprint long"
    ).groupBy("shard")
    return shards.applyInArrow(search_shard, "one long, other long, shard long")


def _build_upper_trees(
    distinct_fingerprints: DataFrame, searches: list[Search], shard_rows: int | None
) -> list[UpperTree]:
    num_rows = max(distinct_fingerprints.count(), 1)
    rows_per_partition = (
        num_rows
        * len(searches)
        // get_shuffle_partitions(distinct_fingerprints.sparkSession)
    )
    shard_rows = shard_rows or min(
        max(rows_per_partition, MIN_SHARD_ROWS), MAX_SHARD_ROWS
    )
    sample_modulus = max(
        shard_rows // _SAMPLE_ROWS_PER_SHARD, num_rows // MAX_SAMPLE_ROWS + 1
    )
    sample = np.sort(
        _fingerprints_as_uint64(
            distinct_fingerprints.filter(
                xxhash64("fingerprint") % sample_modulus == 0
            ).toArrow()
        )
    )
    return [
        UpperTree.grow(search, sample, shard_rows / sample_modulus)
        for search in searches
    ]


def _fingerprints_as_uint64(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
