"""Find connected components of 64-bit fingerprints within a Hamming distance, using pigeonring filtering.

The bits form a ring of `max_distance + 1` segments. If two fingerprints are within the distance, there is a start
segment from which every chain of consecutive segments stays within its proportional share of it (Qin and Xiao,
"Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018). A single segment's share is less than one
bit, so candidates are found by bucketing on equal segments. Within a bucket, longer chains prune the candidate
pairs, and only the remaining pairs are verified against the full distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import lengths, sizes_to_offsets, slice_by_size
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

BITS = 64
# Bucket keys are widened until the expected bucket size from random collisions is at most this.
CHANCE_BUCKET_SIZE = 64
# Larger buckets are hash-partitioned into blocks of about this size. A task compares at most two blocks at a time.
BLOCK_SIZE = 2048
_MEMBERS_PER_SLICE = 1 << 17
_BUCKET_KEY = ("pattern", "key")


@dataclass(frozen=True)
class Ring:
    """The segment layout of a fingerprint and the distance budgets for chains of segments."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < BITS // 4:
            raise ValueError(f"max_distance must be from 0 to {BITS // 4 - 1}")

    @property
    def size(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.max_distance // self.size

    def _halves(self, start: int) -> list[int]:
        """Return the bit masks of all half segments in ring order, beginning at segment `start`."""
        boundaries = [
            BITS * half // (2 * self.size) for half in range(2 * self.size + 1)
        ]
        masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
        return masks[2 * start :] + masks[: 2 * start]

    def chain_masks(self) -> np.ndarray:
        """Return an array where [start, n] is the bit mask of the chain of `n + 1` segments from `start`."""
        return np.array(
            [list(accumulate(self._halves(start)))[1::2] for start in range(self.size)],
            np.uint64,
        )

    def patterns(self, length: int) -> list[tuple[int, int]]:
        """Return (start, mask) pairs such that close fingerprints match under some mask whose start passes the filter.

        A chain within its budgets differs in only a few half segments. Each mask covers a chain of `length` minus
        one combination of such halves, so longer chains give wider keys and smaller buckets, but more of them.
        """
        exclusions = [
            excluded
            for excluded in combinations(range(2 * length), self.budget(length))
            if all(
                count <= self.budget(half // 2 + 1)
                for count, half in enumerate(excluded, 1)
            )
        ]
        return [
            (
                start,
                sum(
                    mask
                    for half, mask in enumerate(self._halves(start)[: 2 * length])
                    if half not in excluded
                ),
            )
            for start in range(self.size)
            for excluded in exclusions
        ]

    def patterns_for(self, count: int, bucket_size: float) -> list[tuple[int, int]]:
        """Return the fewest patterns with keys wide enough for `count` fingerprints. Every set finds the same edges."""
        for length in range(1, self.size + 1):
            patterns = self.patterns(length)
            if count <= bucket_size * 2 ** min(
                mask.bit_count() for _, mask in patterns
            ):
                break
        return patterns


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge union-find sets in place. On entry and exit, each element points directly to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_spanning_edges(
    ring: Ring, starts: np.ndarray, tiles: pa.ListArray
) -> pa.RecordBatch:
    """Return the edges of a forest with the same connected components as the matching pairs within these tiles."""
    sizes, members = lengths(tiles), tiles.flatten()
    fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(
        members.field("node").to_numpy(), return_inverse=True
    )
    tile_end = np.repeat(sizes_to_offsets(sizes)[1:], sizes)
    start = np.repeat(starts, sizes)
    chain_masks = ring.chain_masks()
    roots = np.arange(len(nodes))

    active = np.arange(len(members))
    for offset in range(1, sizes.max()):
        active = active[active + offset < tile_end[active]]
        left = active
        diff_bits = fingerprints[active] ^ fingerprints[active + offset]
        for length in range(2, ring.size):
            within_budget = np.bitwise_count(
                diff_bits & chain_masks[start[left], length - 1]
            ) <= ring.budget(length)
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        _union_sets(roots, node_indices[left], node_indices[left + offset])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def _find_tile_edges(members: DataFrame, ring: Ring, *tile_keys: Column) -> DataFrame:
    """Find edges by comparing members pairwise within each tile, a bounded-size subset of a bucket."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(lengths(batch["members"]), _MEMBERS_PER_SLICE):
                yield _find_spanning_edges(
                    ring, batch["start"][rows].to_numpy(), batch["members"][rows]
                )

    member = F.struct("fingerprint", "node")
    tiles = members.groupBy(*_BUCKET_KEY, "start", *tile_keys).agg(
        F.collect_list(member).alias("members")
    )
    return (
        tiles.filter(F.size("members") > 1)
        .select("start", "members")
        .mapInArrow(compare_batches, "a long, b long")
    )


def _block(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("fingerprint", "pattern"), num_blocks)


def _find_cross_block_edges(
    members: DataFrame, ring: Ring, block_size: int
) -> DataFrame:
    """Find the remaining edges in oversized buckets, where `node` holds each member's current component.

    An oversized bucket is mostly one component of near duplicates, which need not be compared with itself. Only the
    outliers, members outside the largest component, are compared with the whole bucket, block by block.
    """
    component_sizes = members.groupBy(*_BUCKET_KEY, "node").count()
    layout = component_sizes.groupBy(*_BUCKET_KEY).agg(
        F.max(F.struct("count", "node"))["node"].alias("largest"),
        F.ceil(F.max("count") / block_size).alias("main_blocks"),
        F.ceil((F.sum("count") - F.max("count")) / block_size).alias("stray_blocks"),
    )
    outlier_blocks = F.col("stray_blocks")
    is_outlier = F.col("node") != F.col("largest")
    block = F.when(is_outlier, _block(outlier_blocks)).otherwise(
        outlier_blocks + _block("main_blocks")
    )
    partners = F.sequence(
        F.lit(0),
        F.when(is_outlier, outlier_blocks + F.col("main_blocks")).otherwise(
            outlier_blocks
        )
        - 1,
    )
    assigned = lookup(
        members, materialize(layout.filter(outlier_blocks > 0)), _BUCKET_KEY, "inner"
    )
    assigned = assigned.withColumn("block", block).withColumn(
        "partner", F.explode(partners)
    )
    return _find_tile_edges(
        assigned, ring, F.least("block", "partner"), F.greatest("block", "partner")
    )


def _assign_buckets(
    fingerprints: DataFrame, patterns: list[tuple[int, int]]
) -> DataFrame:
    starts, masks = zip(*patterns)
    signed_masks = F.lit(np.array(masks, np.uint64).view(np.int64).tolist())
    return fingerprints.select(
        "fingerprint", F.posexplode(signed_masks).alias("pattern", "mask")
    ).select(
        "fingerprint",
        "pattern",
        F.get(F.lit(list(starts)), "pattern").alias("start"),
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"),
    )


def find_hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    block_size: int = BLOCK_SIZE,
    chance_bucket_size: float = CHANCE_BUCKET_SIZE,
) -> DataFrame:
    """Map each `fingerprint` to `component`, the smallest one connected to it, omitting those that map to themselves.

    The input must be a materialized table of distinct, non-null bigint `fingerprint` values. The size parameters
    affect only how the work is partitioned, never the result.
    """
    ring = Ring(max_distance)
    bucketed = _assign_buckets(
        fingerprints, ring.patterns_for(fingerprints.count(), chance_bucket_size)
    )
    num_blocks = F.ceil(F.count("*") / block_size).alias("blocks")
    oversized_buckets = materialize(
        bucketed.groupBy(*_BUCKET_KEY).agg(num_blocks).filter(F.col("blocks") > 1)
    )

    members = lookup(bucketed, oversized_buckets, _BUCKET_KEY).withColumn(
        "node", F.col("fingerprint")
    )
    components = connected_components(
        _find_tile_edges(members, ring, _block(F.coalesce("blocks", F.lit(1))))
    )
    if not oversized_buckets.isEmpty():
        oversized_members = lookup(
            members.filter(F.col("blocks").isNotNull()), components, ["node"]
        )
        oversized_members = materialize(
            oversized_members.withColumn("node", F.coalesce("component", "node"))
        )
        edges = _find_cross_block_edges(oversized_members, ring, block_size)
        components = connected_components(components.toDF("a", "b").union(edges))
    return components.toDF("fingerprint", "component")
