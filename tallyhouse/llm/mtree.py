"""M-tree index over one shard of vectors (Ciaccia, Patella and Zezula, 1997), with best-first search.

The inner product is not a metric, so each vector is augmented with one coordinate that raises its norm to the
maximum norm, and queries get 0 in that coordinate. The nearest augmented vector is then the one with the highest
inner product. Scores are exact integers; distances are floats and are used only for pruning.
"""

from collections import deque

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import lengths, concat_ranges

# A page entry is either a stored vector or a routing entry for a `child` page, whose vectors all lie within `radius`.
# `parent_distance` is the distance to the parent routing entry. Page 0 is the root.
ENTRY_SCHEMA = "page int, child int, vec_id long, vector array<long>, radius double, parent_distance double"
NO_CHILD = -1
# If the product of two vectors' norms is below this, their inner product fits in a bigint.
_MAX_SAFE_PRODUCT = 2.0**62
_NO_SCORE = -(2**63) + 1
# Pruning bounds are relaxed by this fraction of the vector norms, which far exceeds any rounding error.
_TOLERANCE = 1e-6


def as_matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Convert integer vectors to matrix rows, zero-padded to the longest vector or `width`, whichever is larger."""
    sizes = lengths(vectors)
    matrix = np.zeros((len(sizes), sizes.max(initial=width)), np.int64)
    matrix.flat[concat_ranges(np.arange(len(sizes)) * matrix.shape[1], sizes)] = (
        vectors.combine_chunks().flatten().to_numpy()
    )
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return _inner_products(vectors.astype(float), vectors)


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - centre, axis=1)


def _partition_points(
    points: np.ndarray, indices: np.ndarray, parts: int
) -> list[np.ndarray]:
    """Split points, even duplicates, into compact, balanced groups by bisecting between two distant pivots."""
    if parts == 1:
        return [indices]
    subset = points[indices]
    pivot_a = subset[_distances(subset, subset[0]).argmax()]
    pivot_b = subset[_distances(subset, pivot_a).argmax()]
    ordered = indices[(subset @ (pivot_b - pivot_a)).argsort(stable=True)]
    split = len(indices) * (parts // 2) // parts
    return _partition_points(points, ordered[:split], parts // 2) + _partition_points(
        points, ordered[split:], parts - parts // 2
    )


def bulk_load(table: pa.Table, page_size: int) -> pa.Table:
    """Build a balanced tree over `vec_id` and `vector` as `ENTRY_SCHEMA` rows, at most `page_size` per page."""
    matrix = as_matrix(table["vector"])
    squared_norms = _squared_norms(matrix)
    points = np.column_stack([matrix, np.sqrt(squared_norms.max() - squared_norms)])

    pages = []
    queue = deque([(np.arange(len(points)), None)])
    while queue:
        indices, parent = queue.popleft()
        entries, children, radii = (
            indices,
            np.full(len(indices), NO_CHILD),
            np.zeros(len(indices)),
        )
        if len(indices) > page_size:
            subtree_capacity = page_size
            while subtree_capacity * page_size < len(indices):
                subtree_capacity *= page_size
            groups = _partition_points(
                points, indices, -(-len(indices) // subtree_capacity)
            )
            entries = [
                group[_distances(points[group], points[group].mean(axis=0)).argmin()]
                for group in groups
            ]
            radii = [
                _distances(points[group], points[entry]).max()
                for group, entry in zip(groups, entries)
            ]
            children = len(pages) + len(queue) + 1 + np.arange(len(groups))
            queue.extend(zip(groups, entries))
        parent_distances = (
            np.zeros(len(entries))
            if parent is None
            else _distances(points[entries], points[parent])
        )
        pages.append(
            (
                np.full(len(entries), len(pages)),
                children,
                entries,
                radii,
                parent_distances,
            )
        )

    page, child, entry, radius, parent_distance = map(np.concatenate, zip(*pages))
    return pa.table(
        {
            "page": page.astype(np.int32),
            "child": child.astype(np.int32),
            "vec_id": table["vec_id"].take(entry),
            "vector": table["vector"].take(entry),
            "radius": radius,
            "parent_distance": parent_distance,
        }
    )


class _TopK:
    """The running top `k` scores and vector ids for each query, in descending score order."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), _NO_SCORE)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        is_candidate = scores >= self.scores[query, -1]
        changed = np.unique(query[is_candidate])
        query_indices = np.concatenate([np.repeat(changed, k), query[is_candidate]])
        scores = np.concatenate([self.scores[changed].ravel(), scores[is_candidate]])
        ids = np.concatenate([self.ids[changed].ravel(), ids[is_candidate]])
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.ids[changed] = scores[top_indices], ids[top_indices]


class MTree:
    """A searchable tree over the entries from `bulk_load`, for queries of up to `width` dimensions."""

    def __init__(self, entries: pa.Table, width: int):
        entries = entries.sort_by("page")
        self._vectors = as_matrix(entries["vector"], width)
        self._ids, self._children, self._radii, self._parent_distances = (
            entries[name].to_numpy()
            for name in ("vec_id", "child", "radius", "parent_distance")
        )
        _, self._page_starts, self._page_sizes = np.unique(
            entries["page"], return_index=True, return_counts=True
        )
        self._longest_squared = _squared_norms(self._vectors).max()
        self.products_computed = 0

    def search(self, queries: pa.Table, k: int) -> pa.Table:
        """Return `query_id`, `vec_id` and `score` for each query's top `k` vectors, excluding the query's own id.

        All queries advance in lockstep. In each iteration, a query visits the page with the lowest bound in its
        queue, and stops once that bound exceeds its k-th best distance. Entries are pruned by the triangle
        inequality on their stored parent distance before any inner product is computed.
        """
        query_ids = queries["query_id"].to_numpy()
        vectors = as_matrix(queries["vector"], self._vectors.shape[1])
        squared_norm_sums = _squared_norms(vectors) + self._longest_squared
        may_overflow = (
            np.sqrt(_squared_norms(vectors).max() * self._longest_squared)
            >= _MAX_SAFE_PRODUCT
        )
        tolerance = _TOLERANCE * np.sqrt(squared_norm_sums)
        top_k = _TopK(len(vectors), k)
        search_radius = np.full(len(vectors), np.finfo(float).max)
        queue = np.full((len(vectors), len(self._page_sizes)), np.inf)
        queue[:, 0] = 0
        routing_distances = np.zeros_like(queue)

        def score_to_distance(query: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(squared_norm_sums[query] - 2.0 * scores, 0))

        active = np.arange(len(vectors))
        while len(active):
            page = queue[active].argmin(axis=1)
            should_visit = queue[active, page] <= search_radius[active]
            active = active[should_visit]
            page = page[should_visit]
            queue[active, page] = np.inf

            sizes = self._page_sizes[page]
            query, entry = np.repeat(active, sizes), concat_ranges(
                self._page_starts[page], sizes
            )
            lower_bound = np.abs(
                np.repeat(routing_distances[active, page], sizes)
                - self._parent_distances[entry]
            )
            in_range = lower_bound - self._radii[entry] <= search_radius[query]
            query, entry = query[in_range], entry[in_range]
            scores = _inner_products(vectors[query], self._vectors[entry])
            # A score that overflows a bigint wraps by a multiple of 2^64. Recompute it in floats to detect this.
            unwrapped = (
                _inner_products(vectors[query].astype(float), self._vectors[entry])
                if may_overflow
                else scores
            )
            self.products_computed += len(scores)

            is_routing = self._children[entry] != NO_CHILD
            queue_index = query[is_routing], self._children[entry[is_routing]]
            routing_distances[queue_index] = score_to_distance(
                query[is_routing], unwrapped[is_routing]
            )
            queue[queue_index] = (
                routing_distances[queue_index] - self._radii[entry[is_routing]]
            )

            is_candidate = (
                ~is_routing
                & (self._ids[entry] != query_ids[query])
                & (np.abs(unwrapped - scores) < 2.0**63)
            )
            top_k.offer(
                query[is_candidate],
                scores[is_candidate],
                self._ids[entry[is_candidate]],
            )
            full = active[top_k.scores[active, -1] != _NO_SCORE]
            search_radius[full] = (
                score_to_distance(full, top_k.scores[full, -1]) + tolerance[full]
            )

        has_score = top_k.scores != _NO_SCORE
        repeated_ids = np.repeat(query_ids, has_score.sum(axis=1))
        return pa.table(
            {
                "query_id": repeated_ids,
                "vec_id": top_k.ids[has_score],
                "score": top_k.scores[has_score],
            }
        )
