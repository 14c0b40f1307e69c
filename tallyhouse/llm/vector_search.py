"""Exact top-k inner product search over a materialized forest of M-trees.

Vectors are partitioned into size-bounded shards with one tree each, and queries into size-bounded blocks. Each task
searches one tree for one block, and the per-shard results are then merged for each query.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import mtree
from tallyhouse.llm.batches import lengths
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize, release

SHARD_VECTORS = 16_000
PAGE_SIZE = 32
BLOCK_QUERIES = 16_000
_QUERIES_PER_STEP = 512


@dataclass(frozen=True)
class VectorIndex:
    """A table of M-tree entries keyed by `shard`, which can be persisted and reused across searches."""

    entries: DataFrame
    shards: int


def quantise(vector: Column | str, scale: int) -> Column:
    """Convert each component x to the bigint floor(scale * x), or null if x is null, is not finite or would overflow."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantise_component)


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Select ids and vectors, dropping rows with a null id, vector or component."""
    vectors = df.select(
        F.col(id_column).cast("long"), F.col("vector").cast("array<long>")
    )
    return vectors.filter(
        F.col(id_column).isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def build_index(
    vectors: DataFrame, shard_vectors: int = SHARD_VECTORS, page_size: int = PAGE_SIZE
) -> VectorIndex:
    """Build an index of each `vec_id` and its integer `vector`.

    Rows with a null id, vector or component are dropped. Shorter vectors are treated as zero-padded. Duplicate rows
    are all indexed. Shards are assigned by hashing a materialized row number, so duplicate vectors do not cause
    skew.
    """
    numbered = materialize(
        _filter_valid_vectors(vectors, "vec_id").withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    n_shards = numbered.count() // shard_vectors + 1

    def build_shard(shard_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        entries = mtree.bulk_load(rows, page_size)
        return entries.append_column("shard", pa.repeat(shard_key[0], len(entries)))

    sharded = numbered.select(
        "vec_id", "vector", F.pmod(F.xxhash64("row_no"), n_shards).alias("shard")
    )
    entries = materialize(
        sharded.groupBy("shard").applyInArrow(
            build_shard, f"{mtree.ENTRY_SCHEMA}, shard long"
        )
    )
    release(numbered)
    return VectorIndex(entries, n_shards)


def top_k(
    index: VectorIndex, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return the `k` highest inner products for each query `vector` as `query_id`, `rank` (from 1), `vec_id`, `score`.

    Ties go to the smaller `vec_id`, and a query never matches its own id. If there are fewer than `k` candidates, all
    are returned, so an empty index gives no rows. Invalid queries are dropped as in `build_index`, and duplicate query
    ids use the smallest vector. Pairs whose score overflows a bigint are excluded. Other columns are ignored.
    """
    query_rows = materialize(
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.min("vector").alias("vector"))
    )
    n_blocks = query_rows.count() // block_queries + 1

    def search_shard(entries: pa.Table, block: pa.Table) -> pa.Table:
        results = [
            pa.table(
                {
                    name: pa.array([], pa.int64())
                    for name in ("query_id", "vec_id", "score")
                }
            )
        ]
        if len(entries) and len(block):
            tree = mtree.MTree(entries, lengths(block["vector"]).max())
            for start in range(0, len(block), _QUERIES_PER_STEP):
                results.append(tree.search(block.slice(start, _QUERIES_PER_STEP), k))
        return pa.concat_tables(results)

    # Search is CPU-heavy for its input size, so set the partition count explicitly to prevent size-based coalescing.
    keys = ("shard", "block")
    n_partitions = min(
        shuffle_partitions(queries.sparkSession), 4 * index.shards * n_blocks
    )
    trees = index.entries.withColumn("block", _explode_range(n_blocks))
    query_rows = query_rows.withColumns(
        {
            "block": F.pmod(F.xxhash64("query_id"), n_blocks),
            "shard": _explode_range(index.shards),
        }
    )
    trees, query_rows = (
        df.repartition(n_partitions, *keys).groupBy(*keys) for df in (trees, query_rows)
    )
    candidates = trees.cogroup(query_rows).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
