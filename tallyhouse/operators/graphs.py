"""Connected components and PageRank on undirected graphs, given as one row (a, b) per edge."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize, release

# A high-degree node's edges are split across tasks in salt buckets of about this size.
EDGES_PER_SALT_BUCKET = 50_000
ITERATIONS_PER_CHECKPOINT = 7


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge as (node, other) in both directions, keeping its remaining columns."""
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(F.inline(F.array(*directions)), *edges.drop("a", "b").columns)


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one contraction iteration on materialized edges with a > b; `moved` flags the edges that changed.

    A node's parent is its smallest neighbour. The edge to the parent is redirected to the grandparent, and every
    other edge is replaced by an edge between the parents of its endpoints.
    """
    parents = materialize(edges.groupBy("a").agg(F.min("b").alias("above_a")))
    with_parents = lookup(
        lookup(edges, parents, ["a"], "inner"),
        parents.toDF("b", "above_b"),
        ["b"],
        key_source=edges,
    )
    is_parent_edge = F.col("b") == F.col("above_a")
    src = F.when(is_parent_edge, F.col("a")).otherwise(F.col("above_a"))
    dst = F.coalesce("above_b", "b")
    contracted = materialize(
        with_parents.filter(src != dst)
        .groupBy(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
        .agg(F.bool_or(~is_parent_edge | F.col("above_b").isNotNull()).alias("moved"))
    )
    release(edges, parents)
    return contracted


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`. The smallest nodes themselves are omitted.

    Repeats the connect, shortcut and alter steps of Liu and Tarjan, "Simple Concurrent Labeling Algorithms for
    Connected Components" (2019). These steps never add edges, and the number of iterations is logarithmic in
    path length. Each iteration's tables are deleted once the next is materialized.
    """
    oriented = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    current_edges = materialize(
        oriented.filter(F.col("a") != F.col("b")).withColumn("moved", F.lit(True))
    )
    while not current_edges.filter("moved").isEmpty():
        current_edges = _contract_edges(current_edges)
    return current_edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_lane: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Return `node`, `neighbours` and the weighted PageRank `score` for materialized, distinct (a, b, weight) edges.

    The edges are partitioned, sorted and cached once, with high-degree nodes salted, so each iteration shuffles
    only scores. If no node needs salting, the new scores are already co-partitioned with the edges.
    """
    directed = _symmetrize_edges(edges)
    node_aggs = [
        F.count("*").alias("neighbours"),
        F.sum("weight").alias("total_weight"),
    ]
    nodes = materialize(directed.groupBy("node").agg(*node_aggs))
    num_buckets = F.ceil(F.col("neighbours") / edges_per_lane).cast("int")
    node_count, hot_node_count = nodes.agg(
        F.count("*"), F.count_if(num_buckets > 1)
    ).first()
    uniform_score = 1 / max(node_count, 1)

    keys = ["node"]
    contribution_cols = [
        "node",
        (F.col("score") / F.col("total_weight")).alias("per_weight"),
    ]
    if hot_node_count:
        joined = lookup(
            directed,
            nodes.filter(num_buckets > 1).select("node", num_buckets.alias("lanes")),
            ["node"],
        )
        directed = joined.withColumn(
            "lane", F.pmod(F.hash("other"), F.coalesce("lanes", F.lit(1)))
        ).drop("lanes")
        keys.append("lane")
        contribution_cols.append(
            F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("lane")
        )
    num_partitions = shuffle_partitions(edges.sparkSession)
    cached_edges = (
        directed.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    new_score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("per_weight") * F.col("weight")
    )
    try:
        ranks, checkpoints = nodes.withColumn("score", F.lit(uniform_score)), []
        for iteration in range(1, iterations + 1):
            ranks = (
                cached_edges.hint("merge")
                .join(ranks.select(*contribution_cols), keys)
                .groupBy(F.col("other").alias("node"))
                .agg(*node_aggs, new_score.alias("score"))
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                ranks = materialize(ranks)
                release(*checkpoints)
                checkpoints = [ranks]
    finally:
        cached_edges.unpersist()
    return ranks.select("node", "neighbours", "score")
