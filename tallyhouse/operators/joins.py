"""Fact-to-dimension joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.filters import BloomFilter
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize, release

# Fraction of rows sampled to estimate key frequencies.
SAMPLE_FRACTION = 0.001
# A hot key must have more than this many sampled rows, to avoid false positives from sampling noise.
MIN_HOT_SAMPLES = 20
# Salt buckets are hash-partitioned, so they are kept small enough for several to share a partition.
SALT_BUCKETS_PER_HALF_PARTITION = 8


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a stored table, an overestimate for derived data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast_threshold(df: DataFrame, num_partitions: int = 1) -> bool:
    """Whether the frame, or each of its even `parts`, is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold * num_partitions


def materialize_if_large(dimension: DataFrame) -> DataFrame:
    """Materialize a derived dimension to get its actual size, unless its estimate fits the broadcast threshold.

    The optimizer assumes an aggregate is as large as its input. Without this, `lookup` would shuffle a huge
    table to join a dimension that turns out to be tiny.
    """
    return dimension if fits_broadcast_threshold(dimension) else materialize(dimension)


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
    row_id: Column | None = None,
) -> DataFrame:
    """Join `rows` to a dimension with one or a few rows per key; `how` is left, inner, semi or anti.

    A dimension within the broadcast threshold is broadcast. A larger one is shuffled, using a shuffle hash join
    to avoid sorting `rows` if each of the dimension's partitions is within that threshold.

    Hot keys are salted. Detecting them takes an extra scan of the join keys in `rows`, so pass `key_source` if a
    cheaper DataFrame has the same key distribution. The salt is derived from `row_id`, which must be
    deterministic across task retries, or from the input partition id if `row_id` is omitted.
    """
    if fits_broadcast_threshold(dimension):
        return rows.join(F.broadcast(dimension), list(keys), how)
    return _salted_join(
        rows,
        dimension,
        keys,
        how,
        find_hot_keys(rows if key_source is None else key_source, keys),
        row_id,
    )


def sparse_lookup(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left or inner `lookup` optimized for materialized `rows` with a low match rate.

    A Bloom filter keeps most unmatched rows out of the shuffle. The join keys must have the same types on both sides.
    """
    if fits_broadcast_threshold(dimension):
        return lookup(rows, dimension, keys, how)
    flagged = BloomFilter(dimension.select(*keys)).mark(rows, "_listed")
    joined = lookup(flagged.filter("_listed").drop("_listed"), dimension, keys, how)
    if how == "inner":
        return joined
    return joined.unionByName(
        flagged.filter("NOT _listed").drop("_listed"), allowMissingColumns=True
    )


def star_join(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Inner join `fact` to each dimension on its key. `fact` must be read from files without a shuffle.

    A single sample detects the hot values of all join keys. The salt is derived from a row's position in the scan,
    which is stable across task retries, so even exact duplicates within a single file are distributed evenly.
    """
    shuffle_keys = [
        key
        for key, dimension in dimensions.items()
        if not fits_broadcast_threshold(dimension)
    ]
    joined = fact
    if shuffle_keys:
        sample = materialize(fact.select(*shuffle_keys).sample(SAMPLE_FRACTION, seed=0))
        joined = fact.withColumn("_place", F.monotonically_increasing_id())
        for key in shuffle_keys:
            hot_keys = find_hot_keys(sample, [key], sample_share=1.0)
            joined = _salted_join(
                joined, dimensions[key], [key], "inner", hot_keys, F.col("_place")
            )
        release(sample)
    # Join broadcast dimensions last, so that their columns aren't shuffled.
    for key in sorted(dimensions.keys() - shuffle_keys):
        joined = joined.join(F.broadcast(dimensions[key]), key)
    return joined.drop("_place")


def _salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame,
    row_id: Column | None,
) -> DataFrame:
    use_hash_join = fits_broadcast_threshold(
        dimension, shuffle_partitions(rows.sparkSession)
    )
    if not hot_keys.isEmpty():
        rows, dimension = _add_salt(rows, dimension, keys, hot_keys, row_id)
        keys = [*keys, "_lane"]
    return rows.join(
        dimension.hint("shuffle_hash") if use_hash_join else dimension, list(keys), how
    ).drop("_lane")


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], sample_share: float = SAMPLE_FRACTION
) -> DataFrame:
    """Find the keys, including null, that exceed half a shuffle partition, with their salt bucket count in `_lanes`.

    There are always fewer than two such keys per partition, so the result is safe to collect and broadcast.
    It is rebuilt from the collected rows, so that both sides of a join and all task retries see the same keys.
    Sampling affects only how rows are partitioned, never the join result.
    """
    key_counts = (
        rows.select(*keys)
        .sample(sample_share, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_sampled"))
    )
    half_partition_size = F.sum("_sampled") / (
        2 * shuffle_partitions(rows.sparkSession)
    )
    threshold = key_counts.agg(
        F.greatest(half_partition_size, F.lit(MIN_HOT_SAMPLES))
    ).scalar()
    num_buckets = F.ceil(
        F.col("_sampled") / threshold * SALT_BUCKETS_PER_HALF_PARTITION
    ).cast("int")
    hot_keys = key_counts.select(*keys, num_buckets.alias("_lanes")).filter(
        F.col("_lanes") > SALT_BUCKETS_PER_HALF_PARTITION
    )
    return rows.sparkSession.createDataFrame(hot_keys.toArrow(), hot_keys.schema)


def _add_salt(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    row_id: Column | None,
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column `_lane`, splitting a hot key's rows across buckets and replicating its dimension rows.

    The salt is derived from the row id or input partition rather than from row values or a random number, so exact
    duplicates are also distributed and a retried task assigns every row to the same bucket.
    """
    broadcast_keys = F.broadcast(
        hot_keys.withColumnsRenamed({key: f"_hot_{key}" for key in keys})
    )
    condition = reduce(
        and_, [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]
    )
    num_buckets = F.coalesce("_lanes", F.lit(1))

    salt_source = F.spark_partition_id() if row_id is None else F.hash(row_id)
    salted_rows = rows.join(broadcast_keys, condition, "left").select(
        *rows.columns, F.pmod(salt_source, num_buckets).alias("_lane")
    )
    replicated_dimension = dimension.join(broadcast_keys, condition, "left").select(
        *dimension.columns,
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_lane"),
    )
    return salted_rows, replicated_dimension
