"""Shard rows along a Hilbert curve over several metadata columns, using only built-in DataFrame operations.

Rows that are close on the curve are close in every dimension, so each shard has a small bounding box. A reader that
filters on any dimension can skip most shards, whereas a plain sort enables data skipping only on its first column.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.rows import pack, unpack
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.operators.windows import SplitWindow, group_sum, running_sum
from tallyhouse.sources.sinks import read_partitioned

BITS_PER_DIMENSION = 8


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert curve index of the point with coordinates `cells`, each below 2^bits.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo each level's reflections and axis swaps,
    then decode the interleaved bits as a Gray code.
    """
    if not 0 < bits * len(cells) < 64:
        raise ValueError("the curve index must have from 1 to 63 bits")
    steps = F.array(
        *[
            F.struct(
                F.lit(1 << level).cast("long").alias("bit"), F.lit(axis).alias("axis")
            )
            for level in reversed(range(bits))
            for axis in range(len(cells))
        ]
    )

    def is_bit_set(point: Column, step: Column) -> Column:
        return point[step["axis"]].bitwiseAND(step["bit"]) != 0

    def apply_step(state: Column, step: Column) -> Column:
        point = state["point"]
        index = state["index"]
        low_mask = step["bit"] - 1
        diff_bits = point[0].bitwiseXOR(point[step["axis"]]).bitwiseAND(low_mask)

        def reflect_or_swap(value: Column, axis: Column) -> Column:
            reflect_mask = F.when(axis == 0, low_mask).otherwise(0)
            swap_mask = F.when(
                (axis == 0) | (axis == step["axis"]), diff_bits
            ).otherwise(0)
            return value.bitwiseXOR(
                F.when(is_bit_set(point, step), reflect_mask).otherwise(swap_mask)
            )

        next_bit = index.bitwiseAND(1).bitwiseXOR(is_bit_set(point, step).cast("long"))
        return F.struct(
            F.transform(point, reflect_or_swap).alias("point"),
            (2 * index + next_bit).alias("index"),
        )

    initial_state = F.struct(
        F.array(*cells).cast("array<long>").alias("point"),
        F.lit(0).cast("long").alias("index"),
    )
    return F.aggregate(steps, initial_state, apply_step)["index"]


def _quantise_dimensions(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> list[Column]:
    """Return one column per dimension that maps each value to a quantile cell by its midrank, nulls first.

    Ranks are exact. Only each cell's lower bound is collected to the driver, so at most 2^bits values per dimension.
    """
    columns = [f"value_{axis}" for axis in range(len(dimensions))]
    axis, count = F.col("axis"), F.col("count")
    stacked = (
        df.select(*dimensions)
        .toDF(*columns)
        .withColumn("axis", F.explode(F.lit(list(range(len(columns))))))
    )
    masked_values = [
        F.when(axis == i, F.col(name)).alias(name) for i, name in enumerate(columns)
    ]
    counts = stacked.groupBy(axis, *masked_values).count()
    ranked = SplitWindow(["axis"], columns).with_columns(
        counts, {"so_far": running_sum(count), "all": group_sum(count)}
    )
    cell = F.floor((F.col("so_far") - count / 2) / F.col("all") * (1 << bits))
    edges = (
        ranked.groupBy(axis, cell.alias("cell"))
        .agg(*[F.min(name).alias(name) for name in columns])
        .collect()
    )

    def bucketise(dimension: str, value_column: str) -> Column:
        cell_bounds = sorted(
            (edge["cell"], edge[value_column])
            for edge in edges
            if edge[value_column] is not None
        )
        lower_bounds = F.array(
            *[F.lit(low).cast(df.schema[dimension].dataType) for _, low in cell_bounds]
        )
        position = F.size(F.filter(lower_bounds, lambda low: low <= F.col(dimension)))
        return F.get(F.lit([0, *[cell_id for cell_id, _ in cell_bounds]]), position)

    return [
        bucketise(dimension, value_column)
        for dimension, value_column in zip(dimensions, columns)
    ]


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tie_break: Sequence[str] = ("doc_id",),
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Add `curve_index`, `shard` (zero-based) and `slot` (zero-based and consecutive within a shard) to every row.

    Shards are contiguous ranges of the curve whose row counts differ by at most one, however many rows share a cell.
    Dimensions may be numbers, strings or dates, and nulls sort first. Rows within a cell are ordered by `tie_break`,
    and any remaining ties get adjacent positions. With fewer rows than shards, some shards are empty.
    """
    curve_index = hilbert_index(_quantise_dimensions(df, dimensions, bits), bits)
    # Use the input partition id as the last sort key, so the sort can also split heavily skewed keys.
    indexed = pack(
        df,
        curve_index=curve_index,
        tie=F.struct(*tie_break),
        origin=F.spark_partition_id(),
    )
    numbered = with_row_number(
        indexed, ["curve_index", "tie", "origin"], "position", first=0
    )
    num_rows = max(numbered.count(), 1)
    shard = f"(position * {num_shards} div {num_rows})"
    slot = f"position - ({shard} * {num_rows} + {num_shards - 1}) div {num_shards}"
    results = {
        "curve_index": F.col("curve_index"),
        "shard": F.expr(shard).cast("int"),
        "slot": F.expr(slot),
    }
    return unpack(numbered, results)


def write_shards(sharded: DataFrame, path: str, dimensions: Sequence[str]) -> DataFrame:
    """Write the output of `assign_shards` partitioned by shard and return the manifest. `path` must not exist.

    The manifest lists each `shard`, its `n_rows`, and the `low` and `high` value of every dimension. The rows are
    already materialized in curve order, so the write needs no shuffle.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    bounds = [
        F.struct(*[agg_func(name).alias(name) for name in dimensions]).alias(bound)
        for bound, agg_func in (("low", F.min), ("high", F.max))
    ]
    written = read_partitioned(sharded.sparkSession, path, sharded.schema)
    return written.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def find_overlapping_shards(
    manifest: DataFrame, bounds: Mapping[str, tuple[object, object]]
) -> list[int]:
    """Return the shards that may contain rows within the inclusive (min, max) `bounds` for each dimension."""
    overlaps = [
        (F.col("high")[name] >= low) & (F.col("low")[name] <= high)
        for name, (low, high) in bounds.items()
    ]
    return sorted(
        row.shard
        for row in manifest.filter(reduce(and_, overlaps, F.lit(True)))
        .select("shard")
        .collect()
    )
