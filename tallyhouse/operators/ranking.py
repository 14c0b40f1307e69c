"""Exact global `row_number` and `ntile`, without the single-task bottleneck of an unpartitioned window.

Rows are range-partitioned, sorted and materialized with their index within the partition. Per-partition counts
then convert that index to a global position. The ordering must be total, or ties are numbered arbitrarily.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_BITS = 33


def row_index_in_partition() -> Column:
    """Return a row's zero-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)


def _materialize_sorted(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    position_cols = {
        "_partition": F.spark_partition_id(),
        "_place": row_index_in_partition(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols))


def _partition_offsets(sizes: Mapping[int, int], count: int) -> list[int]:
    return [0, *accumulate(sizes.get(index, 0) for index in range(count))]


def _global_row_index(partition_sizes: Mapping[int, int]) -> Column:
    offsets = _partition_offsets(partition_sizes, max(partition_sizes, default=0))
    return F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_partition] + _place"
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Add the bigint column `output_col` with consecutive row numbers ordered by `order_by`, starting at `first`."""
    sorted_df = _materialize_sorted(df, order_by)
    partition_sizes = dict(sorted_df.groupBy("_partition").count().collect())
    return sorted_df.select(
        *df.columns, (_global_row_index(partition_sizes) + first).alias(output_col)
    )


def _ntile_bucket(row_index: Column, row_count: int, tiles: int) -> Column:
    bucket_size, remainder = divmod(row_count, tiles)
    bucket = F.when(row_index < bucket_size + min(1, remainder), 1)
    for bucket_number in range(2, tiles + 1):
        bucket = bucket.when(
            row_index < bucket_number * bucket_size + min(bucket_number, remainder),
            bucket_number,
        )
    return bucket


def with_ntiles(
    df: DataFrame,
    measures: Mapping[str, Column],
    tie_breakers: Sequence[Column | str],
    tiles: int = 5,
    among: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add one int column per measure: `ntile(tiles)` in ascending order of the measure, nulls first.

    `tie_breakers` must uniquely identify a row. `among` limits a measure to the rows that meet a condition; the others
    get null. All measures share one sort: each row is exploded to one row per measure and re-aggregated afterwards.
    """
    conditions = among or {}
    measure_index = F.col("_measure")
    eligible_indices = [
        F.when(conditions.get(name, F.lit(True)), index)
        for index, name in enumerate(measures)
    ]
    values = [
        F.when(measure_index == index, value)
        for index, value in enumerate(measures.values())
    ]
    # Rows excluded from a measure get a sentinel index that sorts last, so that they still appear in the result.
    exploded_df = df.withColumn(
        "_measure",
        F.explode(
            F.array(*[index.otherwise(len(measures)) for index in eligible_indices])
        ),
    )
    sorted_df = _materialize_sorted(
        exploded_df, [measure_index, *values, *tie_breakers]
    )

    partition_sizes = Counter()
    measure_counts = Counter()
    for partition, index, count in (
        sorted_df.groupBy("_partition", "_measure").count().collect()
    ):
        partition_sizes[partition] += count
        measure_counts[index] += count
    measure_offsets = _partition_offsets(measure_counts, len(measures))

    positions = (
        sorted_df.withColumn("_position", _global_row_index(partition_sizes))
        .groupBy(*df.columns)
        .agg(
            *[
                F.max(
                    F.when(
                        measure_index == index,
                        F.col("_position") - measure_offsets[index],
                    )
                ).alias(name)
                for index, name in enumerate(measures)
            ]
        )
    )
    return positions.withColumns(
        {
            name: _ntile_bucket(F.col(name), measure_counts[index], tiles)
            for index, name in enumerate(measures)
        }
    )
