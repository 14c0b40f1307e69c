"""Per-group aggregations that reduce on the map side, so they scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.windows import SplitWindow, group_sum, running_sum


def highest(
    value: Column | str, weight: Column, condition: Column | None = None
) -> Column:
    """Aggregate to the value with the highest numeric weight. Ties prefer null, then the smallest value."""
    candidate = F.named_struct(F.lit("weight"), -weight, F.lit("value"), value)
    return F.min(candidate if condition is None else F.when(condition, candidate))[
        "value"
    ]


def most_frequent(
    df: DataFrame,
    key: str,
    value_col: str,
    null_competes: bool = True,
    weight: str | None = None,
    tallied: bool = False,
) -> DataFrame:
    """Return the most frequent value (mode) for each key. Ties prefer null, then the smallest value.

    If `null_competes` is False, null is returned only for keys with no other value. `weight` names a column with the
    number of occurrences each row represents. Set `tallied` if the input is pre-aggregated to one row per key and
    value, to skip the shuffle that computes the counts.
    """
    is_eligible = None if null_competes else F.col(value_col).isNotNull()
    count = F.col(weight) if weight else F.lit(1)
    counts = (
        df.withColumn("count", count)
        if tallied
        else df.groupBy(key, value_col).agg(F.sum(count).alias("count"))
    )
    return counts.groupBy(key).agg(
        highest(value_col, F.col("count"), is_eligible).alias(value_col)
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `place`.

    For `n` up to 1,000, Spark keeps only that many rows per group in each map task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def lower_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return each key's row count (`rows`) and exact `median`, the value at sorted position ceil(rows / 2).

    Neither input column may contain nulls.
    """
    count = F.col("count")
    cumulative_counts = SplitWindow([key], [value_col]).with_columns(
        df.groupBy(key, value_col).count(),
        {"through": running_sum(count), "rows": group_sum(count)},
    )
    median_position = F.shiftright(F.col("rows") + 1, 1)
    is_median = (F.col("through") - count < median_position) & (
        median_position <= F.col("through")
    )
    return cumulative_counts.filter(is_median).select(
        key, "rows", F.col(value_col).alias("median")
    )
