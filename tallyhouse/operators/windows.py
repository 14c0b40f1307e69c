"""Ordered window functions over groups of any size.

A standard window processes each group in one task. Here the rows are first range-partitioned evenly, so a
large group spans several ranges. Each function is evaluated within a range and then corrected using per-range
aggregates. Only the first and last group of a range can cross its boundaries, so there are at most two
correction rows per range.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class SplitWindowFunction:
    """A four-step window function: evaluate within a range, aggregate per range, evaluate across ranges, combine."""

    inside: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def running_sum(value: Column) -> SplitWindowFunction:
    """Return the cumulative sum of a non-null value, from the group's first row through the current row."""
    return SplitWindowFunction(
        inside=lambda window: F.sum(value).over(
            _cumulative_frame(window, Window.currentRow)
        ),
        summary=F.sum(value),
        across=lambda range_sum, window: F.sum(range_sum).over(
            _cumulative_frame(window, -1)
        ),
        combine=lambda local_sum, preceding_sum: local_sum
        + F.coalesce(preceding_sum, F.lit(0)),
    )


def group_sum(value: Column) -> SplitWindowFunction:
    """Return the sum over the whole group."""
    return SplitWindowFunction(
        inside=lambda window: F.sum(value).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        summary=F.sum(value),
        across=lambda range_sum, window: F.sum(range_sum).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        combine=lambda local_sum, group_total: F.coalesce(group_total, local_sum),
    )


def running_max(
    value: Column, frame_end: int = Window.currentRow
) -> SplitWindowFunction:
    """Return the cumulative maximum through the current row, or the previous row if `frame_end=-1`, ignoring nulls."""
    return SplitWindowFunction(
        inside=lambda window: F.max(value).over(_cumulative_frame(window, frame_end)),
        summary=F.max(value),
        across=lambda range_max, window: F.max(range_max).over(
            _cumulative_frame(window, -1)
        ),
        combine=F.greatest,
    )


def previous(value: Column) -> SplitWindowFunction:
    """Return the `lag` of a non-null value that increases monotonically in window order."""
    return SplitWindowFunction(
        inside=F.lag(value).over,
        summary=F.max(value),
        across=lambda range_max, window: F.lag(range_max).over(window),
        combine=F.coalesce,
    )


def lead_monotonic(value: Column) -> SplitWindowFunction:
    """Return the `lead` of a non-null value that increases monotonically in window order."""
    return SplitWindowFunction(
        inside=F.lead(value).over,
        summary=F.min(value),
        across=lambda range_min, window: F.lead(range_min).over(window),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class SplitWindow:
    """Like `Window.partitionBy(*group).orderBy(*order)`. Requires non-null group columns and an order without ties."""

    group: Sequence[str]
    order: Sequence[Column | str]

    def with_columns(
        self, df: DataFrame, functions: Mapping[str, SplitWindowFunction]
    ) -> DataFrame:
        return self.evaluate(self.cut(df), functions).drop(RANGE_COLUMN)

    def cut(self, df: DataFrame) -> DataFrame:
        """Materialize the rows with their range partition id, as sampled boundaries would differ between reads."""
        partitioned_df = df.repartitionByRange(*self.group, *self.order)
        return materialize(
            partitioned_df.withColumn(RANGE_COLUMN, F.spark_partition_id())
        )

    def evaluate(
        self, partitioned_df: DataFrame, functions: Mapping[str, SplitWindowFunction]
    ) -> DataFrame:
        """Add one column per function to the output of `cut`, or to any materialized subset of it."""
        across_ranges = Window.partitionBy(*self.group).orderBy(RANGE_COLUMN)
        corrections = (
            partitioned_df.groupBy(*self.group, RANGE_COLUMN)
            .agg(*[fn.summary.alias(f"_{name}") for name, fn in functions.items()])
            .withColumns(
                {
                    "_ranges": F.count("*").over(
                        _cumulative_frame(across_ranges, Window.unboundedFollowing)
                    ),
                    **{
                        f"_{name}": fn.across(F.col(f"_{name}"), across_ranges)
                        for name, fn in functions.items()
                    },
                }
            )
            .filter(F.col("_ranges") > 1)
        )
        within_range = Window.partitionBy(*self.group, RANGE_COLUMN).orderBy(
            *self.order
        )
        return (
            partitioned_df.withColumns(
                {name: fn.inside(within_range) for name, fn in functions.items()}
            )
            .join(F.broadcast(corrections), [*self.group, RANGE_COLUMN], "left")
            .select(
                *partitioned_df.columns,
                *[
                    fn.combine(F.col(name), F.col(f"_{name}")).alias(name)
                    for name, fn in functions.items()
                ],
            )
        )
