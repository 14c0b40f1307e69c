"""DataFrame helpers for unions, row counts, deduplication and generating rows without a source table."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_apart, months_apart
from tallyhouse.session import shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def row_counts(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `name` and `row_count` of each DataFrame, including empty ones, using a single aggregation."""
    spark = next(iter(dfs.values())).sparkSession
    zero_counts = spark.range(len(dfs), numPartitions=1).selectExpr(
        "CAST(id AS int) AS id", "0 AS rows"
    )
    tagged_dfs = [
        df.selectExpr(f"{index} AS id", "1 AS rows")
        for index, df in enumerate(dfs.values())
    ]
    counts = (
        union_all([zero_counts, *tagged_dfs])
        .groupBy("id")
        .agg(F.sum("rows").alias("row_count"))
    )
    return counts.select(F.get(F.lit(list(dfs)), "id").alias("name"), "row_count")


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    On a stream, `dropDuplicates` shuffles every row before deduplicating. This adds the missing map-side step.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame with one column per keyword argument."""
    return spark.range(1, numPartitions=1).select(
        *[F.lit(value).alias(name) for name, value in values.items()]
    )


def fill_gaps(
    df: DataFrame, period_col: str, unit: Literal["day", "month"]
) -> DataFrame:
    """Add a row for each missing period between the first and the last, with 0 in all other columns.

    `df` has one row per day or month, so the date range bounds the size of the unpartitioned window.
    """
    diff_fn, add_fn = {
        "day": (days_apart, F.date_add),
        "month": (months_apart, F.add_months),
    }[unit]
    span = F.coalesce(
        diff_fn(period_col, F.lead(period_col).over(Window.orderBy(period_col))),
        F.lit(1),
    )
    step = F.col("_step")
    return (
        df.withColumn("_span", span)
        .withColumn("_step", F.explode(F.sequence(F.lit(0), F.col("_span") - 1)))
        .select(
            add_fn(period_col, step).alias(period_col),
            *[
                F.when(step == 0, F.col(name)).otherwise(0).alias(name)
                for name in df.drop(period_col).columns
            ],
        )
    )


def explode_sequence(
    df: DataFrame, end_col: str, output_col: str, chunk_size: int = 4096
) -> DataFrame:
    """Repeat each row for the numbers 1 to `end_col`, which must be >= 1. Long sequences are split across tasks."""
    start = F.col("_start")
    chunks = df.withColumn(
        "_start", F.explode(F.sequence(F.lit(1), end_col, F.lit(chunk_size)))
    )
    numbers = F.explode(F.sequence(start, F.least(start + chunk_size - 1, end_col)))
    num_partitions = shuffle_partitions(df.sparkSession)
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn(output_col, numbers)
        .drop("_start", end_col)
    )
