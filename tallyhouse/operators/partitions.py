"""Partition sizing that scales the task count with the input, so each task's sorts and hash tables fit in memory."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import session_settings, shuffle_partitions

# Rows take about 20 times their compressed size in a sort or a hash table.
FILE_BYTES_PER_TASK = 8 << 20


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count for `rows` from the size of its source tables. Does not trigger a Spark job."""
    spark = rows.sparkSession
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    plan_leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(plan_leaves.apply(index).stats().sizeInBytes())
        for index in range(plan_leaves.size())
    ]
    min_tasks = (
        spark.sparkContext.defaultParallelism
        if max(sizes) < unknown_size
        else shuffle_partitions(spark)
    )
    return max(
        min_tasks,
        math.ceil(
            sum(size for size in sizes if size < unknown_size) / FILE_BYTES_PER_TASK
        ),
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` ahead of an aggregation that barely reduces the data.

    Otherwise Spark would build a hash table over each entire input split, and then over a fixed fraction of all rows.
    """
    return rows.repartition(estimate_task_count(rows), *keys)


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps input splits at what a task can sort in memory, as far as row groups allow."""
    size = min(
        FILE_BYTES_PER_TASK,
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(size),
        "spark.sql.files.openCostInBytes": str(size // 64),
    }
    return session_settings(spark, settings)
