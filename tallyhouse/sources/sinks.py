"""Parquet and CSV sinks. Each writer returns its output, as a DataFrame over the written files or as a path."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.partitions import estimate_task_count
from tallyhouse.session import session_settings, shuffle_partitions
from tallyhouse.sources import files

# RFC 4180: inner quotes are doubled and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the path's contents don't look like Spark output, since an overwrite would wipe a mistyped path."""
    if files.exists(spark, posixpath.join(path, "_SUCCESS")):
        return
    unexpected = [
        name
        for name in files.list_names(spark, path)
        if not name.startswith("part-") and "=" not in name
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is not part of a table; choose another target"
        )


def table_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, defaulting to zstd, which unlike Snappy halves the size of hex keys."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def create(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table to a new path and read it back with the known schema to avoid schema inference."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite(df: DataFrame, path: str) -> DataFrame:
    """Create or overwrite the Parquet table at `path`. Fails if the path holds something other than a table."""
    _require_safe_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path, compression=table_codec(df.sparkSession))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Register the Parquet table at `path` as an external table in the session's catalog."""
    location = files.qualify_path(spark, path)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, location, "parquet")
        return
    details_df = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name})
    location_row = details_df.filter(F.col("col_name") == "Location").first()
    if (
        location_row is None
        or files.qualify_path(spark, location_row.data_type) != location
    ):
        raise ValueError(
            f"the catalog already has a table {name} that is stored elsewhere"
        )
    spark.catalog.refreshTable(name)


def cluster_rows(df: DataFrame, cluster_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows so that filtered scans can skip data using Parquet min/max statistics.

    The input partition ID is the last range key, which lets a skewed cluster value span multiple files. Large
    tables get more partitions than the session's shuffle setting, so that each can be sorted in memory.
    """
    task_count = estimate_task_count(df)
    partition_args = (
        [task_count] if task_count > shuffle_partitions(df.sparkSession) else []
    )
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        *partition_args, *cluster_by, "_origin"
    )
    return partitioned_df.drop("_origin").sortWithinPartitions(*cluster_by)


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a partitioned table, running partition discovery with one task per core instead of one per folder."""
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with session_settings(spark, conf):
        return spark.read.schema(schema).parquet(path)


def overwrite_partitioned(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Like `overwrite`, but partition the output by `partition_by`.

    Each task writes one file per partition value in its input, so for a high-cardinality column, rebalance the
    DataFrame by that column first.
    """
    _require_safe_overwrite(df.sparkSession, path)
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_by
    )
    return read_partitioned(df.sparkSession, path, df.schema).select(*df.columns)


def overwrite_csv_file(
    df: DataFrame, folder: str, name: str, order_by: Sequence[Column | str]
) -> str:
    """Write a report of bounded size to a single sorted file, `folder/name/name.csv`, and return its path."""
    spark = df.sparkSession
    output_dir = posixpath.join(folder, name)
    path = posixpath.join(output_dir, f"{name}.csv")
    if files.list_names(spark, output_dir) != [f"{name}.csv"]:
        _require_safe_overwrite(spark, output_dir)
    df.repartition(1).sortWithinPartitions(*order_by).write.mode("overwrite").options(
        **CSV_DIALECT
    ).csv(output_dir)
    (part_file,) = files.list_names(spark, output_dir)
    files.rename(spark, posixpath.join(output_dir, part_file), path)
    return path


def read_csv_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `overwrite_csv_file` output in file order. Empty fields are null, or empty strings if quoted."""
    options = {
        **CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": "\0",
    }
    return spark.read.schema(schema).options(**options).csv(path)
