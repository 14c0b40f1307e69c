"""Base class and helpers for streaming jobs: table and checkpoint locations, and query startup."""

import posixpath
import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import session_settings
from tallyhouse.sources.tables import SCHEMAS, nan_as_null

# Keep state on executor disks rather than on the heap, and checkpoint only each batch's changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
BATCH_BYTES_PER_CORE = 128 << 20
MIN_BATCH_BYTES = 4 << 30

# A query copies the session config at startup, so jobs that share a session must start sequentially.
_start_lock = threading.Lock()


def target_batch_bytes(spark: SparkSession) -> int:
    """Return a micro-batch size in bytes large enough to use every core in the cluster."""
    return max(
        MIN_BATCH_BYTES, BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )


def read_stream(
    spark: SparkSession, path: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read the Parquet files under `path` as a stream, using the input table's declared schema.

    Each micro-batch reads about `batch_bytes`, or all new files if no limit is given.
    """
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return nan_as_null(
        spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(path)
    )


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base streaming job. Restarting on the same `folder` resumes without losing or duplicating rows."""

    spark: SparkSession
    folder: str

    source_table: ClassVar[str]

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by output name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def publish(self) -> None:
        """Refresh any tables that the job doesn't write in every batch."""

    def write_batch(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Append a batch to a table. Each batch overwrites its own partition, so replays are idempotent."""
        df.write.mode("overwrite").parquet(self.path(table, f"batch={batch_id}"))

    def path(self, *parts: str) -> str:
        return posixpath.join(self.folder, *parts)

    def start(
        self, stream: DataFrame, settings: Mapping[str, str] | None = None, **trigger
    ) -> list[StreamingQuery]:
        """Start one query per output; `trigger` is passed to `DataStreamWriter.trigger`."""
        writers = self.writers(stream)
        with _start_lock, session_settings(
            self.spark, {**STATE_SETTINGS, **(settings or {})}
        ):
            return [
                writer.option("checkpointLocation", self.path("checkpoints", name))
                .trigger(**trigger)
                .start()
                for name, writer in writers.items()
            ]

    def run(
        self,
        stream: DataFrame,
        settings: Mapping[str, str] | None = None,
        every: str | None = None,
    ) -> None:
        """Process all available data and return, or keep running if `every` is a trigger interval such as '1 minute'.

        If one query fails, the others are stopped too.
        """
        queries = self.start(
            stream,
            settings,
            **({"processingTime": every} if every else {"availableNow": True}),
        )
        try:
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()
        self.publish()
