"""Streaming upserts that maintain one row per key. Batch cost scales with the changed rows, not the table size."""

from abc import abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.grouped import top_n_per_group
from tallyhouse.sources import files
from tallyhouse.sources.sinks import overwrite
from tallyhouse.streaming.jobs import StreamJob


class UpsertJob(StreamJob):
    """Appends each batch's updates to the `changes` changelog, where they supersede earlier rows with the same `key`.

    Every `publish_every` batches, and at the end of a run, a snapshot is written as the plain Parquet table
    `table_name`. The snapshot is derived entirely from the changelog, so an interrupted write loses no data.
    """

    table_name: ClassVar[str]
    key: ClassVar[Sequence[str]]
    # Rows with higher values in these columns take precedence, even over rows from a later batch.
    sequence_by: ClassVar[Sequence[str]] = ()
    publish_every: ClassVar[int] = 60

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Return the streaming aggregation whose changed rows are upserted."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            self.table_name: self.changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        }

    def _upsert(self, changes: DataFrame, batch_id: int) -> None:
        self.write_batch(changes, "changes", batch_id)
        if (batch_id + 1) % self.publish_every == 0:
            self.publish()

    def current(self) -> DataFrame:
        """Return the current row per key as of the latest batch, which may be newer than the published snapshot."""
        sort_order = [F.desc(name) for name in (*self.sequence_by, "batch")]
        changelog = self.spark.read.parquet(self.path("changes"))
        return top_n_per_group(changelog, self.key, sort_order, 1).drop(
            "place", "batch"
        )

    def publish(self) -> None:
        if files.exists(self.spark, self.path("changes")):
            overwrite(self.current(), self.path(self.table_name))

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path(self.table_name))
