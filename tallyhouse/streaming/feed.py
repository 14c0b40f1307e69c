"""Streaming jobs on the invoice feed that process every message exactly once, however late it arrives.

Lateness is unbounded, so there is no watermark and every message id stays in the state store. The ids are
evenly distributed across its partitions and stored on disk; a batch costs one point lookup per message.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import date_key
from tallyhouse.functions.money import money_total
from tallyhouse.functions.rules import NET_REVENUE_TYPES, has_type
from tallyhouse.legacy.facts import build_product_key_lookup
from tallyhouse.operators.frames import deduplicate_within_batches
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.published import PublishedFolder
from tallyhouse.sources.scratch import cached, scratch_path
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.backfill import backfill
from tallyhouse.streaming.jobs import StreamJob
from tallyhouse.streaming.upserts import UpsertJob
from tallyhouse.warehouse.staging import stage


def deduplicate_messages(lines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by message id, keeping the id and `columns`. Redelivery bursts are dropped before the shuffle."""
    return deduplicate_within_batches(
        lines.select("message_id", *columns)
    ).dropDuplicates(["message_id"])


@dataclass(frozen=True)
class FactAppend(StreamJob):
    """Appends every message of every revision to a fact table, looking up its product key in `products`."""

    products: DataFrame

    source_table = "invoice_feed"
    measures = ("customer_id", "transaction_type", "quantity", "revenue")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        lines = stage(stream).withColumn("date_key", date_key("invoice_date"))
        messages = deduplicate_messages(
            lines, "revision", "invoice_no", "date_key", "stock_code", *self.measures
        )
        return {"fact": messages.writeStream.foreachBatch(self._append)}

    def _append(self, messages: DataFrame, batch_id: int) -> None:
        with cached(messages):
            fact = lookup(
                messages, build_product_key_lookup(self.products), ["stock_code"]
            ).select(
                "message_id",
                "revision",
                "invoice_no",
                "date_key",
                "product_key",
                *self.measures,
            )
            self.write_batch(fact, "fact", batch_id)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path("fact")).drop("batch")


class InvoiceTotals(UpsertJob):
    """Maintains running totals per invoice revision; the output table holds each invoice's highest revision."""

    source_table = "invoice_feed"
    table_name = "invoices"
    key = ("invoice_no",)
    sequence_by = ("revision",)

    def changes(self, stream: DataFrame) -> DataFrame:
        columns = [
            "invoice_no",
            "revision",
            "invoice_ts",
            "sent_at",
            "transaction_type",
            "revenue",
        ]
        return (
            deduplicate_messages(stage(stream), *columns)
            .groupBy("invoice_no", "revision")
            .agg(
                F.count("*").alias("line_count"),
                F.min("invoice_ts").alias("invoice_ts"),
                F.max("sent_at").alias("last_sent_at"),
                money_total("revenue", has_type(*NET_REVENUE_TYPES)).alias(
                    "net_revenue"
                ),
            )
        )


@dataclass(frozen=True)
class QualityMonitor(StreamJob):
    """Counts deliveries, distinct messages and data quality issues, with one row per sent date."""

    products: DataFrame

    source_table = "invoice_feed"
    counts = (
        "deliveries",
        "messages",
        "null_code",
        "null_revenue",
        "guest_lines",
        "unknown_product",
    )

    @property
    def table(self) -> PublishedFolder:
        return PublishedFolder(self.spark, self.path("days"))

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Emit one event per delivery, plus one with quality flags for the first delivery of each message."""
        quality_flags = {
            "null_code": F.isnull("stockcode"),
            "null_revenue": F.isnull("quantity") | F.isnull("price"),
            "guest_lines": F.isnull("customer_id"),
        }
        lines = stream.withColumns(
            {
                "sent_date": F.to_date("sent_at"),
                "stock_code": F.col("stockcode"),
                **quality_flags,
            }
        )
        messages = deduplicate_messages(
            lines, "sent_date", "stock_code", *quality_flags
        ).withColumn("messages", F.lit(True))
        deliveries = lines.select("sent_date", F.lit(True).alias("deliveries"))
        events = messages.drop("message_id").unionByName(
            deliveries, allowMissingColumns=True
        )
        return {"days": events.writeStream.foreachBatch(self._add)}

    def _add(self, events: DataFrame, batch_id: int) -> None:
        """Add a batch to the daily counts. The batch id is committed with the counts, so replays are idempotent."""
        with cached(events), self.table.change() as draft:
            if batch_id <= draft.notes.get("batch", -1):
                # Spark commits a batch's state only after its rows have been consumed.
                events.count()
                return
            joined = lookup(
                events, build_product_key_lookup(self.products), ["stock_code"]
            )
            flagged = joined.withColumn(
                "unknown_product", F.isnotnull("stock_code") & F.isnull("product_key")
            )
            counts_df = flagged.selectExpr(
                "sent_date", *[f"IF({name}, 1L, 0L) AS {name}" for name in self.counts]
            )
            if draft.parts:
                counts_df = counts_df.unionByName(draft.read("days"))
            draft.put(
                "days",
                counts_df.groupBy("sent_date").agg(
                    *[F.sum(name).alias(name) for name in self.counts]
                ),
            )
            draft.notes["batch"] = batch_id

    def result(self) -> DataFrame:
        return self.table.current().read("days")


def stream_fact_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the feed into a fact table, appending each message exactly once with its type and product key.

    This is the feed's audit trail, so every revision is retained. Stock codes missing from the register get a null key.
    """
    products = read_table(spark, data_dir, "product_register")
    return backfill(
        FactAppend(spark, target or scratch_path(spark, "fact_append"), products),
        data_dir,
    )


def stream_invoice_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each invoice's current totals from the feed, handling out-of-order revisions.

    A revision restates the whole invoice, so only lines of the highest revision count, however late they arrive.
    """
    return backfill(
        InvoiceTotals(spark, target or scratch_path(spark, "invoice_totals")), data_dir
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the feed into daily counts of redeliveries, missing values, guests and unknown products.

    This surfaces upstream issues on the day they start, rather than when the next warehouse build fails its tests.
    """
    products = read_table(spark, data_dir, "product_register")
    return backfill(
        QualityMonitor(
            spark, target or scratch_path(spark, "quality_monitor"), products
        ),
        data_dir,
    )
