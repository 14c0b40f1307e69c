"""Streaming jobs for real-time sales monitoring, based on the first revision of each invoice.

Lateness is computed from a message's invoice and sent timestamps, not from a watermark. Messages can therefore
arrive in any order and after any delay, and a bad timestamp on one can't cause others to be dropped.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import epoch_seconds, hour_start, year_month
from tallyhouse.functions.money import money_total
from tallyhouse.functions.rules import CANCELLATION, NET_REVENUE_TYPES, SALE, has_type
from tallyhouse.operators.joins import lookup
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize, scratch_path, scratch_scope
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.backfill import backfill
from tallyhouse.streaming.feed import deduplicate_messages
from tallyhouse.streaming.jobs import StreamJob
from tallyhouse.streaming.upserts import UpsertJob
from tallyhouse.warehouse.staging import stage

# A message is late if it was sent more than this long after its invoice time.
ALLOWED_LATENESS = timedelta(hours=72)
# Maximum delay after a sale for a cancellation to count as quick.
QUICK_CANCELLATION_WINDOW = timedelta(hours=336)

_PURCHASE_JOIN_KEYS = ["customer_id", "stock_code"]


def _is_late() -> Column:
    return F.col("sent_at") > F.col("invoicedate") + F.lit(ALLOWED_LATENESS)


class HourlyRevenue(UpsertJob):
    """Aggregates line counts and net revenue by invoice hour, and writes late messages to a side output."""

    source_table = "invoice_feed"
    table_name = "hours"
    key = ("hour_start",)

    def changes(self, stream: DataFrame) -> DataFrame:
        is_late = F.col("late")
        lines = stage(stream.withColumn("late", _is_late()))
        return (
            deduplicate_messages(
                lines, "invoice_ts", "late", "transaction_type", "revenue"
            )
            .groupBy(hour_start("invoice_ts").alias("hour_start"))
            .agg(
                F.count_if(~is_late).alias("on_time_lines"),
                F.count_if(is_late).alias("late_lines"),
                money_total("revenue", ~is_late & has_type(*NET_REVENUE_TYPES)).alias(
                    "net_revenue"
                ),
            )
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        first_revisions = stream.filter(F.col("revision") == 1)
        late_df = deduplicate_messages(
            first_revisions.filter(_is_late()), *stream.drop("message_id").columns
        )
        return {
            **super().writers(first_revisions),
            "late": late_df.writeStream.format("parquet").option(
                "path", self.path("late")
            ),
        }

    def late_messages(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[self.source_table]).parquet(
            self.path("late")
        )


def match_quick_cancellations(lines: DataFrame) -> DataFrame:
    """Join sales to their quick cancellations, keeping pairs where at least one side has `is_new` set.

    The range join uses time buckets the size of the cancellation window, so a cancellation is only compared with sales
    in its own bucket and the previous one. Sales with a skewed join key are spread across as many tasks as needed.
    """
    window_seconds = int(QUICK_CANCELLATION_WINDOW.total_seconds())
    bucketed = lines.withColumn("time", epoch_seconds("invoice_ts")).withColumn(
        "period", F.floor(F.col("time") / window_seconds)
    )
    line_struct = F.struct("message_id", "time", "is_new")
    period = F.col("period")
    sales = bucketed.filter(has_type(SALE)).select(
        *_PURCHASE_JOIN_KEYS, period, line_struct.alias("sale")
    )
    cancellations = bucketed.filter(has_type(CANCELLATION)).select(
        *_PURCHASE_JOIN_KEYS,
        F.explode(F.array(period - 1, period)).alias("period"),
        line_struct.alias("cancel"),
    )
    delay_seconds = F.col("cancel.time") - F.col("sale.time")
    return (
        lookup(
            sales,
            cancellations,
            [*_PURCHASE_JOIN_KEYS, "period"],
            "inner",
            row_id=F.col("sale.message_id"),
        )
        .filter(
            delay_seconds.between(0, window_seconds)
            & (F.col("sale.is_new") | F.col("cancel.is_new"))
        )
        .select(
            F.col("cancel.message_id").alias("cancel_message_id"),
            F.col("sale.message_id").alias("sale_message_id"),
            *_PURCHASE_JOIN_KEYS,
            F.call_function("div", delay_seconds, F.lit(60)).alias("minutes_between"),
        )
    )


class QuickCancellations(StreamJob):
    """Joins on-time cancellations to on-time sales by customer and stock code, regardless of arrival order.

    Processed lines are stored partitioned by invoice month. A batch reads only the partitions within two weeks
    of its own lines, both to deduplicate redeliveries and to find join candidates.
    """

    source_table = "invoice_feed"

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        on_time_lines = stage(stream.filter((F.col("revision") == 1) & ~_is_late()))
        lines = on_time_lines.filter(has_type(SALE, CANCELLATION)).dropna(
            subset=_PURCHASE_JOIN_KEYS
        )
        lines = lines.select(
            "message_id", *_PURCHASE_JOIN_KEYS, "transaction_type", "invoice_ts"
        )
        return {"pairs": lines.writeStream.foreachBatch(self._pair_up)}

    def _earlier_lines_near(self, lines: DataFrame, batch_id: int) -> DataFrame:
        timestamps = F.explode(
            F.array(
                *[
                    F.col("invoice_ts") + F.lit(offset * QUICK_CANCELLATION_WINDOW)
                    for offset in (-1, 0, 1)
                ]
            )
        )
        months = (
            lines.select(timestamps.alias("time"))
            .select(year_month("time"))
            .distinct()
            .collect()
        )
        partitions = {f"month={month}" for (month,) in months} & set(
            files.list_names(self.spark, self.path("lines"))
        )
        if not partitions:
            return lines.limit(0)
        reader = lines.sparkSession.read.schema(
            f"{lines.schema.toDDL()}, month string, batch int"
        )
        history = reader.option("basePath", self.path("lines")).parquet(
            *[self.path("lines", name) for name in partitions]
        )
        return history.filter(F.col("batch") < batch_id).select(*lines.columns)

    def _pair_up(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch's pairs and new lines. Idempotent: reads only earlier batches and overwrites its partitions."""
        with scratch_scope(self.spark):
            incoming = materialize(batch_df.distinct())
            history = self._earlier_lines_near(incoming, batch_id)
            new_lines = materialize(incoming.join(history, "message_id", "anti"))
            candidates = lookup(
                history,
                new_lines.select(*_PURCHASE_JOIN_KEYS).distinct(),
                _PURCHASE_JOIN_KEYS,
                "semi",
            )
            lines = new_lines.withColumn("is_new", F.lit(True)).unionByName(
                candidates.withColumn("is_new", F.lit(False))
            )
            self.write_batch(match_quick_cancellations(lines), "pairs", batch_id)

            output_df = new_lines.withColumns(
                {"month": year_month("invoice_ts"), "batch": F.lit(batch_id)}
            )
            writer = output_df.hint("rebalance", "month").write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.path("lines"), "overwrite", ["month", "batch"])

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path("pairs")).drop("batch")


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the feed into hourly net revenue; lines sent over three days late are counted and go to a side output.

    An hour's revenue is therefore final after three days, and late lines can still be booked from the side output.
    """
    return backfill(
        HourlyRevenue(spark, target or scratch_path(spark, "hourly_revenue")), data_dir
    )


def stream_quick_cancellations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Match each cancellation in the feed to sales with the same customer and stock code in the prior two weeks.

    Quick cancellations give early warning of a defective product or a data entry error.
    """
    return backfill(
        QuickCancellations(spark, target or scratch_path(spark, "quick_cancellations")),
        data_dir,
    )
