"""Streaming jobs that update customer tables from raw lines, handling out-of-order and arbitrarily late data."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import money_total
from tallyhouse.functions.rules import SALE, has_type
from tallyhouse.operators.frames import deduplicate_within_batches
from tallyhouse.period import AS_OF
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.streaming.backfill import backfill
from tallyhouse.streaming.upserts import UpsertJob
from tallyhouse.warehouse.staging import filter_customer_sales, stage


@dataclass(frozen=True)
class CustomerRfm(UpsertJob):
    """Maintain recency, frequency and monetary value (RFM) per customer.

    Invoices are not accumulated in a per-customer state row. Each (customer, invoice) pair is a separate
    deduplication state key, and its first occurrence increments the customer's frequency.
    """

    as_of: date = AS_OF

    source_table = "invoice_lines"
    table_name = "customers"
    key = ("customer_id",)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        sales_df = filter_customer_sales(stage(stream_df))
        new_orders_df = deduplicate_within_batches(
            sales_df.select("customer_id", "invoice_no")
        ).dropDuplicates()
        return (
            sales_df.select("customer_id", "invoice_date", "revenue")
            .unionByName(new_orders_df, allowMissingColumns=True)
            .groupBy("customer_id")
            .agg(
                F.min("invoice_date").alias("first_date"),
                F.max("invoice_date").alias("last_date"),
                F.count("invoice_no").alias("frequency"),
                money_total("revenue").alias("monetary"),
            )
        )

    def current(self) -> DataFrame:
        """Return the RFM table. Recency is computed on read because it changes daily even for unchanged rows."""
        recency = F.datediff(F.lit(self.as_of), "last_date").alias("recency_days")
        return (
            super()
            .current()
            .select(
                "customer_id",
                "first_date",
                "last_date",
                recency,
                "frequency",
                "monetary",
            )
        )


@dataclass(frozen=True)
class SecondPurchaseCoupons(UpsertJob):
    """Track new customers who have made no repeat purchase by the start of their coupon send window.

    Per-customer state holds the first invoice line and the distinct sale dates, so it is bounded by the number of
    days. Late lines update the stored entry or mark it withdrawn. An entry is due once the stream's maximum event
    date reaches `send_from`; guest and non-sale lines only advance that date, via the null `customer_id` row.
    """

    send_from_days: int = 3
    send_until_days: int = 7

    source_table = "invoice_lines"
    table_name = "coupons"
    key = ("customer_id",)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        customers_df = (
            stage(stream_df)
            .groupBy(F.when(has_type(SALE), F.col("customer_id")).alias("customer_id"))
            .agg(
                F.min(F.struct("invoice_ts", "invoice_no")).alias("first_line"),
                F.collect_set("invoice_date").alias("days"),
            )
        )
        first_date = F.array_min("days")
        send_from = F.date_add(first_date, self.send_from_days)
        return customers_df.select(
            "customer_id",
            F.col("first_line.invoice_no").alias("first_invoice"),
            first_date.alias("first_date"),
            send_from.alias("send_from"),
            F.date_add(first_date, self.send_until_days).alias("send_until"),
            F.coalesce(
                F.array_min(F.array_remove("days", first_date)) <= send_from,
                F.lit(False),
            ).alias("withdrawn"),
            F.array_max("days").alias("latest_day"),
        )

    def current(self) -> DataFrame:
        """Return only the coupons that are due, so the published table needs no further filtering."""
        coupons_df = super().current()
        max_event_date = coupons_df.agg(F.max("latest_day")).scalar()
        is_due = (
            F.col("customer_id").isNotNull()
            & ~F.col("withdrawn")
            & (F.col("send_from") <= max_event_date)
        )
        return coupons_df.filter(is_due).drop("withdrawn", "latest_day")


def stream_customer_rfm(
    spark: SparkSession, data_dir: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Stream the raw lines into a table of each customer's recency, exact frequency and monetary value.

    Campaigns can read current metrics between warehouse builds. An invoice that spans batches is counted once.
    """
    return backfill(
        CustomerRfm(spark, target or scratch_path(spark, "customer_rfm"), as_of),
        data_dir,
    )


def stream_second_purchase_coupons(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the raw lines into a table of customers due a coupon three to seven days after their first order.

    Most customers churn before their second order. Those who buy again in the following three days are excluded.
    """
    return backfill(
        SecondPurchaseCoupons(spark, target or scratch_path(spark, "coupons")), data_dir
    )
