"""Ingestion quality reports: rejected lines in branch files and delivery delays of feed messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import epoch_seconds, year_month
from tallyhouse.functions.money import ratio
from tallyhouse.sources.csv_sheets import parse_lines
from tallyhouse.sources.tables import read_table

DELAY_HOURS = (1, 24, 72)


def count_rejections(parsed_lines: DataFrame) -> DataFrame:
    """Count the lines rejected by `parse_lines` per file and reason. The window runs on the aggregated rows."""
    return (
        parsed_lines.groupBy("file_name", "reason")
        .agg(F.count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
        .withColumn(
            "share_of_file",
            ratio(
                "line_count", F.sum("line_count").over(Window.partitionBy("file_name"))
            ),
        )
        .filter(F.col("reason").isNotNull())
    )


def delivery_delays(feed: DataFrame) -> DataFrame:
    """Summarize monthly delays of deduplicated first-revision messages. Later revisions are inherently late."""
    delay = F.col("delay")
    messages = (
        feed.filter(F.col("revision") == 1)
        .select("message_id", "sent_at", "invoicedate")
        .distinct()
    )
    return (
        messages.withColumn(
            "delay", epoch_seconds("sent_at") - epoch_seconds("invoicedate")
        )
        .groupBy(year_month("sent_at").alias("year_month"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(delay < 0).alias("sent_early"),
            *[
                F.count_if(delay > hours * 3600).alias(f"over_{hours}h")
                for hours in DELAY_HOURS
            ],
            (F.min(delay).cast("double") / 3600).alias("least_hours"),
            (F.max(delay).cast("double") / 3600).alias("most_hours"),
        )
    )


def csv_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejected line count and the first rejected line number per branch file and reason.

    Send this report to a branch whose export is malformed.
    """
    return count_rejections(parse_lines(read_table(spark, data_dir, "export_lines")))


def feed_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how early or late feed messages are sent, grouped by the month they were sent in.

    The streaming jobs treat a message as late after 72 hours; this shows how many that threshold rejects.
    """
    return delivery_delays(read_table(spark, data_dir, "invoice_feed"))
