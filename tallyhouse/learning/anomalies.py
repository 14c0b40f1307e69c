"""Detect invoices that are anomalous relative to their customer's other invoices.

Each invoice has four log-scaled features, which are compared with a baseline of the customer's invoices of the
same kind. The baseline is leave-one-out, so an outlier can't mask itself by inflating the variance. Customers
with few invoices are shrunk towards the global baseline, and guests use the global baseline alone.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import money_total, total
from tallyhouse.functions.rules import (
    ADJUSTMENT,
    CANCELLATION,
    SALE,
    WRITE_OFF,
    has_type,
)
from tallyhouse.operators.joins import lookup, materialize_if_large
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse.staging import filter_product_sales, stage_invoice_lines

FEATURES = ("order_value", "line_count", "largest_quantity", "unit_price")
# Weight of the global prior in each customer's baseline, as a number of invoices.
PRIOR_INVOICES = 5
# Standard deviation floor on the log scale, so differences of about 20% are never anomalous.
MIN_STDDEV = 0.2
REVIEW_THRESHOLD = 4.0


def _build_invoice_features(lines: DataFrame) -> DataFrame:
    """Compute per-invoice features.

    To limit shuffle size, the product join carries only keys and prices. Other columns are aggregated map-side.
    """
    log_price = F.when(F.col("unit_price") > 0, F.ln("unit_price"))
    avg_log_prices = materialize_if_large(
        filter_product_sales(lines)
        .groupBy("stock_code")
        .agg(F.avg(log_price).alias("usual"))
    )
    kind = (
        F.when(F.bool_or(has_type(CANCELLATION)), CANCELLATION)
        .when(F.bool_or(has_type(ADJUSTMENT)), ADJUSTMENT)
        .when(F.bool_and(has_type(WRITE_OFF)), WRITE_OFF)
        .otherwise(SALE)
    )
    # Lines with a null invoice_no form one invoice. A non-null join key lets both aggregates reuse their partitioning.
    invoice_key = [
        F.coalesce("invoice_no", F.lit("")).alias("number"),
        F.isnotnull("invoice_no").alias("numbered"),
    ]
    priced_lines = lines.filter(F.col("unit_price") > 0).select(
        "invoice_no", "stock_code", "unit_price"
    )
    price_deviations = (
        lookup(priced_lines, avg_log_prices, ["stock_code"], "inner")
        .groupBy(*invoice_key)
        .agg(F.max(F.abs(log_price - F.col("usual"))).alias("unit_price"))
    )
    invoices = lines.groupBy(*invoice_key).agg(
        F.min("customer_id").alias("customer_id"),
        F.min("invoice_ts").alias("invoice_ts"),
        kind.alias("kind"),
        money_total("revenue").alias("revenue"),
        F.log1p(total(F.abs("revenue"))).alias("order_value"),
        F.ln(F.count("*")).alias("line_count"),
        F.log1p(F.zeroifnull(F.max(F.abs(F.col("quantity").cast("double"))))).alias(
            "largest_quantity"
        ),
    )
    features = invoices.join(price_deviations, ["number", "numbered"], "left").fillna(
        {"unit_price": 0.0}
    )
    invoice_no = F.when(F.col("numbered"), F.col("number")).alias("invoice_no")
    return materialize(features.select(invoice_no, "*").drop("number", "numbered"))


def _z_score(feature: str) -> Column:
    """Return the feature's absolute z-score against the customer's leave-one-out baseline."""
    value = F.col(feature)
    weight = F.zeroifnull(F.col("invoices") - 1) + PRIOR_INVOICES

    def moment(power: int) -> Column:
        leave_one_out_sum = F.zeroifnull(F.col(f"own_{feature}_{power}") - value**power)
        return (
            leave_one_out_sum + PRIOR_INVOICES * F.col(f"all_{feature}_{power}")
        ) / weight

    variance = F.greatest(moment(2) - moment(1) ** 2, F.lit(MIN_STDDEV**2))
    return F.abs(value - moment(1)) / F.sqrt(variance)


def score_invoices(
    lines: DataFrame, review_score: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return one row per invoice, with its highest feature z-score as `score` and that feature as `reason`."""
    invoices = _build_invoice_features(lines)
    powers = {
        f"{feature}_{power}": F.col(feature) ** power
        for feature in FEATURES
        for power in (1, 2)
    }
    kind_stats = invoices.groupBy("kind").agg(
        *[F.avg(value).alias(f"all_{name}") for name, value in powers.items()]
    )
    customer_stats = invoices.groupBy("customer_id", "kind").agg(
        F.count("*").alias("invoices"),
        *[F.sum(value).alias(f"own_{name}") for name, value in powers.items()],
    )
    # Safe to broadcast: there are only four invoice kinds, regardless of data volume.
    with_stats = lookup(invoices, customer_stats, ["customer_id", "kind"]).join(
        F.broadcast(kind_stats), "kind"
    )
    z_scores = [
        F.struct(_z_score(feature).alias("score"), F.lit(feature).alias("reason"))
        for feature in FEATURES
    ]
    return (
        with_stats.withColumn("worst", F.greatest(*z_scores))
        .select("invoice_no", "customer_id", "invoice_ts", "kind", "revenue", "worst.*")
        .withColumn("needs_review", F.col("score") >= review_score)
    )


def invoice_anomaly_scores(
    spark: SparkSession, data_dir: str, review_score: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Score each invoice against its customer's baseline to catch data entry errors before reporting.

    The score is the highest absolute z-score across order value, line count, largest quantity and unit price, and
    `reason` names that feature. Invoices scoring at least `review_score` are flagged for review.
    """
    return score_invoices(stage_invoice_lines(spark, data_dir), review_score)
