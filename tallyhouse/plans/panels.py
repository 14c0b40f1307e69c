"""Build the dashboard's six panels as one small table, using only the stored marts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.keys import country_or_unknown
from tallyhouse.functions.money import MONEY, money_total, percent, rounded_ratio
from tallyhouse.functions.rules import CANCELLATION, NET_REVENUE_TYPES, SALE, has_type
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.versioned_warehouse import read_stored_tables
from tallyhouse.plans.warehouse import read_or_build_models
from tallyhouse.quality.checks import Models
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.sinks import overwrite
from tallyhouse.warehouse.staging import filter_product_sales

TOP_PRODUCTS = 10


def _compute_kpis(wide_sales: DataFrame) -> DataFrame:
    """Compute the KPIs. Revenue is aggregated map-side, and each distinct count shuffles only its own column."""
    is_net_revenue = has_type(*NET_REVENUE_TYPES)
    aggregates = (
        wide_sales.groupBy("transaction_type")
        .agg(F.sum("revenue").alias("revenue"))
        .unionByName(
            wide_sales.agg(F.count_distinct("customer_id").alias("buyers")),
            allowMissingColumns=True,
        )
        .unionByName(
            wide_sales.filter(is_net_revenue).agg(
                F.count_distinct("invoice_no").alias("orders")
            ),
            allowMissingColumns=True,
        )
    )
    net_revenue = money_total("revenue", is_net_revenue)
    returns = -money_total("revenue", has_type(CANCELLATION))
    gross_sales = money_total("revenue", has_type(SALE))
    metrics = {
        "net_revenue": net_revenue,
        "customers": F.sum("buyers"),
        "return_rate": percent(returns, gross_sales, 2),
        "avg_order_value": rounded_ratio(net_revenue, F.sum("orders"), 2),
    }
    kpis = aggregates.agg(
        *[metric.cast(MONEY).alias(name) for name, metric in metrics.items()]
    )
    return kpis.unpivot([], list(metrics), "label", "amount")


def _totals_by_label(
    df: DataFrame, label: Column, amount_col: str = "revenue"
) -> DataFrame:
    return df.groupBy(label.alias("label")).agg(money_total(amount_col).alias("amount"))


def panels(marts: Models) -> DataFrame:
    """Return the `panel`, `label` and `amount` of every dashboard metric."""
    wide_sales = marts["mart_sales"]
    product_totals = _totals_by_label(
        filter_product_sales(wide_sales), F.col("stock_code")
    )
    cohort_label = F.concat_ws("/", "cohort_month", "month_number")
    panel_dfs = {
        "kpi": _compute_kpis(wide_sales),
        "country": _totals_by_label(
            wide_sales.filter(has_type(*NET_REVENUE_TYPES)), country_or_unknown()
        ),
        "product": product_totals.orderBy(F.desc("amount"), "label").limit(
            TOP_PRODUCTS
        ),
        "month": _totals_by_label(marts["mart_monthly_revenue"], F.col("year_month")),
        "segment": _totals_by_label(marts["mart_rfm"], F.col("segment"), "monetary"),
        "cohort": _totals_by_label(
            marts["mart_cohort_retention"], cohort_label, "retention_pct"
        ),
    }
    return union_all(
        df.select(F.lit(panel).alias("panel"), "*") for panel, df in panel_dfs.items()
    )


def dashboard_from_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write and return the dashboard's KPI, country, product, month, segment and cohort panels.

    If `warehouse` is the target of an earlier build or incremental run, only its marts are read, so the raw table
    is not required. Otherwise, a temporary warehouse is built first. Lines missing from the wide mart are excluded
    from the first three panels. The return rate is a percentage.
    """
    marts = (
        read_stored_tables(spark, warehouse)
        if warehouse
        else read_or_build_models(spark, data_dir, None)
    )
    return overwrite(panels(marts), target or scratch_path(spark, "panels"))
