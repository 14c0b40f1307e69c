"""Dashboard KPIs: net revenue, orders, customers and returns, overall and by filter dimension.

Net revenue is sales plus shipping plus (negative) cancellations; adjustments and write-offs are excluded. The
return rate is cancelled revenue divided by sales revenue.
"""

from functools import reduce
from itertools import compress, product
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.functions.keys import UNKNOWN_CUSTOMER, country_or_unknown
from tallyhouse.functions.money import MONEY, money_total, ratio, total
from tallyhouse.functions.rules import (
    CANCELLATION,
    NET_REVENUE_TYPES,
    SALE,
    SHIPPING,
    has_type,
)
from tallyhouse.operators.joins import lookup, materialize_if_large
from tallyhouse.plans.versioned_warehouse import read_stored_tables
from tallyhouse.warehouse.dimensions import most_frequent_countries
from tallyhouse.warehouse.staging import filter_sales, stage_invoice_lines

FILTERS = ("year_month", "day_name", "country")
ALL_VALUES_LABEL = "(all)"


def _return_rate() -> Column:
    return ratio(
        -total("revenue", has_type(CANCELLATION)), total("revenue", has_type(SALE))
    )


def _aggregate_orders(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate revenue by invoice, customer and `group_cols`, as multiple distinct counts expand their input."""
    return lines.groupBy("invoice_no", "customer_id", *group_cols).agg(
        F.sum("revenue").alias("revenue")
    )


def compute_kpis(lines: DataFrame) -> DataFrame:
    """Compute one row of KPIs. Customers are counted across all staged lines, orders only across net revenue lines."""
    is_net_revenue = has_type(*NET_REVENUE_TYPES)
    kpis = _aggregate_orders(lines, "transaction_type").agg(
        money_total("revenue", is_net_revenue).alias("net_revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct(F.when(is_net_revenue, F.col("invoice_no"))).alias(
            "order_count"
        ),
        _return_rate().alias("return_rate"),
    )
    return kpis.withColumn("avg_order_value", ratio("net_revenue", "order_count"))


def _aggregate_cell_members(lines: DataFrame) -> DataFrame:
    """Return one row per invoice and one per customer in each base cube cell. Only customer rows hold revenue."""
    orders = _aggregate_orders(
        lines.filter(has_type(*NET_REVENUE_TYPES)),
        "invoice_date",
        "country",
        "transaction_type",
    )
    members = orders.select(
        dates.year_month("invoice_date").alias("year_month"),
        dates.day_name("invoice_date").alias("day_name"),
        country_or_unknown().alias("country"),
        "transaction_type",
        F.expr(
            "stack(2, invoice_no, NULL, NULL, NULL, customer_id, revenue) AS (invoice_no, customer_id, revenue)"
        ),
    )
    return members.groupBy("invoice_no", "customer_id", *FILTERS).agg(
        F.sum("revenue").alias("net"),
        F.sum(F.when(has_type(SALE), F.col("revenue"))).alias("sold"),
        F.sum(F.when(has_type(CANCELLATION), F.col("revenue"))).alias("cancelled"),
    )


def _is_first_occurrence(key_cols: list[str], grouping_set: set[str]) -> Column:
    """Flag the first row per key and `grouping_set` values. Each set is a prefix of one of three rotated sort orders."""
    rotations = [FILTERS[start:] + FILTERS[:start] for start in range(len(FILTERS))]
    sort_cols = next(
        rotation
        for rotation in rotations
        if set(rotation[: len(grouping_set)]) == grouping_set
    )
    window = Window.partitionBy(*key_cols).orderBy(*sort_cols)
    change_flags = [
        F.lag(name).over(window) != F.col(name) for name in sorted(grouping_set)
    ]
    return reduce(or_, change_flags, F.row_number().over(window) == 1)


def build_filter_cube(lines: DataFrame) -> DataFrame:
    """Build the KPI cube without distinct aggregates, which shuffle every invoice and customer once per grouping set.

    Instead, flag the first occurrence of each invoice or customer in each cell of each grouping set. Counting the
    flags is exact and additive, so the cube only needs sums. Rows per invoice or customer never exceed the cell count.
    """
    key_cols = ["invoice_no", "customer_id"]
    subsets_by_grouping_id = [
        compress(FILTERS, mask) for mask in product((True, False), repeat=len(FILTERS))
    ]
    first_flags = {
        f"first_{n}": _is_first_occurrence(key_cols, set(subset))
        for n, subset in enumerate(subsets_by_grouping_id)
    }
    is_first_in_cell = F.col("is_first")[F.grouping_id().cast("int")]
    return (
        _aggregate_cell_members(lines)
        .repartition(*key_cols)
        .withColumns(first_flags)
        .groupBy(*FILTERS, F.array(*first_flags).alias("is_first"))
        .agg(
            *[F.sum(name).alias(name) for name in ("net", "sold", "cancelled")],
            F.count("invoice_no").alias("invoices"),
            F.count("customer_id").alias("buyers"),
        )
        .cube(*FILTERS)
        .agg(
            money_total("net").alias("net_revenue"),
            total("invoices", is_first_in_cell).alias("order_count"),
            total("buyers", is_first_in_cell).alias("customers"),
            ratio(-total("cancelled"), total("sold")).alias("return_rate"),
        )
        .fillna(ALL_VALUES_LABEL, FILTERS)
    )


def compute_country_revenue(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate revenue by the primary country in `customers`, as the wide mart does, not by the line's country."""
    orders = _aggregate_orders(lines.filter(has_type(*NET_REVENUE_TYPES)))
    countries = (
        lookup(
            orders, materialize_if_large(customers), ["customer_id"], key_source=lines
        )
        .groupBy(country_or_unknown().alias("country"))
        .agg(
            money_total("revenue").alias("net_revenue"),
            F.count_distinct("invoice_no").alias("order_count"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    return countries.withColumn(
        "revenue_share",
        ratio("net_revenue", F.sum("net_revenue").over(Window.partitionBy())),
    )


def compute_guest_shares(lines: DataFrame) -> DataFrame:
    """Aggregate sale line counts and revenue by country and year, both overall and for guests."""
    is_guest = F.col("customer_id").isNull()
    return (
        filter_sales(lines)
        .groupBy(
            country_or_unknown().alias("country"), F.year("invoice_date").alias("year")
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_guest).alias("guest_lines"),
            money_total("revenue").alias("revenue"),
            money_total("revenue", is_guest).alias("guest_revenue"),
        )
        .withColumn("guest_share", ratio("guest_revenue", "revenue"))
    )


def aggregate_by_invoice(lines: DataFrame) -> DataFrame:
    """Aggregate lines by invoice, resolving conflicts with the earliest timestamp and the smallest customer id.

    Distinct codes are counted separately; otherwise every sum would be shuffled once per code, not once per invoice.
    Both sides of the join are already partitioned by invoice.
    """
    revenue_cols = {
        "sale_revenue": SALE,
        "shipping_revenue": SHIPPING,
        "cancelled_revenue": CANCELLATION,
    }
    totals = lines.groupBy("invoice_no").agg(
        F.min("invoice_ts").alias("invoice_ts"),
        F.min("customer_id").alias("customer_id"),
        F.count("*").alias("line_count"),
        *[
            money_total("revenue", has_type(txn_type)).alias(name)
            for name, txn_type in revenue_cols.items()
        ],
    )
    code_counts = lines.groupBy("invoice_no").agg(
        F.count_distinct("stock_code").alias("distinct_codes")
    )
    return totals.join(code_counts, "invoice_no").select(
        *totals.drop(*revenue_cols).columns,
        "distinct_codes",
        *revenue_cols,
        sum(map(F.col, revenue_cols)).cast(MONEY).alias("net_revenue"),
    )


def _alias_customer_key_as_id(df: DataFrame) -> DataFrame:
    """Use `customer_key` as `customer_id`. The fact table only stores the key, which is equivalent for these KPIs."""
    return df.withColumn(
        "customer_id", F.nullif("customer_key", F.lit(UNKNOWN_CUSTOMER))
    )


def dashboard_kpis(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return one row with net revenue, customers, orders, return rate and average order value.

    Average order value is net revenue divided by the number of contributing invoices, including cancellations. If
    `warehouse` is set to a build's target path, its fact table is read instead of the raw table.
    """
    if warehouse:
        return compute_kpis(
            _alias_customer_key_as_id(read_stored_tables(spark, warehouse)["fct_sales"])
        )
    return compute_kpis(stage_invoice_lines(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact KPIs for every combination of the month, weekday and country filters.

    Distinct order and customer counts are not additive across cells, so every combination is precomputed.
    An unused filter is labelled '(all)'.
    """
    return build_filter_cube(stage_invoice_lines(spark, data_dir))


def revenue_by_country(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return net revenue, orders and customers by the customer's primary country, with guests under 'Unknown'.

    This follows the customer dimension's country; `guest_share_by_country` uses the country on the invoice line.
    If `warehouse` is set to a build's target path, its fact and customer tables are read instead of the raw table.
    """
    if warehouse:
        tables = read_stored_tables(spark, warehouse)
        return compute_country_revenue(
            _alias_customer_key_as_id(tables["fct_sales"]),
            _alias_customer_key_as_id(tables["dim_customer"]),
        )
    lines = stage_invoice_lines(spark, data_dir)
    return compute_country_revenue(lines, most_frequent_countries(lines))


def guest_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guest share of sales by invoice line country and year.

    The customer dimension's unknown member hides this breakdown. Where the share is high, customer analyses cover
    only part of the market.
    """
    return compute_guest_shares(stage_invoice_lines(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice with its timestamp, customer, size and revenue by transaction type.

    This is the base table for order value and basket size analysis.
    """
    return aggregate_by_invoice(stage_invoice_lines(spark, data_dir))
