"""Price-volume decomposition of monthly revenue changes, using products sold in both compared months."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, year_month
from tallyhouse.functions.money import ratio, total
from tallyhouse.warehouse.staging import filter_product_sales, stage_invoice_lines

# The four basket valuations: previous or current prices combined with previous or current quantities.
_PRICE_UNIT_PERIODS = [
    (price, units) for price in ("old", "new") for units in ("old", "new")
]


def _monthly_product_prices(lines: DataFrame) -> DataFrame:
    """Return each product's units and mean price per month (`new`) and for its previous month with sales (`old`)."""
    units = F.col("quantity").cast("decimal(19,0)")
    valid_sales = filter_product_sales(lines).filter(
        (units > 0) & (F.col("unit_price") > 0)
    )
    monthly_prices = valid_sales.groupBy(
        "stock_code", month_start("invoice_date").alias("month")
    ).agg(
        F.sum(units).cast("double").alias("units"),
        ratio(F.sum(units * F.col("unit_price")), F.sum(units)).alias("price"),
    )
    current = F.struct("month", "units", "price")
    previous = F.lag(current).over(Window.partitionBy("stock_code").orderBy("month"))
    return monthly_prices.select(current.alias("new"), previous.alias("old"))


def compute_chained_index(lines: DataFrame) -> DataFrame:
    """Compute a chained Fisher price index. Pre-aggregating by month pair bounds window sizes by the date range."""
    valuations = [
        F.expr(f"sum({price}.price * {units}.units) AS {price}_{units}")
        for price, units in _PRICE_UNIT_PERIODS
    ]
    month_pairs = (
        _monthly_product_prices(lines)
        .groupBy("new.month", F.col("old.month").alias("old_month"))
        .agg(F.count("*").alias("articles"), *valuations)
    )
    prior_months_window = Window.orderBy(F.unix_date("month")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_matched = F.col("matched")

    def compute_fisher_link(*ratios: tuple[str, str]) -> Column:
        laspeyres, paasche = (
            ratio(total(num, is_matched), total(denom, is_matched))
            for num, denom in ratios
        )
        return F.coalesce(F.sqrt(laspeyres * paasche), F.lit(1.0))

    links = (
        month_pairs.withColumn(
            "matched", F.col("old_month") == F.max("month").over(prior_months_window)
        )
        .groupBy("month")
        .agg(
            total("articles", is_matched).alias("matched_products"),
            compute_fisher_link(("new_old", "old_old"), ("new_new", "old_new")).alias(
                "price_link"
            ),
            compute_fisher_link(("old_new", "old_old"), ("new_new", "new_old")).alias(
                "volume_link"
            ),
        )
    )
    chained = links.withColumn(
        "price_index", 100 * F.product("price_link").over(Window.orderBy("month"))
    )
    return chained.select(
        year_month("month").alias("year_month"), *chained.drop("month").columns
    )


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a like-for-like chained Fisher price index (base 100), with monthly price and volume links.

    Each month is compared with the previous month with sales, using products sold at a positive price in both, so new
    and discontinued products affect neither link. If no products match, both links are 1.
    """
    return compute_chained_index(stage_invoice_lines(spark, data_dir))
