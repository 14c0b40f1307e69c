"""Market basket analysis. A basket is the set of products sold on one invoice; baskets of all sizes are included."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import ratio
from tallyhouse.operators.graphs import page_rank
from tallyhouse.operators.itemsets import frequent_pairs, frequent_itemsets
from tallyhouse.operators.partitions import spread
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse.staging import filter_product_sales, stage_invoice_lines

MIN_SHARED_BASKETS = 5
MIN_BUNDLE_BASKETS = 10
MIN_BUNDLE_SUPPORT = Fraction(5, 1000)


def _distinct_basket_items(lines: DataFrame) -> DataFrame:
    basket_items = (
        filter_product_sales(lines)
        .select("invoice_no", "stock_code")
        .toDF("basket", "item")
    )
    return materialize(spread(basket_items, "basket").distinct())


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()


def compute_pair_lift(
    lines: DataFrame, min_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Compute lift for frequent product pairs: observed co-occurrence divided by that expected by chance."""
    basket_items = _distinct_basket_items(lines)
    total_baskets = F.lit(_count_baskets(basket_items))
    return (
        frequent_pairs(basket_items, min_baskets)
        .withColumnsRenamed({"item_a": "code_a", "item_b": "code_b"})
        .withColumn(
            "lift", ratio("baskets", "baskets_a") * ratio(total_baskets, "baskets_b")
        )
    )


def compute_pagerank(
    lines: DataFrame,
    min_baskets: int = MIN_SHARED_BASKETS,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Run PageRank over products that share at least `min_baskets` baskets, weighting edges by shared basket count."""
    pairs = frequent_pairs(_distinct_basket_items(lines), min_baskets)
    edges = materialize(
        pairs.select("item_a", "item_b", "baskets").toDF("a", "b", "weight")
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "stock_code")


def find_frequent_itemsets(
    lines: DataFrame,
    min_baskets: int = MIN_BUNDLE_BASKETS,
    min_support: Fraction = MIN_BUNDLE_SUPPORT,
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of up to `max_size` products that meet both the `min_baskets` and `min_support` thresholds."""
    basket_items = _distinct_basket_items(lines)
    total_baskets = _count_baskets(basket_items)
    threshold = max(min_baskets, math.ceil(min_support * total_baskets))
    return frequent_itemsets(basket_items, threshold, max_size).select(
        F.array_join("items", "|").alias("codes"),
        F.array_size("items").alias("set_size"),
        "baskets",
        ratio("baskets", F.lit(total_baskets)).alias("support"),
    )


def basket_pairs(
    spark: SparkSession, data_dir: str, min_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Return product pairs that share at least `min_baskets` baskets, with their lift, for cross-selling.

    Best sellers co-occur frequently with everything. A lift well above 1 indicates a real association.
    """
    return compute_pair_lift(stage_invoice_lines(spark, data_dir), min_baskets)


def product_centrality(
    spark: SparkSession, data_dir: str, min_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph, weighted by shared basket count.

    A central product drives sales of other products, so a stockout costs more than its own revenue.
    """
    return compute_pagerank(stage_invoice_lines(spark, data_dir), min_baskets)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bundle candidates: itemsets of two to four products with at least ten baskets and 0.5% support."""
    return find_frequent_itemsets(stage_invoice_lines(spark, data_dir))
