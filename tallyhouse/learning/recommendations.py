"""Recommend new products to each customer based on the purchases of similar customers.

Customers are clustered by purchase history, and each cluster ranks the catalogue by its members' purchases.
No customer-product cross join is needed: a customer's top ten unpurchased products are always within the first
(10 + products purchased) of their cluster's ranking. Limiting candidates to that depth is exact, and the cost
scales linearly with the number of purchases.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import explode_sequence
from tallyhouse.operators.grouped import top_n_per_group
from tallyhouse.operators.joins import lookup, star_join
from tallyhouse.operators.windows import SplitWindow, running_sum
from tallyhouse.sources.scratch import materialize, release
from tallyhouse.warehouse.staging import filter_product_sales, stage_invoice_lines

log = logging.getLogger(__name__)

CUTOFF = date(2011, 9, 11)
NUM_CLUSTERS = 8
NUM_ITERATIONS = 2
# Weight of the global popularity prior, as a number of purchases. Shrinks small clusters towards the best sellers.
PRIOR_PURCHASES = 5000

_PURCHASE_KEY = ["customer_id", "stock_code"]


def _distinct_purchases(lines: DataFrame) -> DataFrame:
    return (
        filter_product_sales(lines)
        .filter(F.col("customer_id").isNotNull())
        .select(*_PURCHASE_KEY)
        .distinct()
    )


@dataclass(frozen=True)
class _Profiles:
    """Each product's buyer counts per cluster (`buyers`) and overall (`all_buyers`), and purchases per cluster."""

    articles: DataFrame
    purchases: list[int]
    prior: float

    @classmethod
    def of(cls, history: DataFrame, customers: DataFrame, prior: float) -> "_Profiles":
        buyer_counts = F.array(
            *[F.count_if(F.col("taste") == cluster) for cluster in range(NUM_CLUSTERS)]
        )
        products = lookup(history, customers, ["customer_id"], "inner").groupBy(
            "stock_code"
        )
        products = materialize(
            products.agg(buyer_counts.alias("buyers"), F.count("*").alias("all_buyers"))
        )
        purchase_counts = dict(customers.groupBy("taste").sum("owned").collect())
        return cls(
            products,
            [purchase_counts.get(cluster, 0) for cluster in range(NUM_CLUSTERS)],
            prior,
        )

    def share(
        self,
        cluster: int,
        excluded_buyers: Column | int = 0,
        excluded_purchases: Column | int = 0,
    ) -> Column:
        """Return a product's smoothed share of a cluster's purchases, after subtracting the excluded counts."""
        prior_count = self.prior * F.col("all_buyers") / max(sum(self.purchases), 1)
        smoothed_count = F.col("buyers")[cluster] - excluded_buyers + prior_count
        return smoothed_count / (
            self.purchases[cluster] - excluded_purchases + self.prior
        )


def cluster_by_purchases(
    history: DataFrame, prior: float = PRIOR_PURCHASES
) -> DataFrame:
    """Return each customer's product count (`owned`) and cluster (`taste`), given materialized distinct purchases.

    Clusters are initialised by MinHash, so similar purchase sets tend to start together. Each iteration reassigns
    customers to the cluster with the highest leave-one-out log-likelihood. Integer sums keep results deterministic.
    """
    initial_cluster = F.pmod(F.min(F.xxhash64("stock_code")), NUM_CLUSTERS).cast("int")
    customers = materialize(
        history.groupBy("customer_id").agg(
            F.count("*").alias("owned"), initial_cluster.alias("taste")
        )
    )
    for _ in range(NUM_ITERATIONS):
        profiles, previous_customers = (
            _Profiles.of(history, customers, prior),
            customers,
        )
        member_flags = [
            (F.col("taste") == cluster).cast("int") for cluster in range(NUM_CLUSTERS)
        ]
        shares = [
            profiles.share(cluster, flag, flag * F.col("owned"))
            for cluster, flag in enumerate(member_flags)
        ]
        log_likelihoods = F.array(
            *[F.sum(F.floor(F.log(share) * 1e6)) for share in shares]
        )
        best_cluster = (
            F.array_position(log_likelihoods, F.array_max(log_likelihoods)) - 1
        ).cast("int")
        joined = star_join(
            history, {"customer_id": customers, "stock_code": profiles.articles}
        )
        customers = materialize(
            joined.groupBy("customer_id", "owned").agg(best_cluster.alias("taste"))
        )
        release(previous_customers, profiles.articles)
    return customers


def recommend_products(
    lines: DataFrame,
    cutoff: date = CUTOFF,
    size: int = 10,
    prior: float = PRIOR_PURCHASES,
) -> DataFrame:
    """Return the top `size` unpurchased products for each customer with purchases before the cutoff.

    The score is an expected purchase count: the product's share in the cluster times the customer's purchase count.
    """
    history = materialize(
        _distinct_purchases(lines.filter(F.col("invoice_date") < cutoff))
    )
    customers = cluster_by_purchases(history, prior)
    profiles = _Profiles.of(history, customers, prior)
    shares = F.posexplode(F.array(*map(profiles.share, range(NUM_CLUSTERS)))).alias(
        "taste", "share"
    )
    cluster_rankings = SplitWindow(
        ["taste"], [F.desc("share"), "stock_code"]
    ).with_columns(
        profiles.articles.select("stock_code", shares), {"rank": running_sum(F.lit(1))}
    )
    ranks = explode_sequence(
        customers.withColumn("depth", F.col("owned") + size), "depth", "rank"
    )
    candidates = lookup(ranks, cluster_rankings, ["taste", "rank"], "inner").join(
        history, _PURCHASE_KEY, "anti"
    )
    top_products = top_n_per_group(candidates, ["customer_id"], ["rank"], size)
    return top_products.select(
        "customer_id",
        "place",
        "stock_code",
        (F.col("owned") * F.col("share")).alias("score"),
    )


def count_held_out_hits(
    recommendations: DataFrame, lines: DataFrame, cutoff: date = CUTOFF
) -> int:
    """Count the recommendations that the customer purchased on or after the cutoff."""
    return recommendations.join(
        _distinct_purchases(lines.filter(F.col("invoice_date") >= cutoff)),
        _PURCHASE_KEY,
        "semi",
    ).count()


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, size: int = 10
) -> DataFrame:
    """Recommend `size` unpurchased products to each customer, based on purchases before the cutoff.

    Logs how many recommendations were purchased on or after the cutoff.
    """
    lines = stage_invoice_lines(spark, data_dir)
    recommendations = materialize(recommend_products(lines, cutoff, size))
    log.info(
        "offers that were bought in the held-out days: %d",
        count_held_out_hits(recommendations, lines, cutoff),
    )
    return recommendations
