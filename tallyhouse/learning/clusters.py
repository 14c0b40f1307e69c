"""K-means customer clustering, as an alternative to rule-based segmentation."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.period import AS_OF
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse.marts import rfm_measures
from tallyhouse.warehouse.staging import filter_customer_sales, stage_invoice_lines

RFM_FEATURES = ("recency_days", "frequency", "monetary")


def cluster_customers(
    lines: DataFrame, num_clusters: int = 6, as_of: date = AS_OF, seed: int = 1
) -> DataFrame:
    """Cluster customers on RFM features, log-scaled and standardised so that a few wholesalers don't dominate."""
    measures = rfm_measures(filter_customer_sales(lines), ["customer_id"], as_of)
    customers = materialize(measures.withColumn("monetary", F.zeroifnull("monetary")))
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_FEATURES]
    means, stddevs = customers.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    scaled_features = [
        (value - mean) / stddev
        for value, mean, stddev in zip(log_features, means, stddevs)
        if stddev
    ]
    if not scaled_features:
        return customers.withColumn("cluster", F.lit(0))
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=60, tol=0.01, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def customer_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 6, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's RFM measures and k-means cluster (six clusters by default).

    Unlike segments, clusters are learned from the data instead of fixed thresholds. Cluster IDs are unordered.
    """
    return cluster_customers(stage_invoice_lines(spark, data_dir), num_clusters, as_of)
