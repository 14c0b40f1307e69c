"""Product category classifier trained on the descriptions of manually labelled products."""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import read_table

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
# Labelled products whose key is a multiple of this are held out for evaluation.
HOLDOUT_KEY_MODULUS = 5
# Tokens are hashed into this many buckets, so the model's size doesn't grow with the catalogue.
NUM_HASH_FEATURES = 1 << 16


def predict_categories(products: DataFrame) -> DataFrame:
    """Predict categories from description tokens with Naive Bayes, which is count-based and tolerates label noise."""
    split = F.when(F.isnull("category"), UNLABELLED).when(
        F.col("product_key") % HOLDOUT_KEY_MODULUS == 0, TEST
    )
    text = F.upper(F.lower(F.coalesce("description", F.lit(""))))
    tokenized_df = products.withColumns(
        {
            "split": split.otherwise(TRAIN),
            "words": F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0),
        }
    )
    output_cols = ["product_key", "stock_code", "category", "split"]
    train_df = tokenized_df.filter(F.col("split") == TRAIN)
    if train_df.isEmpty():
        return tokenized_df.select(
            *output_cols, F.lit(None).cast("string").alias("predicted_category")
        )

    indexer = StringIndexer(
        inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    model = Pipeline(stages=[hashing_tf, NaiveBayes()]).fit(indexer.transform(train_df))
    predicted_category = F.get(F.lit(indexer.labels), F.col("prediction").cast("int"))
    return model.transform(tokenized_df).select(
        *output_cols, predicted_category.alias("predicted_category")
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on the test split, or None if the split is empty."""
    is_correct = F.col("predicted_category") == F.col("category")
    return (
        predictions.filter(F.col("split") == TEST)
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
    )


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, training on 80% of the manually labelled ones.

    Predictions cover products that keyword rules miss, and those that contradict a label are worth reviewing.
    Logs the accuracy on the held-out 20%.
    """
    predictions = predict_categories(read_table(spark, data_dir, "product_register"))
    log.info("accuracy on the held-out products: %s", held_out_accuracy(predictions))
    return predictions
