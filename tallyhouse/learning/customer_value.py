"""Repurchase probability and customer spend models.

Both models train on snapshots: a customer's history as of an earlier date, labelled with the outcome that followed.
One snapshot is the latest whose outcome is known at the cutoff. The other is taken a year before the cutoff to
capture seasonality. Data from the cutoff onwards is held out and used only for evaluation.
"""

import logging
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import money_total
from tallyhouse.learning.metrics import compute_forecast_error
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse.staging import filter_customer_sales, stage_invoice_lines

log = logging.getLogger(__name__)

REPURCHASE_CUTOFF = date(2011, 9, 11)
SPEND_CUTOFF = date(2011, 6, 13)

SEASONAL_LAG = timedelta(weeks=52)
# Decay time constant: a purchase's weight in the recent purchase rate falls by a factor of e in this many days.
MEMORY_DAYS = 120


def build_snapshots(lines: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Aggregate each customer's purchases before each `snapshot` date and within the horizon starting on it."""
    horizon = timedelta(days=horizon_days)
    if not timedelta() < horizon <= SEASONAL_LAG:
        raise ValueError(
            f"the horizon must be 1 to {SEASONAL_LAG.days} days, or training would see held-out days"
        )
    snapshot_dates = sorted({cutoff - SEASONAL_LAG, cutoff - horizon, cutoff})
    age_days = F.datediff("snapshot", "invoice_date")
    in_history = age_days > 0
    in_horizon = age_days.between(1 - horizon_days, 0)
    return materialize(
        filter_customer_sales(lines)
        .groupBy("customer_id", "invoice_date")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("snapshot", F.explode(F.lit(snapshot_dates)))
        .groupBy("customer_id", "snapshot")
        .agg(
            F.min(F.when(in_history, age_days)).alias("recency"),
            F.max(F.when(in_history, age_days)).alias("tenure"),
            F.count_if(in_history).alias("visits"),
            F.sum(F.when(in_history, F.exp(-age_days / MEMORY_DAYS))).alias(
                "recent_visits"
            ),
            F.greatest(
                money_total("revenue", in_history).cast("double"), F.lit(0.0)
            ).alias("spend"),
            F.count_if(in_horizon).alias("coming_visits"),
            money_total("revenue", in_horizon).alias("coming_spend"),
        )
        .filter(F.col("visits") > 0)
    )


def _build_feature_vector(cutoff: date) -> Column:
    recency = F.col("recency")
    tenure = F.col("tenure")
    visits = F.col("visits")
    visits_missed = recency * visits / tenure
    return array_to_vector(
        F.array(
            F.ln(recency),
            F.ln(tenure),
            F.ln(visits),
            F.ln(F.col("recent_visits") + 0.01),
            F.log1p(visits_missed),
            F.log1p(F.col("spend") / visits),
            F.col("snapshot").isin(cutoff, cutoff - SEASONAL_LAG).cast("double"),
        )
    )


def _fit_predict(
    snapshots: DataFrame, cutoff: date, family: str, label: Column, fallback: Column
) -> DataFrame:
    """Fit a generalized linear model on earlier snapshots and return the cutoff's snapshots with a `prediction`.

    If the training data has fewer than two distinct labels, skip fitting and predict `fallback`.
    """
    features_df = snapshots.withColumns(
        {"features": _build_feature_vector(cutoff), "label": label.cast("double")}
    )
    train_df = features_df.filter(F.col("snapshot") < cutoff)
    test_df = features_df.filter(F.col("snapshot") == cutoff)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return test_df.withColumn("prediction", fallback)
    return (
        GeneralizedLinearRegression(family=family, regParam=0.001, tol=1e-4)
        .fit(train_df)
        .transform(test_df)
    )


def _visits_at_past_rate(horizon_days: int) -> Column:
    return F.col("visits") * horizon_days / (F.col("tenure") + horizon_days)


def predict_repurchase(
    lines: DataFrame, cutoff: date = REPURCHASE_CUTOFF, horizon_days: int = 90
) -> DataFrame:
    """Predict each customer's repurchase probability with logistic regression on recency, tenure and frequency."""
    repurchased = F.col("coming_visits") > 0
    fallback = 1 - F.exp(-_visits_at_past_rate(horizon_days))
    scored = _fit_predict(
        build_snapshots(lines, cutoff, horizon_days),
        cutoff,
        "binomial",
        repurchased,
        fallback,
    )
    return scored.select(
        "customer_id",
        F.col("prediction").alias("probability"),
        repurchased.alias("repurchased"),
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the holdout ROC AUC of `predict_repurchase` output, or None unless both classes are present."""
    if predictions.select("repurchased").distinct().count() < 2:
        return None
    labelled = predictions.withColumn("label", F.col("repurchased").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )


def forecast_spend(
    lines: DataFrame, cutoff: date = SPEND_CUTOFF, horizon_days: int = 180
) -> DataFrame:
    """Forecast spend as purchase days, from a Poisson regression, times the customer's average spend per such day.

    The average is smoothed with one pseudo-observation of typical spend across all customers, which stabilises it
    for new customers.
    """
    snapshots = build_snapshots(lines, cutoff, horizon_days)
    geometric_mean = F.expm1(F.avg(F.log1p(F.col("spend") / F.col("visits"))))
    (prior_spend,) = (
        snapshots.filter(F.col("snapshot") == cutoff)
        .agg(F.zeroifnull(geometric_mean))
        .first()
    )
    spend_per_visit = (F.col("spend") + prior_spend) / (F.col("visits") + 1)
    scored = _fit_predict(
        snapshots,
        cutoff,
        "poisson",
        F.col("coming_visits"),
        _visits_at_past_rate(horizon_days),
    )
    return scored.select(
        "customer_id",
        (F.least("prediction", F.lit(horizon_days)) * spend_per_visit).alias(
            "predicted_revenue"
        ),
        F.col("coming_spend").alias("actual_revenue"),
    )


def repurchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = REPURCHASE_CUTOFF,
    horizon_days: int = 90,
) -> DataFrame:
    """Return each customer's probability of buying in the `horizon_days` from the cutoff, and the actual outcome.

    Lets win-back campaigns skip customers who would return anyway. The model trains on data before the cutoff. The
    default cutoff leaves 90 days for evaluation; use today as the cutoff to get a forecast.
    """
    predictions = predict_repurchase(
        stage_invoice_lines(spark, data_dir), cutoff, horizon_days
    )
    log.info(
        "area under the ROC curve on the held-out days: %s", area_under_roc(predictions)
    )
    return predictions


def customer_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = SPEND_CUTOFF,
    horizon_days: int = 180,
) -> DataFrame:
    """Return each customer's forecast and actual spend in the `horizon_days` from the cutoff.

    The forecast uses data before the cutoff and estimates the revenue lost if the customer churns. Logs the error
    on the holdout period.
    """
    forecasts = forecast_spend(
        stage_invoice_lines(spark, data_dir), cutoff, horizon_days
    )
    log.info(
        "on the held-out days: %s",
        compute_forecast_error(forecasts, "predicted_revenue", "actual_revenue"),
    )
    return forecasts
