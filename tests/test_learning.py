"""Tests for the ML models: holdout performance, data leakage and robustness to edge-case data."""

import random
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from itertools import islice
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tallyhouse import catalog, crosscheck
from tallyhouse.learning import customer_value, demand, recommendations
from tallyhouse.learning.anomalies import score_invoices
from tallyhouse.warehouse.staging import stage
from tests.helpers import (
    run_duckdb_query,
    frame,
    line,
    configure_for_large_data,
    raw,
    sorted_rows,
    side_by_side,
    write_tables,
)

CUTOFFS = {
    "repurchase_model": customer_value.REPURCHASE_CUTOFF,
    "customer_spend_forecast": customer_value.SPEND_CUTOFF,
    "product_demand_forecast": demand.FIRST_WEEK,
    "product_recommendations": recommendations.CUTOFF,
}
# The columns that must not depend on held-out data, keys first.
PREDICTION_COLUMNS = {
    "repurchase_model": ["customer_id", "probability"],
    "customer_spend_forecast": ["customer_id", "predicted_revenue"],
    "product_demand_forecast": ["stock_code", "week_start", "forecast_units"],
    "product_recommendations": ["customer_id", "place", "stock_code", "score"],
    "product_category_model": ["product_key", "predicted_category"],
}
MODELS = [*PREDICTION_COLUMNS, "customer_clusters", "invoice_anomaly_scores"]
TABLES = ("ordinary", "odd", "empty")


def mask_held_out_data(name: str, data_dir: str, output_dir: Path) -> str:
    """Write a copy of the model's input, truncated at its cutoff or with its held-out labels corrupted."""
    if name in CUTOFFS:
        cutoff_filter = [("invoicedate", "<", datetime.combine(CUTOFFS[name], time()))]
        lines = pq.read_table(
            Path(data_dir, "invoice_lines.parquet"), filters=cutoff_filter
        )
        return write_tables(output_dir, {"invoice_lines": lines.to_pylist()})
    products = pq.read_table(Path(data_dir, "product_register.parquet")).to_pylist()
    for product in products:
        if product["category"] and product["product_key"] % 5 == 0:
            product["category"] = "wrong"
    return write_tables(output_dir, {"product_register": products})


@pytest.fixture(scope="module")
def folders(medium_data, odd_data, empty_data):
    return dict(zip(TABLES, (medium_data, odd_data, empty_data)))


@pytest.fixture(scope="module")
def result(spark, folders, tmp_path_factory):
    """Yield a getter for a model's output on a dataset in TABLES, or with held-out data masked ("blind")."""
    masked_dir = tmp_path_factory.mktemp("blind")

    def run_model(session, name, tables):
        if tables == "odd":
            configure_for_large_data(session)
        data_dir = folders.get(tables) or mask_held_out_data(
            name, folders["ordinary"], masked_dir / name
        )
        return catalog.jobs()[name](session, data_dir).toArrow()

    cases = [
        *((name, tables) for name in MODELS for tables in TABLES),
        *((name, "blind") for name in PREDICTION_COLUMNS),
    ]
    with side_by_side(spark, run_model, cases) as futures:
        yield lambda name, tables="ordinary": futures[name, tables].result().to_pandas()


def query(data_dir: str, columns: str, source: str, clauses: str = "") -> list[tuple]:
    return sorted_rows(
        run_duckdb_query(
            data_dir,
            f"SELECT {columns} FROM ({crosscheck.render_statement(source)}) {clauses}",
        )
    )


def to_sorted_tuples(df: pd.DataFrame, *columns: str) -> list[tuple]:
    return sorted(df[list(columns)].itertuples(index=False, name=None))


@pytest.mark.parametrize("name", PREDICTION_COLUMNS)
def test_held_out_data_does_not_leak_into_predictions(result, name):
    columns = PREDICTION_COLUMNS[name]
    full_df, masked_df = (
        result(name, dataset).sort_values(columns, ignore_index=True)
        for dataset in ("ordinary", "blind")
    )
    pd.testing.assert_frame_equal(full_df[columns], masked_df[columns], rtol=1e-6)


class TestCustomerValue:
    @pytest.mark.parametrize("tables", TABLES)
    def test_every_pre_cutoff_customer_has_probability_and_label(
        self, result, folders, tables
    ):
        label_columns = "customer_id, bool_or(invoice_date BETWEEN '2011-09-11' AND '2011-12-09') AS outcome"
        cutoff_clause = "GROUP BY ALL HAVING min(invoice_date) < '2011-09-11'"
        predictions = result("repurchase_model", tables)
        expected = query(
            folders[tables], label_columns, "customer_sale_lines", cutoff_clause
        )
        assert to_sorted_tuples(predictions, "customer_id", "repurchased") == expected
        assert predictions.probability.between(0, 1).all()

    def test_repurchase_roc_auc_meets_threshold(self, result):
        predictions = result("repurchase_model")
        n_pos = predictions.repurchased.sum()
        n_neg = (~predictions.repurchased).sum()
        roc_auc = (
            (
                predictions.probability.rank()[predictions.repurchased].sum()
                - n_pos * (n_pos + 1) / 2
            )
            / n_pos
            / n_neg
        )
        assert roc_auc >= 0.75

    @pytest.mark.parametrize("tables", TABLES)
    def test_every_pre_cutoff_customer_has_forecast_and_actual_spend(
        self, result, folders, tables
    ):
        spend_columns = "customer_id, sum(if(invoice_date - DATE '2011-06-13' BETWEEN 0 AND 179, revenue, 0)) AS spend"
        cutoff_clause = "GROUP BY ALL HAVING min(invoice_date) < '2011-06-13'"
        forecasts = result("customer_spend_forecast", tables)
        expected = query(
            folders[tables], spend_columns, "customer_sale_lines", cutoff_clause
        )
        assert to_sorted_tuples(forecasts, "customer_id", "actual_revenue") == expected
        assert forecasts.predicted_revenue.between(0, np.inf, inclusive="left").all()

    def test_spend_forecast_tracks_actual_rank_and_total(self, result):
        forecasts = result("customer_spend_forecast")
        predicted = forecasts.predicted_revenue
        actual = forecasts.actual_revenue.astype(float)
        assert predicted.rank().corr(actual.rank()) >= 0.5
        assert 0.5 <= predicted.sum() / actual.sum() <= 2

    def test_rejects_horizon_that_causes_leakage(self, spark):
        with pytest.raises(ValueError, match="horizon"):
            customer_value.predict_repurchase(
                stage(raw(spark, line())), horizon_days=400
            )


class TestDemand:
    @staticmethod
    def weekly_units(data_dir):
        columns = "stock_code, floor((invoice_date - DATE '2011-11-07') / 7)::INT AS week, sum(quantity) AS units"
        rows = query(data_dir, columns, "product_sale_lines", "GROUP BY ALL")
        return Counter({(code, week): int(units or 0) for code, week, units in rows})

    @pytest.mark.parametrize("tables", TABLES)
    def test_every_pre_cutoff_product_has_four_week_forecast(
        self, result, folders, tables
    ):
        forecasts = result("product_demand_forecast", tables)
        units = self.weekly_units(folders[tables])
        assert to_sorted_tuples(
            forecasts, "stock_code", "week_start", "actual_units"
        ) == [
            (code, demand.FIRST_WEEK + timedelta(weeks=week), units[code, week])
            for code in sorted({code for code, week in units if week < 0})
            for week in range(4)
        ]
        assert forecasts.forecast_units.between(0, np.inf, inclusive="left").all()

    def test_forecast_beats_naive_last_week_baseline(self, result, folders):
        forecasts = result("product_demand_forecast")
        units = self.weekly_units(folders["ordinary"])
        actual = forecasts.actual_units
        last_week = forecasts.stock_code.map(lambda code: units[code, -1])
        assert (forecasts.forecast_units - actual).abs().sum() <= (
            last_week - actual
        ).abs().sum()
        assert 0.5 <= forecasts.forecast_units.sum() / actual.sum() <= 2

    def test_seasonal_growth_is_smooth_and_shrinks_to_one_for_small_baselines(self):
        increments = np.diff(
            [
                demand.seasonal_growth(units, 100_000)
                for units in range(0, 1_000_000, 1000)
            ]
        )
        assert 0 < increments.min() and increments.max() < 0.011
        assert demand.seasonal_growth(800_000, 100_000) == pytest.approx(8, rel=0.02)
        assert demand.seasonal_growth(800, 1) == pytest.approx(1, rel=0.02)
        assert demand.seasonal_growth(0, 0) == 1


class TestRecommendations:
    @staticmethod
    def purchases(data_dir, comparison):
        clauses = f"WHERE customer_id IS NOT NULL AND invoice_date {comparison} '2011-09-11' GROUP BY ALL"
        line_counts = defaultdict(dict)
        for customer, code, count in query(
            data_dir, "customer_id, stock_code, count(*)", "product_sale_lines", clauses
        ):
            line_counts[customer][code] = count
        return line_counts

    @pytest.mark.parametrize("tables", ["odd", "empty"])
    def test_recommendations_match_brute_force_scoring(
        self, spark, result, folders, tables
    ):
        history = self.purchases(folders[tables], "<")
        purchases = [
            (customer, code) for customer in history for code in history[customer]
        ]
        clusters_df = recommendations.cluster_by_purchases(
            frame(spark, "customer_id long, stock_code string", purchases)
        )
        clusters = dict(sorted_rows(clusters_df, "customer_id", "taste"))
        buyers = Counter(code for _, code in purchases)
        cluster_buyers = Counter((clusters[buyer], code) for buyer, code in purchases)

        def score_product(customer, code):
            return cluster_buyers[
                clusters[customer], code
            ] + recommendations.PRIOR_PURCHASES * buyers[code] / len(purchases)

        expected = []
        for customer in sorted(history):
            ranked = sorted(
                (-score_product(customer, code), code)
                for code in buyers.keys() - history[customer].keys()
            )
            expected += [
                (customer, rank, code) for rank, (_, code) in enumerate(ranked[:10], 1)
            ]
        assert (
            to_sorted_tuples(
                result("product_recommendations", tables),
                "customer_id",
                "place",
                "stock_code",
            )
            == expected
        )

    def test_purchases_outside_top_three_affect_recommendations(self, spark):
        staples = ["1", "2", "3"] * 2
        kitchen = ["pan", "lid", "whisk"]
        garden = ["rake", "hose", "seed"]
        baskets = [
            staples + (kitchen if customer % 2 else garden) for customer in range(40)
        ]
        baskets += [staples + ["pan"], staples + ["rake"]]
        lines = [
            line(stockcode=code, customer_id=customer)
            for customer, codes in enumerate(baskets)
            for code in codes
        ]
        recs = recommendations.recommend_products(
            stage(raw(spark, *lines)), size=2, prior=10
        )
        actual = sorted_rows(
            recs.where("customer_id >= 40"), "customer_id", "stock_code"
        )
        assert actual == [(40, "lid"), (40, "whisk"), (41, "hose"), (41, "seed")]

    def test_every_customer_gets_ten_unpurchased_products_ranked_by_score(
        self, result, folders
    ):
        history = self.purchases(folders["ordinary"], "<")
        recs = result("product_recommendations")
        assert set(recs.customer_id) == set(history)
        for customer, customer_recs in recs.sort_values("place").groupby("customer_id"):
            assert list(customer_recs.place) == list(range(1, 11))
            assert len(set(customer_recs.stock_code) - set(history[customer])) == 10
            assert customer_recs.score.is_monotonic_decreasing

    def test_hit_rate_is_comparable_to_popularity_baseline(self, result, folders):
        history, held_out = (
            self.purchases(folders["ordinary"], comparison)
            for comparison in ("<", ">=")
        )
        popular = [
            code
            for code, _ in Counter(
                code for purchased in history.values() for code in purchased
            ).most_common()
        ]
        baseline_hits = sum(
            code in held_out[customer]
            for customer, purchased in history.items()
            for code in islice((code for code in popular if code not in purchased), 10)
        )
        recs = to_sorted_tuples(
            result("product_recommendations"), "customer_id", "stock_code"
        )
        assert (
            sum(code in held_out[customer] for customer, code in recs)
            >= 0.8 * baseline_hits
        )


class TestCategories:
    @pytest.mark.parametrize("tables", TABLES)
    def test_every_product_gets_category_from_training_labels(
        self, result, folders, tables
    ):
        predictions = result("product_category_model", tables)
        split_expr = "CASE WHEN category IS NULL THEN 'unlabelled' WHEN product_key % 5 = 0 THEN 'test' ELSE 'train' END"
        expected = run_duckdb_query(
            folders[tables],
            f"SELECT product_key, {split_expr} AS split FROM product_register",
        )
        assert to_sorted_tuples(predictions, "product_key", "split") == sorted_rows(
            expected
        )
        train_labels = set(predictions.category[predictions.split == "train"])
        predicted = predictions.predicted_category
        assert (
            predicted.isin(train_labels) if train_labels else predicted.isna()
        ).all()

    def test_held_out_accuracy_meets_threshold(self, result):
        held_out = result("product_category_model").query("split == 'test'")
        assert (held_out.predicted_category == held_out.category).mean() >= 0.65


class TestClusters:
    @pytest.mark.parametrize("tables", TABLES)
    def test_every_customer_is_assigned_to_one_of_six_clusters(
        self, result, folders, tables
    ):
        customers = result("customer_clusters", tables)
        assert to_sorted_tuples(customers, "customer_id") == query(
            folders[tables], "DISTINCT customer_id", "customer_sale_lines"
        )
        assert customers.cluster.between(0, 5).all()

    def test_clusters_are_compact_and_match_nearest_centroid(self, result):
        customers = result("customer_clusters")
        log_features = np.log1p(
            customers[["recency_days", "frequency", "monetary"]]
            .astype(float)
            .clip(lower=0)
        )
        scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
        centroids = scaled.groupby(customers.cluster).mean()
        distances = pd.DataFrame(
            {
                cluster: ((scaled - centroid) ** 2).sum(axis=1)
                for cluster, centroid in centroids.iterrows()
            }
        )
        assert (distances.idxmin(axis=1) == customers.cluster).mean() >= 0.95
        inertia = (
            ((scaled - centroids.loc[customers.cluster].to_numpy()) ** 2)
            .to_numpy()
            .sum()
        )
        assert inertia <= 0.3 * (scaled**2).to_numpy().sum()


class TestAnomalies:
    @pytest.mark.parametrize("tables", TABLES)
    def test_every_invoice_has_finite_score(self, result, folders, tables):
        scores = result("invoice_anomaly_scores", tables)
        assert to_sorted_tuples(scores, "invoice_no") == query(
            folders[tables], "DISTINCT invoice_no", "stage_invoice_lines"
        )
        assert scores.score.between(0, np.inf, inclusive="left").all()

    def test_review_rate_is_low_on_typical_data(self, result):
        assert 0 < result("invoice_anomaly_scores").needs_review.mean() < 0.05

    def test_flags_injected_anomalies_but_not_regular_wholesale_orders(self, spark):
        rng = random.Random(3)
        base_quantities = {**dict.fromkeys(range(1, 20), 3), 20: 600}
        lines = [
            line(
                f"{customer}-{invoice_index}",
                code,
                base_quantity * rng.randint(1, 3),
                customer_id=customer,
            )
            for customer, base_quantity in base_quantities.items()
            for invoice_index in range(30)
            for code in rng.sample("123456", rng.randint(1, 3))
        ]
        # Synthetic anomalies: a misplaced decimal point and a wholesale quantity entered for a low-volume customer.
        lines += [
            line("slipped", "1", 3, price=250.0, customer_id=1),
            line("bulk", "1", 1200, customer_id=2),
        ]
        flagged_df = score_invoices(stage(raw(spark, *lines))).where("needs_review")
        assert sorted_rows(flagged_df, "invoice_no", "reason") == [
            ("bulk", "largest_quantity"),
            ("slipped", "unit_price"),
        ]
