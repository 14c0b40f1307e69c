"""Check that sketch estimates are within their stated error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from string import Template

import pytest

from tallyhouse import catalog, crosscheck
from tallyhouse.analytics.sketches import (
    find_frequent_products,
    estimate_distinct_counts,
)
from tests.helpers import (
    assert_tables_equal,
    run_duckdb_query,
    configure_for_large_data,
    sorted_rows,
    side_by_side,
)

JOBS = (
    "approx_active_customers",
    "approx_order_value_quantiles",
    "approx_rfm_scores",
    "approx_frequent_products",
)
TABLES = ("ordinary", "odd", "empty")


@pytest.fixture(scope="module")
def folders(medium_data, odd_data, empty_data):
    return dict(zip(TABLES, (medium_data, odd_data, empty_data)))


@pytest.fixture(scope="module")
def running(spark, folders):
    def run_job(session, name, tables):
        return catalog.jobs()[name](
            configure_for_large_data(session), folders[tables]
        ).toArrow()

    with side_by_side(
        spark, run_job, [(name, tables) for name in JOBS for tables in TABLES]
    ) as futures:
        yield futures


@pytest.fixture(params=TABLES)
def tables(request):
    return request.param


@pytest.fixture
def exact(folders, tables):
    """Return a DuckDB query runner that expands each `${name}` to the library's SQL statement of that name."""

    def run_query(sql):
        template = Template(sql)
        subqueries = {
            name: f"({crosscheck.render_statement(name)})"
            for name in template.get_identifiers()
        }
        return sorted_rows(
            run_duckdb_query(folders[tables], template.substitute(subqueries))
        )

    return run_query


def test_distinct_counts_are_within_five_percent_at_every_grain(running, tables, exact):
    expected = exact("""
        SELECT grain, period, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS invoices
        FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain,
                     unnest([strftime(invoice_date, '%Y-%m'), year(invoice_date) || '-Q' || quarter(invoice_date),
                             year(invoice_date)::VARCHAR, 'all']) AS period
              FROM ${sale_lines})
        GROUP BY ALL""")
    actual = sorted_rows(running["approx_active_customers", tables].result())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for estimates, counts in zip(actual, expected):
        assert estimates[2:] == pytest.approx(counts[2:], rel=0.05, abs=2)


def test_rollups_need_only_stored_monthly_sketches(spark, odd_data, tmp_path):
    estimates = catalog.jobs()["approx_active_customers"](
        spark, odd_data, str(tmp_path)
    ).toArrow()
    sketches_df = spark.read.parquet(str(tmp_path))
    assert sketches_df.count() == estimates["grain"].to_pylist().count("month")
    assert_tables_equal(estimate_distinct_counts(sketches_df), estimates)


def test_quantiles_are_observed_values_within_rank_error(running, tables, exact):
    expected = exact("""
        SELECT strftime(day, '%Y-%m') AS year_month, list(amount ORDER BY amount) AS amounts
        FROM (SELECT min(invoice_date) AS day, sum(revenue) AS amount FROM ${sale_lines} GROUP BY invoice_no)
        GROUP BY ALL""")
    actual = sorted_rows(running["approx_order_value_quantiles", tables].result())
    assert [row[:2] for row in actual] == [
        (month, len(values)) for month, values in expected
    ]
    for (_, num_orders, *quantiles), (_, values) in zip(actual, expected):
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.25, 0.5, 0.75, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - probability * num_orders) <= 0.005 * num_orders + 1
                for rank in ranks
            )


def test_rfm_scores_match_percentile_ranks_within_tolerance(running, tables, exact):
    expected = exact("""
        SELECT customer_id, min(DATE '2011-12-10' - invoice_date) AS recency_days,
               count(DISTINCT invoice_no) AS frequency, sum(revenue) AS monetary
        FROM ${customer_sale_lines} GROUP BY ALL""")
    actual = running["approx_rfm_scores", tables].result()
    assert (
        sorted_rows(actual, "customer_id", "recency_days", "frequency", "monetary")
        == expected
    )
    for measure, score_col in {
        "recency_days": "r_score",
        "frequency": "f_score",
        "monetary": "m_score",
    }.items():
        sign = -1 if measure == "recency_days" else 1
        pairs = sorted(
            (sign * value, score)
            for value, score in sorted_rows(actual, measure, score_col)
        )
        values = [value for value, _ in pairs]
        scores = [score for _, score in pairs]
        assert scores == sorted(scores)
        assert len(set(pairs)) == len(set(values))
        for value, score in set(pairs):
            pct_rank = bisect_left(values, value) / len(values)
            tolerance = 0.01 + 1 / len(values)
            assert (
                1 + math.floor(5 * (pct_rank - tolerance))
                <= score
                <= min(5, 1 + math.floor(5 * (pct_rank + tolerance)))
            )


def assert_frequent_items_within_tolerance(estimates, exact_counts):
    total = sum(exact_counts.values())
    reported_codes = {code for code, _, _ in estimates}
    assert {
        code for code, count in exact_counts.items() if count >= 0.005 * total
    } <= reported_codes
    for code, estimate, total_lines in estimates:
        assert total_lines == total
        assert exact_counts[code] >= 0.004 * total
        assert abs(estimate - exact_counts[code]) <= 0.001 * total


def test_finds_all_frequent_products_and_excludes_rare_ones(running, tables, exact):
    exact_counts = dict(
        exact(
            "SELECT stock_code, count(*) AS lines FROM ${product_sale_lines} GROUP BY ALL"
        )
    )
    assert_frequent_items_within_tolerance(
        sorted_rows(running["approx_frequent_products", tables].result()), exact_counts
    )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "CASE WHEN id % 200 = 0 THEN 'at the limit' WHEN id % 260 = 1 THEN 'below' WHEN id % 3 = 0 THEN 'hot' END"
    lines_df = spark.range(400_000).selectExpr(
        f"nvl({code_expr}, string(id)) AS stock_code", "'SALE' AS transaction_type"
    )
    assert_frequent_items_within_tolerance(
        sorted_rows(find_frequent_products(lines_df)),
        dict(sorted_rows(lines_df.groupBy("stock_code").count())),
    )
