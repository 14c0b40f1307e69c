"""Worked examples for warehouse models, dashboard metrics and revenue trends."""

from math import sqrt

from tests.helpers import line
from tests.worked import Example, refund, sale

EXAMPLES = [
    Example(
        "stage_invoice_lines",
        "halves go away from zero and a missing price gives no revenue",
        [
            line("c1", quantity=-1, price=0.125, description=" MUG\t"),
            line("2", price=float("nan"), description="nan"),
        ],
        [("2", "nan", None, "SALE"), ("c1", "MUG", -0.13, "CANCELLATION")],
        "invoice_no description revenue transaction_type",
    ),
    Example(
        "dim_date",
        "a gap is filled, and New Year lies in the old year's last week",
        [sale(1, "2010-01-02 23:59"), sale(1, "2010-01-04")],
        [(20100102, 6, True, 53), (20100103, 7, True, 53), (20100104, 1, False, 1)],
        "date_key day_of_week is_weekend week_of_year",
    ),
    Example(
        "dim_product",
        "repeats vote and null wins a tie",
        [
            *[line(description=text) for text in "BBA"],
            *[line(stockcode="2", description=text) for text in ("A", None)],
        ],
        [("10001", "B"), ("2", None)],
        "stock_code description",
    ),
    Example(
        "dim_customer",
        "padding is one country, and the unknown member is always there",
        [line(country=country) for country in ("Z", " Z", "A")],
        [("8f14e45fceea167a5a36dedd4bea2543", 7, "Z"), ("UNKNOWN", None, "Unknown")],
    ),
    Example(
        "fct_sales",
        "repeats stay and a guest has the unknown key",
        [line(), line(), line(customer_id=None)],
        [*[(20100301, "8f14e45fceea167a5a36dedd4bea2543")] * 2, (20100301, "UNKNOWN")],
        "date_key customer_key",
    ),
    Example(
        "fact_partitioned_write",
        "midnight parts an invoice",
        [
            line(at="2010-03-01 23:59"),
            line(at="2010-03-01 23:59"),
            line(at="2010-03-02", price=None),
        ],
        [("2010-03-01", "SALE", 2, 1, 5), ("2010-03-02", "SALE", 1, 1, 0)],
    ),
    Example(
        "dashboard_kpis",
        "shipping is net but no sale, and a write-off counts only its customer",
        [
            sale(1, "2010-01-01", 40),
            sale(1, "2010-01-01", 6, "POST"),
            refund(None, "2010-01-02", 10),
            sale(2, "2010-01-03", -9),
        ],
        [(36, 2, 2, 0.25, 18)],
    ),
    Example(
        "dashboard_cube",
        "an invoice in two cells counts once in their total",
        [sale(1, "2010-03-01", 4, country="A"), sale(1, "2010-03-01", 6, country=None)],
        [
            (month, weekday, country, revenue, 1, 1, 0)
            for month in ("(all)", "2010-03")
            for weekday in ("(all)", "Monday")
            for country, revenue in (("(all)", 10), ("A", 4), ("Unknown", 6))
        ],
    ),
    Example(
        "revenue_by_country",
        "write-offs vote for the main country, and guests are unknown",
        [
            sale(1, "2010-01-01", 6, country="A"),
            *[sale(1, "2010-01-02", -1, country="B")] * 2,
            sale(None, "2010-01-01", 2),
        ],
        [("B", 6, 1, 1, 0.75), ("Unknown", 2, 1, 0, 0.25)],
    ),
    Example(
        "guest_share_by_country",
        "no share of nothing",
        [
            sale(1, "2010-12-31", 3),
            sale(None, "2010-01-01", 1, country=" Brevania"),
            sale(None, "2011-01-01", 0, country=None),
        ],
        [("Brevania", 2010, 2, 1, 4, 1, 0.25), ("Unknown", 2011, 1, 1, 0, 0, None)],
    ),
    Example(
        "invoice_totals",
        "lines that disagree on time and customer",
        [
            line(customer_id=9),
            line(customer_id=None, at="2010-03-01 09:00"),
            line(stockcode="DOT"),
            line(stockcode=None, quantity=-1),
        ],
        [("100", "2010-03-01 09:00", 7, 4, 2, 5, 2.5, 0, 7.5)],
    ),
    Example(
        "return_rate_by_year",
        "a return counts in its own year, and a gap has no rate",
        [
            sale(1, "2008-12-31", 8),
            refund(1, "2008-12-31", 2),
            refund(1, "2009-01-01", 3),
            sale(1, "2011-01-01", 5),
        ],
        [(2008, 8, 2, 0.25, None), (2009, 0, 3, None, 0.25), (2011, 5, 0, 0, None)],
    ),
    Example(
        "return_rate_by_basis",
        "one dear unit back is much by revenue and little by units",
        [
            sale(1, "2010-01-01", 9),
            sale(2, "2010-01-01", 1, price=91.0),
            refund(2, "2010-01-02", 1, price=91.0),
        ],
        [(2010, 2, 1, 0.5, 0.1, 0.91)],
    ),
    Example(
        "year_over_year_revenue",
        "a month that is cut short meets the same days",
        [
            sale(1, "2010-03-09 23:59", 4),
            sale(1, "2010-03-10", 50),
            sale(1, "2011-02-01", 1),
            sale(1, "2011-03-09", 5),
        ],
        [
            ("2010-03", 54, False, None, None),
            ("2011-02", 1, False, None, None),
            ("2011-03", 5, True, 4, 25),
        ],
    ),
    Example(
        "daily_revenue_trailing",
        "a sale leaves the windows after 7 and 28 days",
        [sale(1, "2010-01-01", 5), sale(None, "2010-01-29", 2)],
        [
            ("2010-01-01", 5, 5, 5, 1),
            *[
                (f"2010-01-{day:02}", 0, 5 if day <= 7 else 0, 5, 1)
                for day in range(2, 29)
            ],
            ("2010-01-29", 2, 2, 2, 0),
        ],
    ),
    Example(
        "revenue_growth_bridge",
        "each cause once",
        [
            sale(1, "2010-01-01", 1),
            *[
                sale(customer_id, "2010-02-01", qty)
                for customer_id, qty in ((2, 10), (3, 20), (4, 40), (None, 9))
            ],
            *[
                sale(customer_id, "2010-03-01", qty)
                for customer_id, qty in ((1, 2), (2, 13), (3, 15), (5, 7), (None, 8))
            ],
        ],
        [
            ("2010-01-01", 0, 1, 0, 0, 0, 0, 0, 1),
            ("2010-02-01", 1, 70, 0, 0, 0, -1, 9, 79),
            ("2010-03-01", 79, 7, 2, 3, -5, -40, -1, 45),
        ],
    ),
    Example(
        "revenue_seasonality",
        "empty months count in the mean, and only whole years are used",
        [
            sale(1, sale_date, qty)
            for sale_date, qty in (
                ("2009-12-01", 3),
                ("2010-11-30", 9),
                ("2010-12-01", 5),
                ("2011-12-01", 7),
            )
        ],
        [
            (1, "2009-12", "December", 3, 3, 2),
            (1, "2010-11", "November", 9, 9, 1),
            (2, "2010-12", "December", 5, 12, 1),
        ],
    ),
    Example(
        "monthly_price_index",
        "weighted prices across a gap, and an article that skipped a month isn't matched",
        [
            sale(1, "2010-01-01", 10),
            sale(1, "2010-01-01", 10, "2"),
            sale(1, "2010-01-01", 1, "3"),
            sale(1, "2010-03-01", 4),
            sale(1, "2010-03-01", 1, price=6.0),
            sale(1, "2010-03-01", 20, "2"),
            sale(1, "2010-03-01", 50, "2", price=0.0),
            sale(1, "2010-04-01", 1, "3", price=9.0),
        ],
        [
            ("2010-01", 0, 1, 1, 100),
            (
                "2010-03",
                2,
                sqrt(30 / 20 * 30 / 25),
                sqrt(25 / 20 * 30 / 30),
                100 * sqrt(1.8),
            ),
            ("2010-04", 0, 1, 1, 100 * sqrt(1.8)),
        ],
    ),
]
