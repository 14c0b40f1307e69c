"""Test cases for the audit, reconciliation and legacy ruleset jobs."""

from datetime import date, timedelta

from tests.helpers import line, make_message
from tests.odd_tables import HEADER
from tests.worked import RFM_SEGMENT_SALES, Example, refund, sale

NAN = float("nan")
SECOND_YEAR_SHEET = {"source_sheet": "Year 2010-2011"}
COUNTRY_CHANGE_SALES = [
    sale(1, "2010-01-31"),
    sale(1, "2010-02-01"),
    sale(2, "2010-01-01"),
    sale(2, "2010-02-01", country="X"),
]


def _build_daily_load_audit_case() -> tuple[list[dict], list[tuple]]:
    """Return the input lines and expected findings for the daily load audit.

    Each day has eight lines, except for the anomaly and boundary cases. One outlier line is dated months earlier.
    """
    edge_cases = {
        "2009-12-25": ([], "closed"),
        "2010-12-25": ([], "closed"),
        "2010-03-10": ([], "missing"),
        "2010-12-08": ([], "missing"),
        "2010-05-05": ([*range(8), *range(4)], "doubled"),
        "2010-05-06": ([*range(8), *range(3)], None),
        "2010-07-07": (range(1), "low"),
        "2010-07-08": (range(2), None),
        "2010-09-09": (range(900), "high"),
    }
    days = [str(date(2009, 12, 1) + timedelta(offset)) for offset in range(396)]
    cases_by_day = {day: edge_cases.get(day, (range(8), None)) for day in days}
    lines = [
        sale(customer, day)
        for day, (customers, _) in cases_by_day.items()
        for customer in customers
    ]
    return [*lines, sale(1, "2009-08-01")], [
        (day, finding) for day, (_, finding) in cases_by_day.items()
    ]


def _make_csv_lines(*texts: str) -> list[dict]:
    return [
        {"file_name": "a.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, 1)
    ]


EXAMPLES = [
    Example(
        "daily_load_audit",
        "lost days apart from yearly closures",
        *_build_daily_load_audit_case(),
        "full_date finding",
    ),
    Example(
        "raw_profile",
        "NaN is missing but blank text is not",
        [
            line(price=NAN, description=""),
            line(price=None, customer_id=None, description="nan"),
        ],
        [
            (name, 2, {"price": 2, "customer_id": 1}.get(name, 0))
            for name in "invoice stockcode description quantity invoicedate price customer_id country".split()
        ],
        "column_name row_count null_count",
    ),
    Example(
        "duplicate_line_report",
        "NaN equals null, and padding makes another line",
        [
            line("1", price=NAN),
            line("1", price=None, **SECOND_YEAR_SHEET),
            *[line("2")] * 3,
            line("2", country="Brevania "),
        ],
        [("1", 2, 2), ("2", 3, 1)],
        "invoice copies sheets",
    ),
    Example(
        "sheet_overlap_report",
        "a copy more in one sheet is not identical",
        [],
        [("1", 2, 1, 1, False), ("2", 1, 1, 1, True), ("3", 1, 1, 0, False)],
        tables={
            "sheet_first_year": [line("1"), line("1"), line("2"), line("3"), line("4")],
            "sheet_second_year": [line("1"), line("2"), line("3", quantity=2)],
        },
    ),
    Example(
        "check_unique_grain",
        "repeats apart from conflicts, null codes aside",
        [
            line("1"),
            line("1", **SECOND_YEAR_SHEET),
            line("2"),
            line("2", quantity=5),
            line("3", None),
            line("3", None),
        ],
        [("1", "10001", 2, 1, False), ("2", "10001", 2, 2, True)],
    ),
    Example(
        "check_relationships",
        "exact matches, the calendar's ends and no null orphans",
        [
            line(at="2009-11-30 23:59"),
            line(stockcode="10001 ", at="2009-12-01"),
            line(stockcode=None, country="BREVANIA", at="2011-12-31 23:59"),
            line(customer_id=None),
            line(country=None),
        ],
        [
            ("customer", "7|BREVANIA", 1),
            ("date", "2009-11-30", 1),
            ("product", "10001 ", 1),
        ],
        "dimension missing_value line_count",
        {
            "product_register": [{"product_key": 1, "stock_code": "10001"}],
            "customer_register": [
                {"customer_key": 1, "customer_id": "7", "country": "Brevania"}
            ],
        },
    ),
    Example(
        "description_conflicts",
        "placeholders are ignored and ties go to the smallest text",
        [
            *[
                sale(1, "2010-01-01", description=text)
                for text in ("MUG", " MUG\t", "nan", "nan", "nan")
            ],
            *[sale(1, "2010-02-01", description=text) for text in ("mug", "CUP")],
            *[
                sale(1, "2010-02-01", code="2", description=text)
                for text in ("PAN", "")
            ],
        ],
        [("1", 3, 4, "MUG", 2, "CUP")],
    ),
    Example(
        "price_outlier_lines",
        "exactly five times is no outlier, and nine prices are too few",
        [
            *[line(price=price) for price in [5.0] * 6 + [25.0, 25.01, 1.0, 0.99, 0.0]],
            *[line(stockcode="2", price=price) for price in [5.0] * 8 + [500.0]],
        ],
        [(0.99, 5), (25.01, 5)],
        "unit_price median_price",
    ),
    Example(
        "csv_reject_summary",
        "each reason with its first line and its share of the data lines",
        [],
        [
            ("a.csv", "malformed quantity", 1, 4, 0.25),
            ("a.csv", "wrong number of fields", 2, 3, 0.5),
        ],
        tables={
            "export_lines": _make_csv_lines(
                HEADER,
                "1,2,MUG,3,2010-03-01 10:00:00,1.5,7,X",
                "cut",
                "1,2,MUG,ten,2010-03-01 10:00:00,1.5,7,X",
                "cut",
            )
        },
    ),
    Example(
        "feed_delay_report",
        "each first issue once, and exactly 72 hours is not over",
        [],
        [("2010-03", 3, 1, 2, 2, 1, -0.5, 72.5)],
        tables={
            "invoice_feed": [
                *[make_message(1, sent="2010-03-01 09:30")] * 2,
                make_message(2, sent="2010-03-04 10:00"),
                make_message(3, sent="2010-03-04 10:30"),
                make_message(4, revision=2, sent="2010-03-30 10:00"),
            ]
        },
    ),
    Example(
        "transaction_type_summary",
        "the first matching rule gives the type",
        [
            line("c1", "POST", -2),
            line("a2", "POST"),
            line("3", "POST", -1),
            line("3", quantity=-4),
            line("3", "post", customer_id=None),
            line("4", quantity=None),
        ],
        [
            ("ADJUSTMENT", 1, 0, 1, 1, 2.5, False),
            ("CANCELLATION", 1, 0, 1, -2, -5, True),
            ("SALE", 2, 1, 2, 1, 2.5, True),
            ("SHIPPING", 1, 0, 1, -1, -2.5, True),
            ("WRITE_OFF", 1, 0, 1, -4, -10, False),
        ],
    ),
    Example(
        "revenue_reconciliation",
        "a line outside the calendar isn't counted again for its missing code",
        [
            sale(1, "2009-11-30", 5, None),
            sale(None, "2010-01-01", 7),
            sale(1, "2010-01-01", 3, None),
            refund(1, "2010-01-02"),
        ],
        [
            ("2009-11", 1, 1, 0, 0, 5, 0, 5, 0, 5),
            ("2010-01", 3, 0, 1, 2, 9, 6, 10, 7, 3),
        ],
    ),
    Example(
        "ruleset_type_diff",
        "the four ways in which the rules disagree",
        [
            line("c1", quantity=-1),
            line("2", "POST", -1),
            line("3", "post"),
            line("C4", "b", -2),
        ],
        [
            ("CANCELLATION", "ADJUSTMENT", 1, 1, -5),
            ("CANCELLATION", "WRITE_OFF", 1, 1, -2.5),
            ("SALE", "SHIPPING", 1, 1, 2.5),
            ("SHIPPING", "WRITE_OFF", 1, 1, -2.5),
        ],
    ),
    Example(
        "ruleset_revenue_bridge",
        "a repeated fee is first a repeat and then retyped",
        [
            *[sale(1, "2010-01-01", 10)] * 3,
            *[sale(1, "2010-01-01", 4, "AMAZONFEE")] * 2,
        ],
        [("2010-01", 38, 3, -24, -4, 10)],
    ),
    Example(
        "ruleset_segment_diff",
        "a customer whose only sale is a fee, and one who moved",
        [
            sale(1, "2010-01-01", 4, "B"),
            sale(2, "2010-01-01", 5),
            sale(2, "2010-02-01", 6, country="Osterune"),
        ],
        [("Lost", "Lost", 1, 1, 11), ("None", "Lost", 1, 0, 4)],
    ),
    Example(
        "check_target_schema",
        "the limits' borders, repeats once and no rule for a guest's country",
        [
            line(
                "1" * 20, quantity=2**31 - 1, price=0.0, customer_id=None, country=None
            ),
            *[line("1" * 21, quantity=2**31, price=0.0)] * 2,
            line(price=99_999_999.995, country=None),
        ],
        [
            *[
                ("max_length", name, int(name == "invoice_no"))
                for name in "invoice_no stock_code description country".split()
            ],
            *[
                ("not_null", name, int(name == "country"))
                for name in "stock_code quantity unit_price country".split()
            ],
            *[
                ("range", name, int(name != "revenue"))
                for name in "quantity unit_price revenue".split()
            ],
        ],
        "rule column_name violations",
    ),
    Example(
        "legacy_clean_lines",
        "lines that only cleaning makes equal both stay",
        [
            line(description="nan", price=0.125),
            line(description="nan", price=0.125),
            line(description=" ", price=0.125),
        ],
        [(None, "7", 0.13), (None, "7", 0.13)],
        "description customer_id revenue",
    ),
    Example(
        "legacy_dim_product",
        "repeats don't vote and codes sort as text",
        [
            *[line(stockcode="9", description="B")] * 3,
            line(stockcode="9", description="A"),
            *map(line, "12", ["10", "post"]),
        ],
        [
            (1, "10", "RED MUG", None, True),
            (2, "9", "A", None, True),
            (3, "post", "RED MUG", None, False),
        ],
    ),
    Example(
        "legacy_dim_customer",
        "first appearance, then the id as a number, then a null country first",
        [
            sale(10, "2010-01-02"),
            sale(9, "2010-01-02"),
            sale(9, "2010-01-02", country=None),
            refund(11, "2010-01-01"),
        ],
        [
            (-1, "UNKNOWN", "Unknown"),
            (1, "11", "Brevania"),
            (2, "9", None),
            (3, "9", "Brevania"),
            (4, "10", "Brevania"),
        ],
    ),
    Example(
        "legacy_monthly_growth",
        "growth across a gap and none after a month of nothing",
        [
            *[sale(1, "2010-01-01", 3)] * 2,
            sale(1, "2010-03-01", 4),
            sale(1, "2010-04-01", None),
            sale(1, "2010-05-01", 1),
        ],
        [
            ("2010-01", 3, None),
            ("2010-03", 4, 33.33),
            ("2010-04", 0, -100),
            ("2010-05", 1, None),
        ],
        "year_month revenue mom_growth_pct",
    ),
    Example(
        "star_monthly_growth",
        "a line that the star rejects is missing",
        [],
        [("2010-01", 4, None), ("2011-01", 5, 25)],
        "year_month revenue mom_growth_pct",
        {
            "sheet_first_year": [
                sale(1, "2010-01-01", 4),
                sale(1, "2010-01-01", 9, None),
            ],
            "sheet_second_year": [
                sale(1, "2010-01-01", 4),
                sale(None, "2011-01-01", 5),
            ],
        },
    ),
    *[
        Example(
            job,
            "repeats count once",
            RFM_SEGMENT_SALES * 2,
            [
                ("At-Risk", 1, 500),
                ("Champions", 1, 40),
                ("Lost", 1, 10),
                ("Loyal", 1, 30),
                ("New/Promising", 1, 20),
            ],
            tables={"sheet_first_year": RFM_SEGMENT_SALES * 2},
        )
        for job in ("legacy_rfm_segments", "star_rfm_segments")
    ],
    *[
        Example(
            job,
            "a customer who moves starts again",
            COUNTRY_CHANGE_SALES,
            [
                ("2010-01-01", 0, 2, 2, 100),
                ("2010-01-01", 1, 1, 2, 50),
                ("2010-02-01", 0, 1, 1, 100),
            ],
            tables={"sheet_first_year": COUNTRY_CHANGE_SALES},
        )
        for job in ("legacy_cohort_retention", "star_cohort_retention")
    ],
    Example(
        "top_products",
        "gross of returns, without services, ties to the smaller code",
        [
            *[sale(1, "2010-01-01", 5, code) for code in "KJIHGFEzyx9"],
            sale(1, "2010-01-01", 99, "m"),
            refund(1, "2010-01-02", 5, "9"),
        ],
        [(rank, code, 5) for rank, code in enumerate("9EFGHIJKxy", 1)],
        "place stock_code total_revenue",
    ),
    Example(
        "dashboard_csv_exports",
        "each file in its own order",
        [sale(1, "2010-02-01", 7, '2,"é"'), sale(1, "2010-01-01", 3)],
        [
            ("cohort_retention", 1, "2010-01-01/0", 100),
            ("cohort_retention", 2, "2010-01-01/1", 100),
            ("mom_growth", 1, "2010-01", 3),
            ("mom_growth", 2, "2010-02", 7),
            ("rfm_segmentation", 1, "Lost", 10),
            ("top_products", 1, '2,"é"', 7),
            ("top_products", 2, "1", 3),
        ],
    ),
]
