"""Worked examples for customer segmentation, cohort analysis and customer history."""

from tests.worked import RFM_SEGMENT_SALES, Example, refund, sale

# Customer 1 buys in January, February and April, 2 in January only, and 3 in April only.
THREE_CUSTOMER_SALES = [
    sale(1, "2010-01-31", 4),
    sale(1, "2010-02-01", 2),
    sale(1, "2010-04-01", 1),
    sale(2, "2010-01-01", 6),
    refund(2, "2010-02-01"),
    sale(3, "2010-04-30", 5),
    sale(None, "2010-06-01"),
]

EXAMPLES = [
    Example(
        "rfm_segment_shares",
        "shares of customers and of revenue",
        RFM_SEGMENT_SALES,
        [
            ("At-Risk", 0.2, 500 / 600, 5),
            ("Champions", 0.2, 40 / 600, 4),
            ("Lost", 0.2, 10 / 600, 1),
            ("Loyal", 0.2, 30 / 600, 3),
            ("New/Promising", 0.2, 20 / 600, 2),
        ],
        "segment customer_share revenue_share avg_frequency",
    ),
    Example(
        "rfm_segment_migration",
        "the earlier quintiles are among the earlier customers alone",
        RFM_SEGMENT_SALES,
        [
            ("Lost", "At-Risk", 1, 0.5, 0),
            ("Lost", "Lost", 1, 0.5, 0),
            ("None", "Champions", 1, 1 / 3, 40),
            ("None", "Loyal", 1, 1 / 3, 30),
            ("None", "New/Promising", 1, 1 / 3, 20),
        ],
    ),
    Example(
        "winback_list",
        "a service is no favourite, and a tie goes to the smaller code",
        [
            *RFM_SEGMENT_SALES,
            sale(1, "2010-01-05", 900, "M"),
            sale(1, "2010-01-05", 500, "0"),
        ],
        [(1, 1, "Brevania", 704, 5, 1900, "0")],
    ),
    Example(
        "customer_revenue_pareto",
        "ties by id, and a debtor stays in",
        [
            sale(10, "2010-01-01", 6),
            sale(9, "2010-01-01", 6),
            sale(1, "2010-01-01", 2, price=-1.0),
            sale(None, "2010-01-01", 50),
        ],
        [(9, 6, 1, 6, 1 / 3, 0.6), (10, 6, 2, 12, 2 / 3, 1.2), (1, -2, 3, 10, 1, 1)],
    ),
    Example(
        "customer_country_history",
        "a move back is a new version, and one instant has one country",
        [
            sale(1, f"2010-01-0{day}", country=country)
            for day, country in zip("123345", ["B", " B", "C", "A", None, "B"])
        ],
        [
            (1, 1, "B", "2010-01-01 00:00", "2010-01-03 00:00", False),
            (1, 2, "A", "2010-01-03 00:00", "2010-01-05 00:00", False),
            (1, 3, "B", "2010-01-05 00:00", None, True),
        ],
    ),
    Example(
        "customer_order_sessions",
        "exactly an hour continues past midnight, and a refund bridges nothing",
        [
            sale(1, "2010-03-13 23:30", 2),
            sale(1, "2010-03-14 00:30", None),
            *[sale(1, "2010-03-14 01:30", 3, invoice="9")] * 2,
            refund(1, "2010-03-14 02:00"),
            sale(1, "2010-03-14 02:31", 4, invoice="9"),
            sale(None, "2010-03-14 02:00"),
        ],
        [
            (1, 1, "2010-03-13 23:30", "2010-03-14 01:30", 3, 4, 8),
            (1, 2, "2010-03-14 02:31", "2010-03-14 02:31", 1, 1, 4),
        ],
    ),
    Example(
        "retention_curve",
        "a young cohort counts only at the ages that it has reached",
        THREE_CUSTOMER_SALES,
        [(0, 2, 3, 3, 1), (1, 1, 2, 1, 0.5), (2, 1, 2, 0, 0), (3, 1, 2, 1, 0.5)],
    ),
    Example(
        "retention_by_early_return",
        "the month that splits the groups is in neither curve",
        THREE_CUSTOMER_SALES,
        [
            (False, 2, 1, 1, 0, 0),
            (False, 3, 1, 1, 0, 0),
            (True, 2, 1, 1, 0, 0),
            (True, 3, 1, 1, 1, 1),
        ],
    ),
    Example(
        "cohort_revenue",
        "an empty month keeps the total",
        THREE_CUSTOMER_SALES,
        [
            ("2010-01-01", 0, 2, 10, 10, 5),
            ("2010-01-01", 1, 2, 2, 12, 6),
            ("2010-01-01", 2, 2, 0, 12, 6),
            ("2010-01-01", 3, 2, 1, 13, 6.5),
            ("2010-04-01", 0, 1, 5, 5, 5),
        ],
    ),
    Example(
        "customer_monthly_flows",
        "customers lapse in a month without any sale",
        THREE_CUSTOMER_SALES,
        [
            ("2010-01-01", 2, 2, 0, 0, 0),
            ("2010-02-01", 1, 0, 1, 0, 1),
            ("2010-03-01", 0, 0, 0, 0, 1),
            ("2010-04-01", 2, 1, 0, 1, 0),
        ],
    ),
    Example(
        "second_purchase_conversion",
        "a second order on the same day is none, and the median is the lower one",
        [
            *[sale(customer_id, "2010-01-01") for customer_id in (1, 2, 3)],
            sale(1, "2010-01-01 18:00"),
            sale(2, "2010-01-08 23:59"),
            sale(3, "2010-02-01"),
            sale(4, "2010-02-01"),
        ],
        [("2010-01-01", 3, 2, 1, 1, 2, 7), ("2010-02-01", 1, 0, 0, 0, 0, None)],
    ),
]
