"""Test column expressions against pure Python reference implementations."""

import hashlib
import itertools
import math
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates, rules
from tallyhouse.functions.keys import customer_hash_key, hash_key
from tallyhouse.functions.money import line_revenue, money_total, percent, ratio
from tallyhouse.functions.text import WHITE_SPACE, strip_whitespace, placeholder_to_null
from tallyhouse.warehouse.dimensions import calendar_between
from tests.helpers import frame


def evaluate(spark, schema, rows, *columns):
    """Evaluate the column expressions and return one tuple per row, in input order."""
    return [tuple(row) for row in frame(spark, schema, rows).select(*columns).collect()]


def reference_revenue(quantity, price):
    if quantity is None or price is None:
        return None
    with localcontext(prec=50, rounding=ROUND_HALF_UP):
        return (quantity * Decimal(repr(price)).quantize(Decimal("1e-9"))).quantize(
            Decimal("0.01")
        )


def test_line_revenue_is_exact_on_fast_and_fallback_paths(spark):
    rng = random.Random(1)
    quantities = [None, 0, 1, -1, 3, 2**31, -(2**40), 10**11 + 1, 2**63 - 1]
    prices = [
        None,
        0.0,
        0.005,
        0.125,
        1.005,
        2.675,
        -4.445,
        0.00005,
        5e-10,
        9999.9999,
        999999999.99,
    ]
    lines = [
        *itertools.product(quantities, prices),
        *(
            (
                rng.randint(-9, 10 ** rng.randint(1, 12)),
                round(rng.uniform(-9, 999), rng.randint(0, 10)),
            )
            for _ in range(3000)
        ),
    ]
    actual = evaluate(spark, "quantity bigint, price double", lines, line_revenue())
    assert actual == [(reference_revenue(*line),) for line in lines]


def test_percent_rounds_half_away_from_zero_without_double_rounding(spark):
    def reference_percent(numerator, denominator):
        if not denominator:
            return None
        basis_points = Fraction(numerator) * 10_000 / Fraction(denominator)
        return (
            Decimal(
                int(
                    math.copysign(
                        math.floor(abs(basis_points) + Fraction(1, 2)), basis_points
                    )
                )
            )
            / 100
        )

    just_below_half = ("499999999.99", "10000000000000")
    string_pairs = [
        ("1", "20000"),
        ("-1", "20000"),
        ("1", "-3"),
        ("2", "3"),
        ("5", "0"),
        ("0", "7"),
        just_below_half,
    ]
    pairs = [tuple(map(Decimal, pair)) for pair in string_pairs]
    actual = evaluate(
        spark,
        "part decimal(38,2), whole decimal(38,2)",
        pairs,
        percent("part", "whole", 2),
    )
    assert actual == [(reference_percent(*pair),) for pair in pairs]


def test_all_null_total_is_zero_and_ratio_to_zero_is_null(spark):
    amounts = [(None,), (None,)]
    assert evaluate(
        spark, "amount decimal(23,2)", amounts, ratio(F.lit(1), money_total("amount"))
    ) == [(None,)]
    assert evaluate(spark, "amount decimal(23,2)", amounts, money_total("amount")) == [
        (0,)
    ]


def test_strip_whitespace_trims_all_leading_and_trailing_whitespace(spark):
    texts = [f"{space}A{space}B{space}{space}" for space in WHITE_SPACE]
    texts += [
        "",
        " ",
        "~ ",
        "~x",
        "É",
        "A\N{NO-BREAK SPACE}",
        "à",
        "\N{ZERO WIDTH SPACE}A",
        "A",
    ]
    actual = evaluate(
        spark,
        "text string",
        [(text,) for text in [*texts, None]],
        strip_whitespace("text"),
    )
    assert actual == [*((text.strip(WHITE_SPACE),) for text in texts), (None,)]


def test_only_exact_placeholders_become_null(spark):
    texts = [("",), ("nan",), ("None",), ("NAN",), ("nano",)]
    actual = evaluate(spark, "text string", texts, placeholder_to_null(F.col("text")))
    assert actual == [(None,), (None,), (None,), ("NAN",), ("nano",)]


def test_current_and_legacy_rules_classify_transaction_types(spark):
    expected_types = {
        ("1", "10001", 1): ("SALE", "SALE"),
        ("1", None, None): ("SALE", "SALE"),
        ("1", "M", 0): ("SALE", "SALE"),
        ("1", "10001", -1): ("WRITE_OFF", "WRITE_OFF"),
        ("1", "DOT", 1): ("SHIPPING", "SHIPPING"),
        ("C1", "POST", -1): ("CANCELLATION", "CANCELLATION"),
        ("A1", "POST", -1): ("ADJUSTMENT", "ADJUSTMENT"),
        ("1", "POST", -1): ("SHIPPING", "WRITE_OFF"),
        ("1", "post", 1): ("SALE", "SHIPPING"),
        ("1", "POST ", 1): ("SALE", "SALE"),
        ("1", "bank charges", 1): ("SALE", "ADJUSTMENT"),
        ("C1", "AMAZONFEE", -1): ("CANCELLATION", "ADJUSTMENT"),
        ("c1", "10001", -1): ("CANCELLATION", "WRITE_OFF"),
        ("a1", "10001", 1): ("ADJUSTMENT", "SALE"),
    }
    schema = "invoice string, stockcode string, quantity bigint"
    assert evaluate(
        spark, schema, expected_types, rules.current_type(), rules.legacy_type()
    ) == list(expected_types.values())


def test_rfm_segments_at_score_boundaries(spark):
    expected_segments = {
        (4, 4, 4): "Champions",
        (5, 5, 3): "Loyal",
        (3, 5, 5): "Loyal",
        (3, 3, 1): "Loyal",
        (4, 2, 5): "New/Promising",
        (2, 4, 4): "At-Risk",
        (2, 2, 5): "Lost",
        (3, 2, 5): "Others",
        (2, 3, 5): "Others",
        (1, 5, 3): "Others",
    }
    actual = evaluate(
        spark,
        "r_score int, f_score int, m_score int",
        expected_segments,
        rules.segment(),
    )
    assert actual == [(name,) for name in expected_segments.values()]


def test_hash_keys_are_the_md5_of_the_natural_key(spark):
    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()

    rows = [("é1 ", 2**40), (None, None)]
    keys = [hash_key("code"), customer_hash_key(), hash_key("code", "customer_id")]
    assert evaluate(spark, "code string, customer_id bigint", rows, *keys) == [
        (md5("é1 "), md5("1099511627776"), md5("é1 -1099511627776")),
        (md5("<null>"), "UNKNOWN", md5("<null>-<null>")),
    ]


def test_calendar_matches_python_across_leap_days_and_week_53(spark):
    start_date = date(2008, 2, 27)
    end_date = date(2012, 3, 1)
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    expected = [
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%B}",
            day.day,
        )
        + (day.isoweekday(), f"{day:%A}", day.isoweekday() > 5, day.isocalendar().week)
        for day in days
    ]
    assert [
        tuple(row) for row in calendar_between(spark, start_date, end_date).collect()
    ] == expected


def test_calendar_rejects_end_date_before_start_date(spark):
    with pytest.raises(ValueError, match="before it starts"):
        calendar_between(spark, date(2010, 1, 2), date(2010, 1, 1))


def test_months_apart_ignores_the_day_of_the_month(spark):
    date_ranges = [
        (date(2010, 1, 31), date(2010, 2, 1)),
        (date(2010, 1, 1), date(2010, 1, 31)),
    ]
    date_ranges += [(date(2009, 12, 15), date(2011, 1, 14))]
    assert evaluate(
        spark, "a date, b date", date_ranges, dates.months_apart("a", "b")
    ) == [(1,), (0,), (13,)]


def test_timestamp_arithmetic_ignores_session_time_zone_dst(spark):
    dst_gap_timestamp = datetime(2010, 3, 14, 2, 30, 0, 250)
    expected_seconds = (
        Decimal((dst_gap_timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1))
        / 10**6
    )
    columns = [dates.hour_start("at"), dates.epoch_seconds("at")]
    actual = evaluate(spark, "at timestamp_ntz", [(dst_gap_timestamp,)], *columns)
    assert actual == [(datetime(2010, 3, 14, 2), expected_seconds)]
