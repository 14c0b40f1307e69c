"""Test data helpers for the product, return and market basket examples."""

from math import log

from tests.worked import sale


def _make_basket_lines(*basket_specs: tuple[str, int]) -> list[dict]:
    """Build `count` invoices for each (codes, count) pair, with one line per single-character stock code."""
    baskets = [codes for codes, count in basket_specs for _ in range(count)]
    return [
        sale(customer_id, "2010-01-01", 1, code)
        for customer_id, codes in enumerate(baskets)
        for code in codes
    ]


def _make_sales_with_descriptions(stock_code: str, *descriptions: str) -> list[dict]:
    return [
        sale(1, "2010-01-01", 1, stock_code, description=description)
        for description in descriptions
    ]
