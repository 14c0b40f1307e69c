"""Test suites for keys, grain, referential integrity and accepted values. Simple derived columns are not tested."""

from collections.abc import Sequence

from tallyhouse.functions.rules import TRANSACTION_TYPES
from tallyhouse.quality.checks import (
    DataTest,
    accepted_values,
    not_null,
    relationships,
    same_row_count,
    unique,
)
from tallyhouse.sources.targets import Table

_STAGING = "stage_invoice_lines"
_FACT = "fct_sales"
_DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_product": "product_key",
    "dim_customer": "customer_key",
}
_GRAIN_KEYS = {
    **_DIMENSION_KEYS,
    "mart_monthly_revenue": "year_month",
    "mart_rfm": "customer_key",
}

WAREHOUSE_TESTS = (
    *(
        not_null(_STAGING, column)
        for column in ("invoice_no", "transaction_type", "quantity", "revenue")
    ),
    *(
        test(model, key)
        for model, key in _GRAIN_KEYS.items()
        for test in (not_null, unique)
    ),
    not_null("dim_product", "stock_code"),
    *(not_null(_FACT, key) for key in _DIMENSION_KEYS.values()),
    *(
        relationships(_FACT, key, dimension)
        for dimension, key in _DIMENSION_KEYS.items()
    ),
    *(
        accepted_values(model, "transaction_type", TRANSACTION_TYPES)
        for model in (_STAGING, _FACT)
    ),
    same_row_count(_FACT, _STAGING),
)


def constraint_tests(tables: Sequence[Table]) -> list[DataTest]:
    """Create tests for the tables' not-null, unique and foreign key constraints, which file storage doesn't enforce."""
    tests = []
    for table in tables:
        tests += [
            not_null(table.name, column)
            for column in table.columns
            if column not in table.nullable
        ]
        tests += [
            unique(table.name, *key) for key in ([table.key], table.natural_key) if key
        ]
        tests += [
            relationships(table.name, column, parent)
            for column, parent in table.parents.items()
        ]
    return tests
