"""Business rules for transaction types, service codes and customer segments.

Two rule sets classify invoice lines. The current one feeds the hash-keyed warehouse; the legacy one feeds the
integer-keyed star schema. They differ in rule precedence and case sensitivity. In both, the first matching
rule applies and nulls never match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import built_once

SALE = "SALE"
SHIPPING = "SHIPPING"
CANCELLATION = "CANCELLATION"
ADJUSTMENT = "ADJUSTMENT"
WRITE_OFF = "WRITE_OFF"
TRANSACTION_TYPES = (SALE, SHIPPING, CANCELLATION, ADJUSTMENT, WRITE_OFF)
NET_REVENUE_TYPES = (SALE, SHIPPING, CANCELLATION)

# Stock codes for services and accounting entries rather than products.
SHIPPING_CODES = ("POST", "DOT", "C2")
ACCOUNTING_CODES = ("B", "BANK CHARGES", "AMAZONFEE")
NON_PRODUCT_CODES = (
    "POST",
    "DOT",
    "C2",
    "M",
    "B",
    "D",
    "S",
    "BANK CHARGES",
    "AMAZONFEE",
    "CRUK",
    "PADS",
    "GIFT",
)

AT_RISK = "At-Risk"
# Placeholder segment for customers with no sales to score.
NO_SEGMENT = "None"


@built_once
def current_type() -> Column:
    """Classify a source line by the current rules: case-insensitive invoice prefixes, case-sensitive stock codes."""
    invoice = F.col("invoice")
    return (
        F.when(invoice.startswith("C") | invoice.startswith("c"), CANCELLATION)
        .when(invoice.startswith("A") | invoice.startswith("a"), ADJUSTMENT)
        .when(F.col("stockcode").isin(*SHIPPING_CODES), SHIPPING)
        .when(F.col("quantity") < 0, WRITE_OFF)
        .otherwise(SALE)
    )


@built_once
def legacy_type() -> Column:
    """Classify a source line by the legacy rules: uppercase invoice prefixes, case-insensitive stock codes."""
    invoice = F.col("invoice")
    stock_code = F.upper("stockcode")
    return (
        F.when(invoice.startswith("A") | stock_code.isin(*ACCOUNTING_CODES), ADJUSTMENT)
        .when(invoice.startswith("C"), CANCELLATION)
        .when(F.col("quantity") < 0, WRITE_OFF)
        .when(stock_code.isin(*SHIPPING_CODES), SHIPPING)
        .otherwise(SALE)
    )


def has_type(*types: str) -> Column:
    """Check whether a classified line has one of the given transaction types."""
    return F.col("transaction_type").isin(*types)


@built_once
def is_product() -> Column:
    """Check whether `stock_code` identifies a product; null if the code is null."""
    return ~F.upper("stock_code").isin(*NON_PRODUCT_CODES)


def segment(
    r_score: str = "r_score", f_score: str = "f_score", m_score: str = "m_score"
) -> Column:
    """Assign a customer segment from recency, frequency and monetary (RFM) scores of 1 (worst) to 5 (best)."""
    r = F.col(r_score)
    f = F.col(f_score)
    m = F.col(m_score)
    return (
        F.when(F.least(r, f, m) >= 4, "Champions")
        .when(F.least(r, f) >= 3, "Loyal")
        .when((r >= 4) & (f <= 2), "New/Promising")
        .when((r <= 2) & (F.least(f, m) >= 4), AT_RISK)
        .when(F.greatest(r, f) <= 2, "Lost")
        .otherwise("Others")
    )
