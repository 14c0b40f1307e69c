"""Small synthetic job inputs, with expected results calculated by hand from each job's requirements."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from tests.helpers import line


@dataclass(frozen=True)
class Example:
    """A test case in which `job` must return `rows` given the raw `lines` and any other input `tables`.

    `columns` is a space-separated list of columns to compare, or empty to compare all of them.
    Dates and timestamps are written as strings, with timestamps at minute precision.
    """

    job: str
    shows: str
    lines: Sequence[dict]
    rows: Sequence[tuple]
    columns: str = ""
    tables: Mapping[str, Sequence[dict]] = field(default_factory=dict)


def sale(
    customer: int | None,
    timestamp: str,
    units: int | None = 1,
    code: str | None = "1",
    **overrides,
) -> dict:
    """Build a sale line with a unit price of 1 and an invoice number derived from the customer and timestamp."""
    return (
        line(
            f"{customer}-{timestamp}", code, units, timestamp, 1.0, customer_id=customer
        )
        | overrides
    )


def refund(
    customer: int | None,
    timestamp: str,
    units: int = 1,
    code: str | None = "1",
    **overrides,
) -> dict:
    """Build a cancellation line for the given number of units at a unit price of 1."""
    return (
        sale(customer, timestamp, -units, code, invoice=f"C{customer}-{timestamp}")
        | overrides
    )


# One customer in each of five RFM segments, defined by order month, order count and amount per order.
RFM_SEGMENT_SALES = [
    sale(customer, f"{month}-0{day + 1}", amount)
    for customer, month, order_count, amount in [
        (1, "2010-01", 5, 100),
        (2, "2010-02", 1, 10),
        (3, "2011-03", 3, 10),
        (4, "2011-04", 2, 10),
        (5, "2011-05", 4, 10),
    ]
    for day in range(order_count)
]
