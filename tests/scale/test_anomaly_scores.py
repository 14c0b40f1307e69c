"""Test that invoice scoring shuffles only the columns needed for the line-level price check."""

from unittest.mock import patch

import pytest

from tallyhouse.learning import anomalies
from tallyhouse.warehouse.staging import stage
from tests.helpers import line, raw, sorted_rows


@pytest.mark.usefixtures("as_if_large")
def test_prunes_columns_before_product_join_and_scores_every_invoice(spark):
    lines = [
        line("1"),
        line("1", price=250),
        line("2", price=None),
        line("3", "POST"),
        line(""),
        line(None, None),
    ]
    with patch.object(anomalies, "lookup", wraps=anomalies.lookup) as lookup_spy:
        scores = sorted_rows(
            anomalies.score_invoices(stage(raw(spark, *lines))), "invoice_no", "score"
        )
    assert lookup_spy.call_args_list[0].args[0].columns == [
        "invoice_no",
        "stock_code",
        "unit_price",
    ]
    assert [invoice for invoice, score in scores if score is not None] == [
        "",
        "1",
        "2",
        "3",
        None,
    ]
