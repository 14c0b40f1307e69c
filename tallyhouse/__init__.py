"""Tallyhouse: a sales warehouse on PySpark, from raw invoice lines to marts, audits and forecasts."""
