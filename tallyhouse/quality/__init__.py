"""Data tests, audits of the raw lines and reconciliations between layers."""
