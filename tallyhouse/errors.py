"""Exceptions raised by data quality checks."""


class DataCheckError(Exception):
    """Raised when stored or incoming data fails a job's validation."""


def require_equal(label: str, actual: int, expected: int) -> None:
    """Raise `DataCheckError` if a control total doesn't match the expected value."""
    if actual != expected:
        raise DataCheckError(f"{label}: found {actual:,}, expected {expected:,}")
