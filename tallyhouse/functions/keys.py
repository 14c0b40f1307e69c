"""Surrogate keys. Guests map to the unknown member so that foreign keys are never null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_CUSTOMER = "UNKNOWN"
UNKNOWN_CUSTOMER_NUMBER = -1
UNKNOWN_COUNTRY = "Unknown"

# Sentinel hashed in place of a null natural key column.
NULL_TEXT = "<null>"


def hash_key(*natural_key: str) -> Column:
    """Build an MD5 surrogate key from the natural key columns. It needs no lookup and is stable across reloads."""
    key_parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_TEXT)) for name in natural_key
    ]
    return F.md5(F.concat_ws("-", *key_parts))


def customer_hash_key(customer_id: str = "customer_id") -> Column:
    """Return the customer's hash key, or the unknown member's key for a guest."""
    return F.when(F.col(customer_id).isNull(), UNKNOWN_CUSTOMER).otherwise(
        hash_key(customer_id)
    )


def country_or_unknown(country: str = "country") -> Column:
    """Return the reporting country, replacing null with `UNKNOWN_COUNTRY`."""
    return F.coalesce(country, F.lit(UNKNOWN_COUNTRY))
