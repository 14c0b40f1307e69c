"""Word splitting shared by all corpus operators. Words are delimited by ASCII whitespace.

In Python workers, `bytes.split()` produces the same words.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def words(text: Column | str) -> Column:
    """Split the text into an array of words. Null gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the word count as a bigint, or 0 for null."""
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]
