"""String cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import as_column

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder strings that spreadsheet tools write for missing values.
PLACEHOLDER_TEXTS = ("", "nan", "None")


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, including tabs and no-break spaces; plain `trim` removes only spaces.

    Trimming decodes the whole string, so it is skipped in the common case where the first and last bytes are
    visible ASCII characters.
    """
    value = as_column(text)
    is_trimmed = value.between("!", "~") & F.substring(
        value.cast("binary"), -1, 1
    ).between(b"!", b"~")
    return F.when(is_trimmed, value).otherwise(F.btrim(value, F.lit(WHITE_SPACE)))


def placeholder_to_null(text: Column) -> Column:
    """Replace missing-value placeholders with null. The input must already be stripped of whitespace."""
    return F.when(~text.isin(*PLACEHOLDER_TEXTS), text)
