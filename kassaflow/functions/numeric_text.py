"""Reading numbers written as text in the feed.

A plain decimal number is an optional sign, digits, and optionally a point
followed by digits; surrounding white space is ignored. Anything else
(words, a decimal comma, exponents, ``NaN``) is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassaflow.functions.text import strip_white_space

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Most numbers of a feed; they need no stripping and always fit 64 bits.
SHORT_INTEGER = r"^[0-9]{1,18}\z"


def is_plain_decimal(c: Column) -> Column:
    """True where the text, stripped, is a plain decimal number; null for null."""
    return c.rlike(PLAIN_DECIMAL) | strip_white_space(c).rlike(PLAIN_DECIMAL)


def read_integer(c: Column) -> Column:
    """A plain decimal number truncated toward zero to a 64-bit integer.

    '7', '007', ' 7', '7.0' and '7.5' all give 7. Text that is not a plain
    decimal number, or a value outside the 64-bit range, gives null.
    """
    s = strip_white_space(c)
    # Once the text is known to be a plain decimal, its integer part is the
    # text before the point.
    whole = F.substring_index(s, ".", 1)
    return F.when(c.rlike(SHORT_INTEGER), c.try_cast("bigint")).when(s.rlike(PLAIN_DECIMAL), whole.try_cast("bigint"))


def read_decimal(c: Column) -> Column:
    """A plain decimal number as a double; other text gives null."""
    s = strip_white_space(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double")).when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))
