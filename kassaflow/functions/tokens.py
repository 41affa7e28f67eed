"""Null tokens of the feed.

A feed field that equals one of these texts exactly (case counts, nothing is
trimmed) means "no value". These are the texts a CSV reader of the pandas
family treats as missing by default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's null tokens, plus the empty field.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def is_null_token(c: Column) -> Column:
    """True where the text equals a null token exactly (false for a real null)."""
    return F.coalesce(c.isin(NULL_TOKENS), F.lit(False))


def null_if_token(c: Column) -> Column:
    """Null where the text equals a null token exactly, else the text unchanged."""
    return F.when(~is_null_token(c), c)
