"""Column expressions used across the feed jobs; all run inside the JVM."""

from kassaflow.functions.formatting import format_percent, format_timestamp
from kassaflow.functions.numeric_text import is_plain_decimal, read_decimal, read_integer
from kassaflow.functions.text import has_surrounding_white_space, strip_white_space
from kassaflow.functions.timestamps import parse_iso_timestamp, parse_mixed_timestamp
from kassaflow.functions.tokens import NULL_TOKENS, is_null_token, null_if_token

__all__ = [
    "NULL_TOKENS",
    "format_percent",
    "format_timestamp",
    "has_surrounding_white_space",
    "is_null_token",
    "is_plain_decimal",
    "null_if_token",
    "parse_iso_timestamp",
    "parse_mixed_timestamp",
    "read_decimal",
    "read_integer",
    "strip_white_space",
]
