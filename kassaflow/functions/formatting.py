"""Text forms of timestamps and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_timestamp(c: Column) -> Column:
    """Whole-second text form 'yyyy-MM-dd HH:mm:ss' (four-digit year); null stays null.

    A time without zone is written as it stands, whatever the session's zone.
    """
    return F.substring(c.cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))


def format_percent(share: Column) -> Column:
    """One-decimal percent label, halves rounded away from zero: 6.25 gives '6.3%'.

    Null stays null (``format_string`` would print a null argument as text).
    """
    return F.when(share.isNotNull(), F.format_string("%.1f%%", F.round(share, 1)))
