"""Parsing the feed's transaction dates.

The feed spells one point in time in several ways. The spelling is recognised
by a regular expression, rewritten to ``yyyy-M-d HH:mm:ss`` where it differs
from that, and cast. Impossible dates (30 February, month 13) therefore give
null instead of failing, and the whole parse is compiled with the rest of its
stage.

Accepted after stripping surrounding white space (month and day of one or
two digits, four-digit year):

* ``yyyy-M-d``, optionally followed by a space or ``T``, ``HH:mm``, optional
  ``:ss``, optional fraction of 1 to 9 digits, optional zone (``Z`` or
  ``+HH:MM``/``-HH:MM``), which is ignored so the wall-clock time is kept;
* ``yyyyMMdd`` and ``yyyyMMdd'T'HHmmss``;
* ``yyyy/M/d`` with optional `` HH:mm`` and optional ``:ss``;
* in the mixed variant also ``M/d/yyyy`` with the same optional time.

A date without a time means midnight. Fractions are kept to the
microsecond; further digits are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassaflow.functions.text import strip_white_space

_TIME = "[0-9]{2}:[0-9]{2}(:[0-9]{2})?"
_ISO_TIME = r"[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
_ZONE = "(Z|[+-][0-9]{2}:[0-9]{2})"

# Each spelling with the part of it to replace and the replacement, the most frequent first.
ISO_FORMS = [
    (rf"[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}({_ISO_TIME})?", None, None),
    (rf"[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}{_ISO_TIME}{_ZONE}", f"{_ZONE}$", ""),
    (rf"[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}( {_TIME})?", "/", "-"),
    ("[0-9]{8}", "^(.{4})(..)(..)$", "$1-$2-$3"),
    ("[0-9]{8}T[0-9]{6}", "^(.{4})(..)(..)T(..)(..)(..)$", "$1-$2-$3 $4:$5:$6"),
]
MIXED_FORMS = ISO_FORMS + [(rf"[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}( {_TIME})?", "^([0-9]+)/([0-9]+)/([0-9]{4})", "$3-$1-$2")]


def _parse(c: Column, forms: list[tuple[str, str | None, str | None]], whole_seconds: bool) -> Column:
    s = strip_white_space(c)
    spelled = [
        F.when(s.rlike(f"^{form}$"), s if part is None else F.regexp_replace(s, part, replacement))
        for form, part, replacement in forms
    ]
    # Most dates have the first spelling and need no stripping.
    text = F.coalesce(F.when(c.rlike(rf"^{forms[0][0]}\z"), c), *spelled)
    return (F.substring_index(text, ".", 1) if whole_seconds else text).try_cast("timestamp_ntz")


def parse_iso_timestamp(c: Column, whole_seconds: bool = False) -> Column:
    """Parse the ISO-like spellings; anything else, or an impossible date, is null."""
    return _parse(c, ISO_FORMS, whole_seconds)


def parse_mixed_timestamp(c: Column, whole_seconds: bool = False) -> Column:
    """As ``parse_iso_timestamp``, also accepting month-first ``M/d/yyyy``."""
    return _parse(c, MIXED_FORMS, whole_seconds)
