"""Checks and views over landed feed rows (one row per data line, all text).

A file is the unit of acceptance: these operators reduce rows to per-file
verdicts with partial aggregates (one row per file leaves each task), so a
file holding a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassaflow.functions import (
    NULL_TOKENS,
    has_surrounding_white_space,
    is_plain_decimal,
    null_if_token,
    parse_iso_timestamp,
    parse_mixed_timestamp,
    read_integer,
    strip_white_space,
)
from kassaflow.functions.text import WHITE_SPACE
from kassaflow.schemas import BUSINESS_COLUMNS

NUMERIC_TEXT_COLUMNS = [
    "StoreID",
    "CustomerID",
    "TotalAmount",
    "ProductID",
    "CampaignID",
    "Quantity",
    "TotalPrice",
    "PriceAtPurchase",
]


def null_tokens_to_null(feed: DataFrame) -> DataFrame:
    """Every business column null where it equals a null token exactly."""
    return feed.select(
        *[null_if_token(F.col(c)).alias(c) if c in BUSINESS_COLUMNS else F.col(c) for c in feed.columns]
    )


def stripped_dates(feed: DataFrame) -> DataFrame:
    """FeedFile, raw TransactionDate text and the text without surrounding white space."""
    f = null_tokens_to_null(feed)
    return f.select("FeedFile", F.col("TransactionDate").alias("raw"),
                    strip_white_space(F.col("TransactionDate")).alias("stripped"))


def parsed_dates(feed: DataFrame, mixed: bool = False) -> DataFrame:
    """FeedFile, raw TransactionDate text and its parsed timestamp (null if unreadable)."""
    f = null_tokens_to_null(feed)
    parse = parse_mixed_timestamp if mixed else parse_iso_timestamp
    return f.select("FeedFile", F.col("TransactionDate").alias("raw"),
                    parse(F.col("TransactionDate")).alias("parsed"))


def cast_keys(feed: DataFrame) -> DataFrame:
    """The two key texts of each row and their 64-bit integer readings."""
    f = null_tokens_to_null(feed)
    return f.select(
        "FeedFile",
        F.col("TransactionID").alias("TransactionID_raw"),
        read_integer(F.col("TransactionID")).alias("TransactionID_value"),
        F.col("TransactionDetailID").alias("TransactionDetailID_raw"),
        read_integer(F.col("TransactionDetailID")).alias("TransactionDetailID_value"),
    )


def id_mismatch() -> Column:
    """Row predicate (on token-mapped text): the two TransactionID copies are
    missing or differ as raw text. Two nulls also violate."""
    a, b = F.col("TransactionID"), F.col("TransactionID_1")
    return ~F.coalesce(a == b, F.lit(False))


def bad_key() -> Column:
    """Row predicate (on token-mapped text): a key is null or not a number."""
    return read_integer(F.col("TransactionID")).isNull() | read_integer(F.col("TransactionDetailID")).isNull()


def id_mismatches(feed: DataFrame) -> DataFrame:
    """Rows whose two TransactionID columns disagree or are missing."""
    f = null_tokens_to_null(feed)
    return f.where(id_mismatch()).select("FeedFile", "TransactionID", "TransactionID_1", "TransactionDetailID")


def file_verdicts(feed: DataFrame) -> DataFrame:
    """Per file: rows, failing rows and the first failed check, if any.

    ``reason`` is 'id_mismatch' if any row fails that check, else 'bad_key' if
    a key is null or not a number, else null (accepted).
    """
    f = null_tokens_to_null(feed)
    mismatch = id_mismatch()
    badkey = bad_key()
    verdicts = f.groupBy("FeedFile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(mismatch | badkey, 1)).alias("bad_rows"),
        F.max(mismatch).alias("_mismatch"),
        F.max(badkey).alias("_badkey"),
        F.min("LandedAt").alias("LandedAt"),
    )
    reason = F.when(F.col("_mismatch"), "id_mismatch").when(F.col("_badkey"), "bad_key")
    return verdicts.select(
        "FeedFile", "LandedAt", "rows", "bad_rows", reason.isNull().alias("accepted"), reason.alias("reason")
    )


def validate_feed_files(feed: DataFrame) -> DataFrame:
    """Stateless verdict for every landed file."""
    return file_verdicts(feed).select("FeedFile", "rows", "bad_rows", "accepted", "reason")


_VALIDATE_FEED_FILES_TEMPLATE = """
WITH t AS (
  SELECT FeedFile,
    CASE WHEN TransactionID IN ({tokens}) THEN NULL ELSE TransactionID END AS a,
    CASE WHEN TransactionID_1 IN ({tokens}) THEN NULL ELSE TransactionID_1 END AS b,
    CASE WHEN TransactionDetailID IN ({tokens}) THEN NULL ELSE TransactionDetailID END AS d
  FROM feed_rows
), k AS (
  SELECT FeedFile,
    COALESCE(a = b, FALSE) = FALSE AS mismatch,
    (NOT regexp_full_match(trim(a, '{ws}'), '[+-]?[0-9]+(\\.[0-9]+)?') OR a IS NULL
     OR TRY_CAST(regexp_extract(trim(a, '{ws}'), '^([+-]?[0-9]+)', 1) AS BIGINT) IS NULL
     OR NOT regexp_full_match(trim(d, '{ws}'), '[+-]?[0-9]+(\\.[0-9]+)?') OR d IS NULL
     OR TRY_CAST(regexp_extract(trim(d, '{ws}'), '^([+-]?[0-9]+)', 1) AS BIGINT) IS NULL) AS badkey
  FROM t
)
SELECT FeedFile, COUNT(*) AS rows, COUNT(*) FILTER (WHERE mismatch OR badkey) AS bad_rows,
  NOT (BOOL_OR(mismatch) OR BOOL_OR(badkey)) AS accepted,
  CASE WHEN BOOL_OR(mismatch) THEN 'id_mismatch' WHEN BOOL_OR(badkey) THEN 'bad_key' END AS reason
FROM k GROUP BY FeedFile
"""


def _sql_tokens() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


VALIDATE_FEED_FILES_SQL = _VALIDATE_FEED_FILES_TEMPLATE.format(tokens=_sql_tokens(), ws=WHITE_SPACE)

NULL_TOKENS_TO_NULL_SQL = (
    "SELECT FeedFile, LandedAt, "
    + ", ".join(f"CASE WHEN {c} IN ({_sql_tokens()}) THEN NULL ELSE {c} END AS {c}" for c in BUSINESS_COLUMNS)
    + " FROM feed_rows"
)

CHECK_ID_MATCH_SQL = f"""
WITH t AS (
  SELECT FeedFile,
    CASE WHEN TransactionID IN ({_sql_tokens()}) THEN NULL ELSE TransactionID END AS TransactionID,
    CASE WHEN TransactionID_1 IN ({_sql_tokens()}) THEN NULL ELSE TransactionID_1 END AS TransactionID_1,
    CASE WHEN TransactionDetailID IN ({_sql_tokens()}) THEN NULL ELSE TransactionDetailID END AS TransactionDetailID
  FROM feed_rows
)
SELECT * FROM t WHERE COALESCE(TransactionID = TransactionID_1, FALSE) = FALSE
"""

STRIP_WHITESPACE_SQL = f"""
WITH t AS (
  SELECT FeedFile, CASE WHEN TransactionDate IN ({_sql_tokens()}) THEN NULL ELSE TransactionDate END AS raw
  FROM feed_rows
)
SELECT FeedFile, raw, trim(raw, '{WHITE_SPACE}') AS stripped FROM t
"""


def feed_quality_by_file(feed: DataFrame) -> DataFrame:
    """Counts of the kinds of dirt in every landed file.

    repeated_rows is rows minus distinct rows over all columns. Equal rows are
    counted first, before any shuffle, and then looked at once.
    """
    times = F.col("_times")
    non_empty_tokens = [t for t in NULL_TOKENS if t]
    # Each term is 0 or 1, never null: a null field would otherwise null the row's sum.
    token_fields = sum(
        F.coalesce(F.col(c).isin(non_empty_tokens), F.lit(False)).cast("int") for c in BUSINESS_COLUMNS
    )
    rows = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_times")).withColumn("_token_fields", token_fields)
    date = F.col("TransactionDate")
    unreadable = sum(
        (F.col(c).isNotNull() & ~F.coalesce(is_plain_decimal(F.col(c)), F.lit(False))).cast("int")
        for c in NUMERIC_TEXT_COLUMNS
    )
    counts = {
        "rows": times,
        "repeated_rows": times - 1,
        "null_token_fields": times * F.col("_token_fields"),
        "padded_dates": F.when(date.isNotNull() & has_surrounding_white_space(date), times).otherwise(0),
        "bad_dates": F.when(date.isNotNull() & parse_iso_timestamp(date).isNull(), times).otherwise(0),
        "unreadable_numbers": times * unreadable,
    }
    return null_tokens_to_null(rows).groupBy("FeedFile").agg(*[F.sum(c).alias(name) for name, c in counts.items()])
