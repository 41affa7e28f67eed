"""Normalisation of landed feed files into typed transactions and details.

Each file is one batch: a file with a row whose two TransactionID copies
disagree (or are missing), or whose TransactionID or TransactionDetailID is
missing or not a number, is rejected whole. Rows of accepted files are typed;
transactions are made distinct per file (spellings of one value collapse,
differing versions stay), details are kept one per feed line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassaflow.functions import parse_iso_timestamp, read_decimal, read_integer
from kassaflow.operators.feed import file_verdicts, null_tokens_to_null


@dataclass
class NormalizedFeed:
    transactions: DataFrame  # FeedFile + the five transaction columns, distinct per file
    details: DataFrame  # FeedFile + the seven detail columns, one row per feed line
    verdicts: DataFrame  # FeedFile, LandedAt, rows, bad_rows, accepted, reason


def transaction_fields() -> dict[str, Column]:
    """Typed transaction columns over token-mapped feed text."""
    return {
        "TransactionID": read_integer(F.col("TransactionID")),
        "StoreID": read_integer(F.col("StoreID")),
        "CustomerID": read_integer(F.col("CustomerID")),
        "TransactionDate": parse_iso_timestamp(F.col("TransactionDate"), whole_seconds=True),
        "TotalAmount": read_decimal(F.col("TotalAmount")),
    }


def detail_fields() -> dict[str, Column]:
    """Typed detail columns over token-mapped feed text; the key comes from TransactionID_1."""
    return {
        "TransactionDetailID": read_integer(F.col("TransactionDetailID")),
        "TransactionID": read_integer(F.col("TransactionID_1")),
        "ProductID": read_integer(F.col("ProductID")),
        "CampaignID": read_integer(F.col("CampaignID")),
        "Quantity": read_integer(F.col("Quantity")),
        "TotalPrice": read_decimal(F.col("TotalPrice")),
        "PriceAtPurchase": read_decimal(F.col("PriceAtPurchase")),
    }


def typed_transactions(tokened: DataFrame) -> DataFrame:
    return tokened.select("FeedFile", *[c.alias(n) for n, c in transaction_fields().items()])


def typed_details(tokened: DataFrame) -> DataFrame:
    return tokened.select("FeedFile", *[c.alias(n) for n, c in detail_fields().items()])


def normalize_feed(feed: DataFrame) -> NormalizedFeed:
    """Validate each file and split accepted files into typed outputs.

    Rejected files are removed with a left anti join against the (small)
    per-file verdicts, which adaptive execution broadcasts once it has seen
    their size.
    """
    verdicts = file_verdicts(feed)
    rejected = verdicts.where(~F.col("accepted")).select("FeedFile")
    tokened = null_tokens_to_null(feed).join(rejected, "FeedFile", "left_anti")
    return NormalizedFeed(
        transactions=typed_transactions(tokened).distinct(),
        details=typed_details(tokened),
        verdicts=verdicts,
    )
