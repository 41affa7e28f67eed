"""How each day's sales changed as files were loaded.

Every load stores what each of its files adds to each day (the table
``additions``). That is a few small rows for each file, from which the figures
of any moment can be told without reading old versions of the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassaflow.operators.reports import exact_part, large_part, money_value
from kassaflow.sources.tables import TableStore


def daily_additions(transactions: DataFrame) -> DataFrame:
    """What the transactions of each FeedFile add to each day of sale; those without a date are left out."""
    return _by_day(transactions, "FeedFile")


def _by_day(transactions: DataFrame, *keys: str) -> DataFrame:
    amount = F.col("TotalAmount")
    dated = transactions.where("TransactionDate IS NOT NULL")
    return dated.groupBy(*keys, F.to_date("TransactionDate").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(exact_part(amount)).alias("exact"),
        F.sum(large_part(amount)).alias("large"),
    )


def load_order(log: DataFrame) -> DataFrame:
    """The load log with each file's 1-based position in (LandedAt, FeedFile) order.

    The window runs over one row per file, never over feed lines.
    """
    w = Window.orderBy("LandedAt", "FeedFile")
    return log.withColumn("load_order", F.row_number().over(w).cast("bigint"))


def daily_sales_restatements(store: TableStore) -> DataFrame:
    """Per loaded file and day of sale: what the file added, and the day's figures once it was loaded.

    The figures after a file are those of now without what later files added. So
    sales that were there before the first load count from the start, as do
    corrections and salvaged sales.
    """
    loaded = load_order(store.load_log()).where("status = 'loaded'").select("FeedFile", "load_order")
    # A stream that stopped while storing a file may have noted its additions twice.
    added = store.read("additions").dropDuplicates(["FeedFile", "day"]).join(loaded, "FeedFile")
    now = _by_day(store.transactions()).select("day", *(F.col(c).alias(f"{c}_now") for c in ("transactions", "exact", "large")))
    later = Window.partitionBy("day").orderBy("load_order").rowsBetween(1, Window.unboundedFollowing)

    def after(column: str):
        return F.coalesce(f"{column}_now", F.lit(0)) - F.coalesce(F.sum(column).over(later), F.lit(0))

    return added.join(now, "day", "left").select(
        "FeedFile",
        "load_order",
        "day",
        F.col("transactions").alias("transactions_added"),
        money_value(F.col("exact"), F.col("large")).alias("sales_added"),
        after("transactions").alias("transactions_after"),
        money_value(after("exact"), after("large")).alias("sales_after"),
    )
