"""Quartiles of each store's amounts for any period, from small daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a summary. Ranks read from it are off by about 0.3 per cent of the amounts, also after many were merged.
SUMMARY_SIZE = 1024
PERIODS = ("month", "quarter", "year")


def daily_summaries(transactions: DataFrame) -> DataFrame:
    """For each store and day the number of amounts and a quantile sketch of them.

    Sales without a store, a date or an amount are left out. A sketch holds a few
    thousand amounts at most, however many there were. Store the result and add
    the rows of later days to it.
    """
    known = transactions.where("StoreID IS NOT NULL AND TransactionDate IS NOT NULL AND TotalAmount IS NOT NULL")
    return known.groupBy("StoreID", F.to_date("TransactionDate").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("TotalAmount", SUMMARY_SIZE).alias("summary")
    )


def _merged(summaries: DataFrame, period: str, day: str) -> DataFrame:
    return summaries.groupBy("StoreID", F.trunc(day, period).alias("start")).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("summary", SUMMARY_SIZE).alias("summary")
    )


def store_amount_quartiles(summaries: DataFrame) -> DataFrame:
    """Quartiles of each store for every calendar month, quarter and year, from ``daily_summaries`` alone.

    Each quartile is one of the period's amounts.
    """
    months = _merged(summaries, "month", "day")
    parts = {"month": months, **{p: _merged(months, p, "start") for p in PERIODS[1:]}}
    of_all = None
    for period, merged in parts.items():
        rows = merged.withColumn("period", F.lit(period))
        of_all = rows if of_all is None else of_all.unionByName(rows)

    def quartile(share: float) -> Column:
        return F.kll_sketch_get_quantile_double("summary", F.lit(share))

    return of_all.select(
        "StoreID",
        "period",
        "start",
        "n",
        quartile(0.25).alias("q1"),
        quartile(0.5).alias("median"),
        quartile(0.75).alias("q3"),
    )
