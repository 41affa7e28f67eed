"""Daily sales of each store in the coming weeks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.operators.reports import money_total

#: Weeks of sales that a forecast learns from, and the last of them on which it is tried.
HISTORY_WEEKS = 52
TRIED_WEEKS = 8
#: How much a week counts against the one after it. The best of these is chosen for each store.
FADING = (0.0, 0.3, 0.5, 0.7, 0.85, 0.95, 1.0)
#: Deviations that hold the middle 80 per cent of all errors.
SPREAD = 1.28

FORECAST_SCHEMA = "StoreID bigint, day date, forecast double, low double, high double, basis string"


def daily_sales(transactions: DataFrame) -> DataFrame:
    """Sales of each store on each day with a sale; sales without a store or date are left out."""
    known = transactions.where("StoreID IS NOT NULL AND TransactionDate IS NOT NULL")
    return known.groupBy("StoreID", F.to_date("TransactionDate").alias("day")).agg(
        money_total(F.col("TotalAmount")).alias("sales")
    )


def _expected(weeks: np.ndarray, fading: float) -> np.ndarray:
    """The level of the latest weeks, older ones counting less, times what each weekday sells in a usual week."""
    known = ~np.isnan(weeks)
    level = np.array([w[k].mean() if k.any() else 0.0 for w, k in zip(weeks, known)])
    weight = np.power(float(fading), np.arange(len(weeks)))
    usual = (level[:, None] * known).sum(axis=0)
    share = np.where(usual > 0, np.nan_to_num(weeks).sum(axis=0) / np.where(usual > 0, usual, 1), 1)
    return (weight * level).sum() / weight.sum() * share


def forecast_weekdays(weeks: np.ndarray) -> tuple[np.ndarray, float, str]:
    """Expected sales of each weekday, the deviation to reckon with, and what they rest on.

    ``weeks`` has the known days of one store, latest week first, and NaN before
    its first sale. A store with less than two weeks gets the mean of its days.
    """
    known = weeks[~np.isnan(weeks)]
    if len(known) < 14:
        return np.full(7, known.mean()), float(known.std()), "mean of few days"
    tried = range(min(TRIED_WEEKS, len(weeks) - 1))
    errors, relative = {}, {}
    for fading in FADING:
        expected = np.array([_expected(weeks[i + 1 :], fading) for i in tried])
        missed = weeks[: len(tried)] - expected
        level = np.maximum(expected.mean(axis=1, keepdims=True), 0.01)
        errors[fading], relative[fading] = np.nanmean(np.abs(missed)), np.sqrt(np.nanmean((missed / level) ** 2))
    best = min(FADING, key=lambda f: (errors[f], -f))
    expected = _expected(weeks, best)
    # Errors grow with sales, so those of quieter weeks count in proportion.
    return expected, float(relative[best] * abs(expected.mean())), "weekdays"


def forecast_store_sales(transactions: DataFrame, weeks: int = 4) -> DataFrame:
    """Expected sales of each store on every day of the ``weeks`` after the last sale of all.

    A weekday is expected to sell its usual share, learned from HISTORY_WEEKS, of
    what a week sells now. In that level older weeks count less; how much less is
    tried out on the latest weeks of each store. ``low`` and ``high`` hold four of
    five days if errors stay in proportion. A day without a sale after the store's first one counts as 0. A
    store with less than two weeks of days gets their mean. Stores without a
    sale in the whole period are left out.

    Only daily sums are gathered by store, at most one for each day of the
    period, so the size of a store does not matter.
    """
    days = daily_sales(transactions)
    last = transactions.where("StoreID IS NOT NULL").agg(F.max(F.to_date("TransactionDate"))).first()[0] or dt.date(1970, 1, 1)
    first = last - dt.timedelta(days=7 * HISTORY_WEEKS - 1)

    def forecast(own: pd.DataFrame) -> pd.DataFrame:
        age = np.array([(last - d).days for d in own["day"]])
        known = np.full(7 * HISTORY_WEEKS, np.nan)
        known[: age.max() + 1] = 0
        known[age] = own["sales"]
        by_weekday, spread, basis = forecast_weekdays(known.reshape(HISTORY_WEEKS, 7)[: age.max() // 7 + 1])
        ahead = np.arange(1, 7 * weeks + 1)
        # A column holds the days that lie whole weeks before each other.
        expected = by_weekday[-ahead % 7]
        return pd.DataFrame(
            {
                "StoreID": own["StoreID"].iloc[0],
                "day": [last + dt.timedelta(days=int(n)) for n in ahead],
                "forecast": expected.round(2),
                "low": np.maximum(expected - SPREAD * spread, np.minimum(expected, 0)).round(2),
                "high": (expected + SPREAD * spread).round(2),
                "basis": basis,
            }
        )

    return days.where(F.col("day") >= F.lit(first)).groupBy("StoreID").applyInPandas(forecast, FORECAST_SCHEMA)
