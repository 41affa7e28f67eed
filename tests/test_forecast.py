import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from kassaflow import catalog
from kassaflow.operators.forecast import daily_sales, forecast_store_sales
from kassaflow.schemas import TRANSACTION_SCHEMA


def test_backtest_beats_the_same_weekday_of_last_week(spark, data_dir):
    sales = catalog.loaded_transactions(spark, f"{data_dir}/sf0.1")
    last = sales.agg(F.max(F.to_date("TransactionDate"))).first()[0]
    cut = last - dt.timedelta(days=28)
    found = forecast_store_sales(sales.where(F.to_date("TransactionDate") <= F.lit(cut))).collect()
    real = {(r.StoreID, r.day): r.sales for r in daily_sales(sales).collect()}
    assert {r.day for r in found} == {cut + dt.timedelta(days=i) for i in range(1, 29)}
    missed, naive, held = [], [], []
    for r in found:
        sold = real.get((r.StoreID, r.day), 0.0)
        weeks = (r.day - cut).days // 7 + ((r.day - cut).days % 7 > 0)
        missed.append(abs(sold - r.forecast))
        naive.append(abs(sold - real.get((r.StoreID, r.day - dt.timedelta(days=7 * weeks)), 0.0)))
        held.append(r.low <= sold <= r.high)
    assert np.mean(missed) < 0.9 * np.mean(naive)
    assert 0.7 < np.mean(held) < 0.95


def test_weekdays_and_new_stores(spark):
    """Made-up stores: 1 sells by weekday, 2 opened five days ago, 3 has a single sale, 4 closed years ago."""
    last = dt.date(2024, 6, 30)
    day = lambda age: dt.datetime.combine(last - dt.timedelta(days=age), dt.time(10))
    sales = [(1, day(age), 100.0 * (day(age).weekday() + 1)) for age in range(70)]
    sales += [(2, day(0), 50.0), (2, day(4), 100.0), (3, day(3), 40.0), (4, day(2000), 9.0), (None, day(0), 1.0), (1, None, 1.0)]
    frame = spark.createDataFrame([(i, s, None, t, a) for i, (s, t, a) in enumerate(sales)], TRANSACTION_SCHEMA)
    found = {(r.StoreID, r.day): r for r in forecast_store_sales(frame).collect()}
    assert {s for s, _ in found} == {1, 2, 3} and len(found) == 3 * 28
    for (store, when), r in found.items():
        assert r.forecast == {1: 100.0 * (when.weekday() + 1), 2: 30.0, 3: 10.0}[store]
        assert r.low <= r.forecast <= r.high and r.basis == ("weekdays" if store == 1 else "mean of few days")


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, 5.0)]])
def test_nothing_to_learn_from(spark, rows):
    assert forecast_store_sales(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).count() == 0
