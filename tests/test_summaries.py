import bisect
import random
from collections import defaultdict
import datetime as dt

import pytest

from kassaflow import jobs
from kassaflow.operators.summaries import daily_summaries, store_amount_quartiles
from kassaflow.schemas import TRANSACTION_SCHEMA


def check_quartiles(found, sales):
    amounts = defaultdict(list)
    for store, when, amount in sales:
        if None not in (store, when, amount):
            for period, month in (("month", when.month), ("quarter", (when.month - 1) // 3 * 3 + 1), ("year", 1)):
                amounts[store, period, dt.date(when.year, month, 1)].append(amount)
    assert {(r.StoreID, r.period, r.start): r.n for r in found} == {k: len(v) for k, v in amounts.items()}
    for r in found:
        own = sorted(amounts[r.StoreID, r.period, r.start])
        for share, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            first, last = bisect.bisect_left(own, value), bisect.bisect_right(own, value) - 1
            assert first <= last, "one of the amounts"
            wanted, room = share * (len(own) - 1), 0.01 * len(own) + 1
            assert first - room <= wanted <= last + room


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_quartiles_of_all_periods(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    sales = spark.read.parquet(f"{tables}/loaded_transactions.parquet").select("StoreID", "TransactionDate", "TotalAmount")
    check_quartiles(jobs.store_amount_quartiles(spark, tables).collect(), sales.collect())


def test_a_busy_store_keeps_small_summaries(spark):
    made = random.Random(1)
    sales = [(1, dt.datetime(2024, 1 + i % 12, 1 + i % 3), round(made.lognormvariate(5, 2), 2)) for i in range(200_000)]
    frame = spark.createDataFrame([(i, s, None, t, a) for i, (s, t, a) in enumerate(sales)], TRANSACTION_SCHEMA)
    summaries = daily_summaries(frame)
    assert summaries.selectExpr("max(length(summary))").first()[0] < 40_000
    check_quartiles(store_amount_quartiles(summaries).collect(), sales)
