import datetime as dt

import numpy as np
import pytest

from kassaflow import jobs
from kassaflow.operators.customers import customer_segments
from kassaflow.schemas import TRANSACTION_SCHEMA


def check_segments(rows, segments=5):
    """Every customer is nearest to the mean of its own segment, and no segment is empty."""
    habits = np.array([(r.recency_days, r.transactions, max(r.spend, 0)) for r in rows], float)
    logs = np.log1p(habits)
    spread = logs.std(axis=0)
    points = np.where(spread > 1e-12, (logs - logs.mean(axis=0)) / np.where(spread > 1e-12, spread, 1), 0)
    segment = np.array([r.segment for r in rows])
    own = {}
    for features, s in zip(map(tuple, habits), segment):
        assert own.setdefault(features, s) == s
    names = np.unique(segment)
    assert len(names) == min(segments, len(own))
    means = np.array([points[segment == s].mean(axis=0) for s in names])
    away = np.linalg.norm(points[:, None] - means, axis=2)
    mine = away[np.arange(len(rows)), np.searchsorted(names, segment)]
    assert (mine[:, None] <= 1.01 * away + 0.01).all()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_customers_are_nearest_to_their_own_segment(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    rows = jobs.customer_segments(spark, tables).collect()
    sales = spark.read.parquet(f"{tables}/loaded_transactions.parquet").where("CustomerID IS NOT NULL AND TransactionDate IS NOT NULL")
    assert sorted(r.CustomerID for r in rows) == sorted(r[0] for r in sales.select("CustomerID").distinct().collect())
    check_segments(rows)


@pytest.mark.parametrize("kinds", [0, 1, 2, 4, 5, 6, 9])
def test_few_kinds_of_customers(spark, kinds):
    """Made-up customers: many equal ones of each kind, all with a single sale of the same day."""
    day = dt.datetime(2024, 5, 1, 12)
    sales = [(i, 1, i, day, None if i % kinds == 0 else -5.0 if i % kinds == 1 else 10.0 ** (i % kinds)) for i in range(40 * min(kinds, 1) * kinds)]
    rows = customer_segments(spark.createDataFrame(sales, TRANSACTION_SCHEMA)).collect()
    assert len(rows) == len(sales)
    if rows:
        check_segments(rows)
