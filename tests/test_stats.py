import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kassaflow.operators import stats

SCHEMA = "TransactionID bigint, StoreID bigint, CustomerID bigint, TransactionDate timestamp_ntz, TotalAmount double"


def tx_frame(spark, amounts):
    return spark.createDataFrame([(i, None, None, None, a) for i, a in enumerate(amounts)], SCHEMA)


def brute_quantile(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5000, 50000).map(lambda c: c / 100)), min_size=0, max_size=60))
def test_exact_quartiles_match_brute_force(spark, amounts):
    got = stats.amount_quartiles(spark, tx_frame(spark, amounts)).first()
    values = [a for a in amounts if a is not None]
    assert got["n"] == len(values)
    if not values:
        assert got["q1"] is None and got["upper_fence"] is None
        return
    for name, q in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
        assert got[name] == pytest.approx(brute_quantile(values, q))


def test_selection_with_few_buckets_and_heavy_ties(spark):
    rnd = random.Random(7)
    values = [round(rnd.lognormvariate(4, 1.5), 2) for _ in range(3000)] + [99.99] * 2000
    df = spark.createDataFrame([(v,) for v in values], "v double")
    n, lo, hi = len(values), min(values), max(values)
    ranks = [0, 1, 1499, 2500, 4998, 4999]
    got = stats.values_at_ranks(df, ranks, n, lo, hi, buckets=4)
    ordered = sorted(values)
    assert got == {r: ordered[r] for r in ranks}


def test_histogram_degenerate_inputs(spark):
    assert stats.amount_histogram(spark, tx_frame(spark, [None, None]), bins=3).count() == 0
    same = [tuple(r) for r in stats.amount_histogram(spark, tx_frame(spark, [5.0, 5.0, None]), bins=3).collect()]
    assert same == [(1, 5.0, 5.0, 2), (2, 5.0, 5.0, 0), (3, 5.0, 5.0, 0)]


def test_histogram_counts_add_up(spark):
    rnd = random.Random(3)
    amounts = [round(rnd.uniform(-10, 1000), 2) for _ in range(500)] + [None] * 5
    out = stats.amount_histogram(spark, tx_frame(spark, amounts), bins=20).collect()
    assert [r["bin"] for r in out] == list(range(1, 21))
    assert sum(r["transactions"] for r in out) == 500


def test_approx_quartiles_within_stated_rank_error(spark):
    rnd = random.Random(11)
    amounts = [round(rnd.uniform(0, 10000), 2) for _ in range(20000)]
    got = stats.amount_quartiles_approx(tx_frame(spark, amounts)).first()
    ordered = sorted(amounts)
    n = len(ordered)
    for name, q in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
        value = got[name]
        assert value in set(ordered)
        ranks = [i for i, v in enumerate(ordered) if v == value]
        assert min(abs(r - q * (n - 1)) for r in ranks) <= 0.001 * n + 1
    assert got["iqr"] == pytest.approx(got["q3"] - got["q1"])


def test_correlation_degenerate(spark):
    details = spark.createDataFrame([(1, 1, None, None, 2, 1.0, 1.0), (2, 2, None, None, 2, 1.0, 1.0)],
                                    "TransactionDetailID bigint, TransactionID bigint, ProductID bigint, "
                                    "CampaignID bigint, Quantity bigint, TotalPrice double, PriceAtPurchase double")
    tx = tx_frame(spark, [None, 10.0, 20.0])
    assert [tuple(r) for r in stats.items_amount_correlation(tx, details).collect()] == [(2, None)]
