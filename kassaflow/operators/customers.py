"""Loyalty customers in groups of similar buying habits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassaflow.operators.reports import money_total
from kassaflow.session import materialized

#: Customers from which the first segment centres are chosen.
SAMPLE = 20_000
#: How far a centre may still move, in standard deviations, when the search ends.
STILL = 0.002
SCALED = ["x", "y", "z"]


def buying_habits(transactions: DataFrame) -> DataFrame:
    """Per customer: days since the last sale, number of transactions and money spent.

    Sales without a customer or a date are left out. Days count back from the
    latest sale of all.
    """
    known = transactions.where("CustomerID IS NOT NULL AND TransactionDate IS NOT NULL")
    today = known.agg(F.max(F.to_date("TransactionDate"))).first()[0]
    return known.groupBy("CustomerID").agg(
        F.date_diff(F.lit(today).cast("date"), F.max(F.to_date("TransactionDate"))).cast("bigint").alias("recency_days"),
        F.count(F.lit(1)).alias("transactions"),
        money_total(F.col("TotalAmount")).alias("spend"),
    )


def _scaled(habits: DataFrame) -> DataFrame:
    """Add SCALED: the logarithms of the three habits with mean 0 and deviation 1; a constant one is 0."""
    logs = {
        "x": F.log1p("recency_days"),
        "y": F.log1p("transactions"),
        "z": F.log1p(F.greatest("spend", F.lit(0.0))),
    }
    of_all = habits.agg(
        *(f(c).alias(f"{n}_{f.__name__}") for n, c in logs.items() for f in (F.avg, F.stddev_pop, F.min, F.max))
    ).first()

    def scale(name: str, value: Column) -> Column:
        if of_all[f"{name}_min"] == of_all[f"{name}_max"]:  # also without any customer
            return F.lit(0.0)
        return (value - of_all[f"{name}_avg"]) / of_all[f"{name}_stddev_pop"]

    return habits.withColumns({n: scale(n, c) for n, c in logs.items()})


def _nearest(centres: np.ndarray) -> Column:
    """Number of the nearest centre, from 0; the first of equally near ones."""
    away = [sum(((F.col(n) - float(v)) ** 2 for n, v in zip(SCALED, centre)), F.lit(0.0)) for centre in centres]
    return F.array_min(F.array(*(F.struct(d.alias("away"), F.lit(i).alias("at")) for i, d in enumerate(away))))["at"]


def _first_centres(points: np.ndarray, count: int) -> np.ndarray:
    """Spread-out points, improved on the sample alone."""
    made = np.random.default_rng(1)
    centres = points[:1]
    while len(centres) < count:
        away = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        centres = np.vstack([centres, points[made.choice(len(points), p=away / away.sum())]])
    for _ in range(50):
        nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        if len(np.unique(nearest)) == count:
            centres = np.array([points[nearest == i].mean(axis=0) for i in range(count)])
    return centres


def customer_segments(transactions: DataFrame, segments: int = 5) -> DataFrame:
    """Customers with their habits and ``segment``, the group of customers most like them.

    Segments are learned by k-means on the scaled logarithms of the three
    habits. First centres come from a sample of SAMPLE customers; every later step
    goes over all customers and brings back one mean for each segment, until
    the centres stand still. No segment is empty: one that loses its last customer
    takes over the customer farthest from its own centre. With fewer distinct
    habits than ``segments``, each is a segment of its own.
    """
    scaled = materialized(_scaled(buying_habits(transactions)), "habits")
    distinct = scaled.groupBy(*SCALED).agg(F.min("CustomerID").alias("id"))
    sample = np.array([r[:3] for r in distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select(*SCALED).collect()])
    count = min(segments, len(sample))
    if not count:
        return scaled.drop(*SCALED).withColumn("segment", F.lit(None).cast("int"))
    centres = _first_centres(sample, count)
    while True:
        segment = _nearest(centres)
        own = scaled.withColumn("segment", segment).groupBy("segment").agg(*(F.avg(c).alias(c) for c in SCALED))
        moved = centres.copy()
        found = own.collect()  # one row for each segment
        for row in found:
            moved[row["segment"]] = row[1:]
        empty = set(range(count)) - {r["segment"] for r in found}
        if empty:
            away = F.least(*(sum((F.col(n) - float(v)) ** 2 for n, v in zip(SCALED, c)) for c in moved), F.lit(np.inf))
            moved[min(empty)] = scaled.orderBy(F.desc(away), "CustomerID").select(*SCALED).first()
        still = not empty and np.linalg.norm(moved - centres, axis=1).max() <= STILL
        if still:
            return scaled.withColumn("segment", segment.cast("int")).drop(*SCALED)
        centres = moved
