import datetime as dt

import duckdb
import pytest

from kassaflow import jobs
from kassaflow.operators.campaigns import CAMPAIGN_DISCOUNTS_SQL, campaign_discounts
from kassaflow.schemas import DETAIL_SCHEMA, TRANSACTION_SCHEMA


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_the_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    db = duckdb.connect()
    for name in ("loaded_transactions", "loaded_details"):
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet'")
    got = sorted(tuple(r) for r in jobs.campaign_discounts(spark, tables).collect())
    assert len(got) > 0 and got == sorted(db.execute(CAMPAIGN_DISCOUNTS_SQL).fetchall())


def test_latest_regular_price_counts(spark):
    """Made-up sales of product 1: its regular price is 10, then 30 (and 20 in the same second), then unknown."""
    at = lambda day, hour=12: dt.datetime(2024, 5, day, hour)
    regular = [(at(1), 10.0), (at(3), 20.0), (at(3), 30.0), (at(4), None)]
    campaign = [(at(1, 11), 5.0), (at(1), 5.0), (at(2), 5.0), (at(3), 5.0), (at(9), 35.5), (None, 5.0), (at(9), None)]
    sales = [(t, None, p) for t, p in regular] + [(t, 7, p) for t, p in campaign]
    tx = spark.createDataFrame([(i, 1, None, t, 1.0) for i, (t, _, _) in enumerate(sales)], TRANSACTION_SCHEMA)
    lines = [(i, i, 1, c, 2, 4.5, p) for i, (_, c, p) in enumerate(sales)]
    lines += [(90, 5, 2, 7, 2, None, 1.0), (91, 5, None, 7, None, 1.0, 1.0), (92, 999, 1, 7, 1, 1.0, 1.0), (93, None, 1, 8, None, None, None)]
    found = campaign_discounts(tx, spark.createDataFrame(lines, DETAIL_SCHEMA)).collect()
    # 2 x (10 - 5) twice, 2 x (30 - 5) once, 2 x (30 - 35.5) once; nothing came before the first line.
    assert sorted(tuple(r) for r in found) == [(7, 10, 17, 33.5, 59.0, 6), (8, 1, 0, 0.0, 0.0, 1)]


def test_no_sales(spark):
    assert campaign_discounts(spark.createDataFrame([], TRANSACTION_SCHEMA), spark.createDataFrame([], DETAIL_SCHEMA)).count() == 0
