import datetime as dt

import duckdb
import pyarrow as pa
import pytest

from kassaflow import catalog, jobs
from kassaflow.operators.loyalty import CUSTOMER_RETENTION_SQL, customer_retention, customer_return_forecast


def by_sql(tables, sql):
    db = duckdb.connect()
    for name in ("loaded_transactions", "loaded_details"):
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet'")
    return sorted(db.execute(sql).fetchall())


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_retention_equals_the_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert rows(jobs.customer_retention(spark, tables)) == by_sql(tables, CUSTOMER_RETENTION_SQL)


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_return_forecast_is_better_than_the_mean(spark, data_dir, folder):
    sales = catalog.loaded_transactions(spark, f"{data_dir}/{folder}")
    found = customer_return_forecast(sales).collect()
    assert len({r.CustomerID for r in found}) == len(found) > 0
    assert all(0 < p < 1 for r in found for p in (r.probability, r.past_probability) if p is not None)
    tried = [(r.past_probability, r.returned) for r in found if r.returned is not None]
    share = sum(back for _, back in tried) / len(tried)
    assert sum((p - back) ** 2 for p, back in tried) / len(tried) <= 0.8 * share * (1 - share)


def test_past_forecast_knows_nothing_of_later_sales(spark, data_dir):
    sales = catalog.loaded_transactions(spark, f"{data_dir}/odd").where("CustomerID IS NOT NULL AND TransactionDate IS NOT NULL")
    last = max(r.TransactionDate for r in sales.collect())
    # The same history, but only the last sale of all in the last four weeks.
    quiet = sales.where((sales.TransactionDate == last) | (sales.TransactionDate < dt.datetime.combine(last.date() - dt.timedelta(days=27), dt.time())))
    all_sales, few_sales = ({r.CustomerID: r.past_probability for r in customer_return_forecast(s).collect()} for s in (sales, quiet))
    known = {c: p for c, p in few_sales.items() if p is not None}
    assert len(known) > 500 and known == {c: p for c, p in all_sales.items() if p is not None}
