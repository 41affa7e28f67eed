"""Values of the small jobs that the load and the reports are made of."""

import datetime as dt

import pytest
from feed_fixtures import DAY1, DAY2_EXTRA, feed_frame

from kassaflow import jobs
from kassaflow.operators.baskets import products_bought_together
from kassaflow.plans import load, restatements
from kassaflow.schemas import DETAIL_SCHEMA, TRANSACTION_SCHEMA
from kassaflow.sources.tables import TableStore


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A tables folder with two landed files, and three stored sales of two days."""
    folder = tmp_path_factory.mktemp("tables")
    files = [("b.csv", dt.datetime(2024, 3, 8), DAY2_EXTRA), ("a.csv", dt.datetime(2024, 3, 9), DAY1[:3])]
    feed_frame(spark, files).write.parquet(str(folder / "feed_rows.parquet"))
    days = [dt.datetime(2024, 3, 4, 9), dt.datetime(2024, 3, 4, 23, 59), None, dt.datetime(2024, 3, 6)]
    sold = [(50 + i, 1, None, day, 1.0) for i, day in enumerate(days)]
    spark.createDataFrame(sold, TRANSACTION_SCHEMA).write.parquet(str(folder / "loaded_transactions.parquet"))
    spark.createDataFrame([], DETAIL_SCHEMA).write.parquet(str(folder / "loaded_details.parquet"))
    return str(folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_projections_keep_every_line_as_text(spark, tables):
    got = jobs.project_transactions(spark, tables)
    assert got.columns == ["FeedFile", "TransactionID", "StoreID", "CustomerID", "TransactionDate", "TotalAmount"]
    assert rows(got) == [
        ("a.csv", "1", "10", "100", "2024-03-04 09:15:00", "250.00"),
        ("a.csv", "1", "10", "100", "2024-03-04T09:15:00", "250.00"),
        ("a.csv", "2", "20", None, " 2024-03-04 ", "80.00"),
        ("b.csv", "3", "10", "101", "not-a-date", "40.00"),
        ("b.csv", "7", "40", "100", "2024-03-07 10:00:00", "130.00"),
    ]
    got = jobs.project_details(spark, tables)
    assert got.columns[:3] == ["FeedFile", "TransactionDetailID", "TransactionID"]
    assert ("a.csv", "3", "2", "501", None, "1", "80.00", "80.00") in rows(got) and got.count() == 5


def test_days_as_midnights(spark, tables):
    assert rows(jobs.date_to_timestamp(spark, tables)) == [(dt.datetime(2024, 3, 4), 2), (dt.datetime(2024, 3, 6), 1)]


def test_files_are_numbered_in_landing_order(spark, tables, tmp_path):
    log = {r.FeedFile: r.load_order for r in jobs.load_log(spark, tables).collect()}
    assert log == {"b.csv": 1, "a.csv": 2}
    store = TableStore(spark, str(tmp_path / "s"))
    store.create_if_absent()
    assert restatements.load_order(store.load_log()).count() == 0


def test_products_bought_together_by_hand(spark):
    """Made-up baskets: 1 and 2 are together in two of four, 1 and 3 in one; a repeated line counts once."""
    baskets = {1: [1, 2, 2], 2: [1, 2, 3], 3: [1], 4: [3]}
    lines = [(10 * t + i, t, p, None, 1, 1.0, 1.0) for t, own in baskets.items() for i, p in enumerate(own)]
    lines += [(90, None, 1, None, 1, 1.0, 1.0), (91, 1, None, None, 1, 1.0, 1.0)]
    found = products_bought_together(spark.createDataFrame(lines, DETAIL_SCHEMA))
    assert rows(found) == [(1, 2, 2, 3, 2, 2 * 4 / 6), (1, 3, 1, 3, 2, 4 / 6), (2, 3, 1, 2, 2, 1.0)]
