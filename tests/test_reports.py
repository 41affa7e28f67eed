import datetime as dt

import duckdb
import pytest
from feed_fixtures import DAY1, DAY2_EXTRA, feed_frame
from pyspark.sql import functions as F

from kassaflow import catalog, jobs
from kassaflow.functions import format_timestamp
from kassaflow.operators import reports, stats, stored_checks
from kassaflow.operators.feed import CHECK_ID_MATCH_SQL, NULL_TOKENS_TO_NULL_SQL, STRIP_WHITESPACE_SQL
from kassaflow.operators.feed import VALIDATE_FEED_FILES_SQL
from kassaflow.plans import load
from kassaflow.schemas import STORE_SCHEMA
from kassaflow.sources.tables import TableStore


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    files = [
        ("till-1/transactions_20240305.csv", dt.datetime(2024, 3, 5, 3), DAY1),
        ("till-1/transactions_20240308.csv", dt.datetime(2024, 3, 8, 3), DAY1 + DAY2_EXTRA),
    ]
    store = TableStore(spark, str(tmp_path_factory.mktemp("reports") / "store"))
    store.create_if_absent()
    load.run_load(spark, feed_frame(spark, files), store)
    return store.transactions(), store.details()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_transactions_per_day(loaded):
    tx, _ = loaded
    assert rows(reports.transactions_per_day(tx)) == [
        (dt.date(2024, 3, 4), 2), (dt.date(2024, 3, 6), 3), (dt.date(2024, 3, 7), 1)
    ]


def test_sales_by_store_in_order(loaded, stores):
    tx, _ = loaded
    assert rows(reports.sales_by_store(tx, stores)) == [
        (10, 290.0, "North"), (40, 130.0, "South"), (20, 80.0, "South"), (99, 60.0, None), (30, 0.0, "East")
    ]


def test_sales_by_store_id_in_order(loaded):
    tx, _ = loaded
    assert rows(reports.sales_by_store_id(tx)) == [(10, 290.0), (20, 80.0), (30, 0.0), (40, 130.0), (99, 60.0)]


def test_name_reports(loaded, stores):
    tx, _ = loaded
    assert rows(reports.sales_by_store_name(tx, stores)) == [("East", 0.0), ("North", 290.0), ("South", 210.0)]
    assert rows(reports.mean_store_total_by_name(tx, stores)) == [("East", 0.0), ("North", 290.0), ("South", 105.0)]
    share = rows(reports.store_sales_share(tx, stores))
    assert [(n, lbl) for n, _, _, lbl in share] == [("East", "0.0%"), ("North", "58.0%"), ("South", "42.0%")]
    assert sum(s for _, _, s, _ in share) == pytest.approx(100.0)


def test_store_directory_variants(spark, loaded):
    tx, _ = loaded
    base = [(10, "North"), (20, "South"), (30, "East"), (40, "South"), (50, "West")]
    online = spark.createDataFrame(base + [(None, "Online")], STORE_SCHEMA)
    assert ("Online", 30.0) in rows(reports.sales_by_store_name(tx, online))
    assert len(rows(reports.sales_by_store(tx, online))) == 5
    repeated = spark.createDataFrame(base + [(10, "North")], STORE_SCHEMA)
    assert rows(reports.sales_by_store(tx, repeated))[:2] == [(10, 290.0, "North"), (10, 290.0, "North")]
    assert ("North", 580.0) in rows(reports.sales_by_store_name(tx, repeated))
    issues = {(i, s) for s, _, i in rows(stored_checks.store_directory_issues(repeated))}
    assert issues == {("repeated_id", 10), ("shared_name", 20), ("shared_name", 40)}


def test_share_of_zero_total_is_null(spark, stores):
    tx = spark.createDataFrame([(1, 10, None, None, 0.0)], "TransactionID bigint, StoreID bigint, "
                               "CustomerID bigint, TransactionDate timestamp_ntz, TotalAmount double")
    assert rows(reports.store_sales_share(tx, stores)) == [("North", 0.0, None, None)]


def test_histogram_four_bins(spark, loaded):
    tx, _ = loaded
    assert rows(stats.amount_histogram(spark, tx, bins=4)) == [
        (1, 30.0, 85.0, 4), (2, 85.0, 140.0, 1), (3, 140.0, 195.0, 0), (4, 195.0, 250.0, 1)
    ]


def test_quartiles_and_outliers(spark, loaded):
    tx, _ = loaded
    assert rows(stats.amount_quartiles(spark, tx)) == [(6, 45.0, 70.0, 117.5, 72.5, -63.75, 226.25)]
    assert rows(stats.amount_outliers(tx)) == [(1, 250.0, "high")]


def test_heatmap_and_items(loaded):
    tx, det = loaded
    assert rows(reports.activity_heatmap(tx)) == [(0, 0, 1), (0, 9, 1), (2, 12, 1), (2, 18, 2), (3, 10, 1)]
    items = sorted((t, i) for t, i, _, _ in rows(stats.items_vs_amount(tx, det)))
    assert items == [(1, 3), (2, 1), (3, 4), (4, 6), (5, 1), (6, 1), (7, 1)]


TABLES = ["feed_rows", "loaded_transactions", "loaded_details", "store_names"]

ORACLES = {
    "sales_by_store": reports.SALES_BY_STORE_SQL,
    "sales_by_store_id": reports.SALES_BY_STORE_ID_SQL,
    "transactions_with_store": reports.TRANSACTIONS_WITH_STORE_SQL,
    "sales_by_store_name": reports.SALES_BY_STORE_NAME_SQL,
    "mean_store_total_by_name": reports.MEAN_STORE_TOTAL_BY_NAME_SQL,
    "store_sales_share": reports.STORE_SALES_SHARE_SQL,
    "transactions_per_day": reports.TRANSACTIONS_PER_DAY_SQL,
    "daily_store_sales": reports.DAILY_STORE_SALES_SQL,
    "activity_heatmap": reports.ACTIVITY_HEATMAP_SQL,
    "activity_by_date_hour": reports.ACTIVITY_BY_DATE_HOUR_SQL,
    "format_timestamp": reports.FORMAT_TIMESTAMP_SQL,
    "amount_histogram": stats.AMOUNT_HISTOGRAM_SQL,
    "amount_quartiles": stats.AMOUNT_QUARTILES_SQL,
    "amount_outliers": stats.AMOUNT_OUTLIERS_SQL,
    "items_vs_amount": stats.ITEMS_VS_AMOUNT_SQL,
    "items_amount_correlation": stats.ITEMS_AMOUNT_CORRELATION_SQL,
    "amount_reconciliation": stats.AMOUNT_RECONCILIATION_SQL,
    "transactions_missing_details": stored_checks.TRANSACTIONS_MISSING_DETAILS_SQL,
    "check_foreign_key": stored_checks.CHECK_FOREIGN_KEY_SQL,
    "check_store_names": stored_checks.CHECK_STORE_NAMES_SQL,
    "null_tokens_to_null": NULL_TOKENS_TO_NULL_SQL,
    "strip_whitespace": STRIP_WHITESPACE_SQL,
    "check_id_match": CHECK_ID_MATCH_SQL,
    "validate_feed_files": VALIDATE_FEED_FILES_SQL,
    "existing_keys": jobs.EXISTING_KEYS_SQL,
    "drop_null_dates": jobs.DROP_NULL_DATES_SQL,
    "timestamp_to_date": jobs.TIMESTAMP_TO_DATE_SQL,
    "create_tables": jobs.STORED_TABLES_JOINED_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{catalog.table_path(tables, t)}')")
    want = sorted((tuple(_norm(x) for x in r) for r in con.sql(ORACLES[name]).fetchall()), key=repr)
    got = sorted((tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, tables).collect()), key=repr)
    assert got == want


def test_formatted_time_does_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Stockholm")  # 02:30 does not exist there on this day
        rows = spark.sql("SELECT timestamp_ntz'2024-03-31 02:30:00.25' AS t")
        assert rows.select(format_timestamp(F.col("t"))).first()[0] == "2024-03-31 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_mean_is_not_rounded_and_large_amounts_are_summed(spark):
    sales = spark.sql(
        "SELECT * FROM VALUES (1L, 100.0D), (2L, 0.0D), (3L, 0.0D), (4L, 3e16D), (4L, 0.5D) AS t(StoreID, TotalAmount)"
    )
    names = spark.sql("SELECT * FROM VALUES (1L, 'a'), (2L, 'a'), (3L, 'a'), (4L, 'b') AS s(StoreID, StoreName)")
    means = {r["StoreName"]: r["TotalAmount"] for r in reports.mean_store_total_by_name(sales, names).collect()}
    assert means == {"a": 100.0 / 3, "b": 3e16}
    assert {r["StoreID"]: r["TotalAmount"] for r in reports.sales_by_store_id(sales).collect()}[4] == 3e16
