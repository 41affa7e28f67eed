"""One callable per report or job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder laid out as described in ``kassaflow.catalog``.
Jobs that write (the loads, the CSV staging and the stream) write only under
a fresh folder below the session's ``spark.checkpoint.dir`` and never modify
the tables folder they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow import catalog
from kassaflow.plans import audit, load, maintenance, restatements, salvage
from kassaflow.schemas import DETAIL_FEED_COLUMNS, TRANSACTION_COLUMNS
from kassaflow.session import materialized, work_path
from kassaflow.sources import csv_stage
from kassaflow.sources.tables import TableStore
from kassaflow.operators import feed as feed_ops
from kassaflow.operators import normalize as normalize_ops
from kassaflow.operators import (
    baskets,
    campaigns,
    customers,
    forecast,
    loyalty,
    recommendations,
    reports,
    stats,
    stored_checks,
    summaries,
)


def _tx(spark, d):
    return catalog.loaded_transactions(spark, d)


def _details(spark, d):
    return catalog.loaded_details(spark, d)


def _stores(spark, d):
    return catalog.store_names(spark, d)


# Store and calendar reports -------------------------------------------------


def sales_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_by_store(_tx(spark, tables_dir), _stores(spark, tables_dir))


def sales_by_store_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_by_store_id(_tx(spark, tables_dir))


def transactions_with_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.transactions_with_store(_tx(spark, tables_dir), _stores(spark, tables_dir))


def sales_by_store_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_by_store_name(_tx(spark, tables_dir), _stores(spark, tables_dir))


def mean_store_total_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mean_store_total_by_name(_tx(spark, tables_dir), _stores(spark, tables_dir))


def store_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.store_sales_share(_tx(spark, tables_dir), _stores(spark, tables_dir))


def transactions_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.transactions_per_day(_tx(spark, tables_dir))


def daily_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_store_sales(_tx(spark, tables_dir))


def activity_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.activity_heatmap(_tx(spark, tables_dir))


def activity_by_date_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.activity_by_date_hour(_tx(spark, tables_dir))


def format_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.formatted_dates(_tx(spark, tables_dir))


# Amount distribution and basket statistics -----------------------------------


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.amount_histogram(spark, _tx(spark, tables_dir), bins=20)


def amount_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.amount_quartiles(spark, _tx(spark, tables_dir))


def amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.amount_outliers(_tx(spark, tables_dir))


def amount_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.amount_quartiles_approx(_tx(spark, tables_dir))


def amount_outliers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.amount_outliers_approx(_tx(spark, tables_dir))


def items_vs_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.items_vs_amount(_tx(spark, tables_dir), _details(spark, tables_dir))


def items_amount_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.items_amount_correlation(_tx(spark, tables_dir), _details(spark, tables_dir))


def amount_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.amount_reconciliation(_tx(spark, tables_dir), _details(spark, tables_dir))


# Stored-table integrity ------------------------------------------------------


def transactions_missing_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_checks.transactions_missing_details(_tx(spark, tables_dir), _details(spark, tables_dir))


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_checks.orphan_details(_tx(spark, tables_dir), _details(spark, tables_dir))


def check_store_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_checks.store_directory_issues(_stores(spark, tables_dir))


# Feed checks and typing --------------------------------------------------------

def _feed(spark, d):
    return catalog.feed_rows(spark, d)


def null_tokens_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.null_tokens_to_null(_feed(spark, tables_dir))


def strip_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.stripped_dates(_feed(spark, tables_dir))


def parse_iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.parsed_dates(_feed(spark, tables_dir), mixed=False)


def parse_mixed_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.parsed_dates(_feed(spark, tables_dir), mixed=True)


def cast_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.cast_keys(_feed(spark, tables_dir))


def check_id_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.id_mismatches(_feed(spark, tables_dir))


def validate_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.validate_feed_files(_feed(spark, tables_dir))


def feed_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.feed_quality_by_file(_feed(spark, tables_dir))


def normalize_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_ops.normalize_feed(_feed(spark, tables_dir)).transactions


def normalize_feed_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_ops.normalize_feed(_feed(spark, tables_dir)).details


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share a basket, with their lift."""
    return baskets.products_bought_together(_details(spark, tables_dir))


def campaign_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each campaign sold and what it cost against the regular prices."""
    return campaigns.campaign_discounts(_tx(spark, tables_dir), _details(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty customers in five groups of similar buying habits."""
    return customers.customer_segments(_tx(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's new customers buy again in later months."""
    return loyalty.customer_retention(_tx(spark, tables_dir))


def customer_return_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each customer is to buy again within four weeks."""
    return loyalty.customer_return_forecast(_tx(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each customer, by what customers with similar purchases buy."""
    return recommendations.product_recommendations(_tx(spark, tables_dir), _details(spark, tables_dir))


def forecast_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected daily sales of each store in the four weeks after the last sale."""
    return forecast.forecast_store_sales(_tx(spark, tables_dir))


def store_amount_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of each store's amounts by month, quarter and year, from stored daily summaries."""
    stored = materialized(summaries.daily_summaries(_tx(spark, tables_dir)), "daily-summaries")
    return summaries.store_amount_quartiles(stored)


# The incremental load ---------------------------------------------------------


def loaded_store(spark: SparkSession, tables_dir: str) -> TableStore:
    """A store holding the result of loading ``feed_rows`` onto the stored tables.

    The stored tables are copied into a fresh store under the checkpoint
    folder and the load runs there, so the source folder is never modified.
    """
    store = TableStore(spark, work_path(spark, "store"))
    store.seed(_tx(spark, tables_dir), _details(spark, tables_dir))
    load.run_load(spark, _feed(spark, tables_dir), store)
    return store


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = loaded_store(spark, tables_dir)
    return load.stored_joined(store.transactions(), store.details())


def load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = loaded_store(spark, tables_dir)
    return restatements.load_order(store.load_log()).select(
        "FeedFile", "LandedAt", "load_order", "status", "new_transactions", "new_details"
    )


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored tables after the load, brought up to date with edits and late lines of the loaded files."""
    store = loaded_store(spark, tables_dir)
    maintenance.apply_corrections(_feed(spark, tables_dir), store)
    return load.stored_joined(store.transactions(), store.details())


def erase_inactive_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored transactions without the numbers of customers who have not bought for 180 days."""
    store = TableStore(spark, work_path(spark, "store"))
    store.seed(_tx(spark, tables_dir), _details(spark, tables_dir))
    maintenance.erase_inactive_customers(store)
    return store.transactions()


def salvage_rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored tables after the load, with the sound transactions of the files that it rejected."""
    store = loaded_store(spark, tables_dir)
    salvage.salvage_rejected_files(_feed(spark, tables_dir), store)
    return load.stored_joined(store.transactions(), store.details())


def daily_sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's sales changed with every file that the load stored."""
    return restatements.daily_sales_restatements(loaded_store(spark, tables_dir))


# Deltas and what the insert-only load leaves out --------------------------------


def _normalized(spark, d):
    return normalize_ops.normalize_feed(_feed(spark, d))


def new_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.new_transactions(_normalized(spark, tables_dir).transactions, _tx(spark, tables_dir))


def new_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = _normalized(spark, tables_dir)
    return audit.new_details(n.transactions, n.details, _tx(spark, tables_dir))


def conflicting_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.conflicting_versions(_normalized(spark, tables_dir).transactions, _tx(spark, tables_dir))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.detail_key_issues(_normalized(spark, tables_dir).details, _details(spark, tables_dir))


def dropped_late_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = loaded_store(spark, tables_dir)
    return audit.dropped_late_details(_normalized(spark, tables_dir).details, store.transactions(), store.details())


def ignored_transaction_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = loaded_store(spark, tables_dir)
    return audit.ignored_transaction_edits(_normalized(spark, tables_dir).transactions, store.transactions())


# Staging normalised output as CSV ---------------------------------------------


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the normalised transactions and details as CSV folders (replacing
    earlier content) and return the transaction folder read back, typed."""
    norm = _normalized(spark, tables_dir)
    root = work_path(spark, "staged")
    tx_folder, det_folder = f"{root}/transactions", f"{root}/details"
    csv_stage.stage_normalized(norm.transactions, norm.details, tx_folder, det_folder)
    return csv_stage.read_staged(spark, tx_folder, csv_stage.STAGED_TRANSACTION_SCHEMA)


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the normalised transactions as CSV and read them back with inferred types."""
    norm = _normalized(spark, tables_dir)
    folder = work_path(spark, "staged-transactions")
    csv_stage.write_staged_csv(norm.transactions, folder)
    return csv_stage.read_staged_inferred(spark, folder)


def landing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from sale to landing per till folder, over accepted feed files."""
    n = _normalized(spark, tables_dir)
    return audit.landing_delay(n.transactions, n.verdicts)


# Building blocks of the load and the reports -------------------------------------


def project_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's five transaction columns per line (token-mapped text), with FeedFile."""
    return feed_ops.null_tokens_to_null(_feed(spark, tables_dir)).select("FeedFile", *TRANSACTION_COLUMNS)


def project_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's seven detail columns per line (token-mapped text), with the
    second key copy renamed to the stored table's TransactionID."""
    f = feed_ops.null_tokens_to_null(_feed(spark, tables_dir))
    return f.select("FeedFile", *DETAIL_FEED_COLUMNS).withColumnRenamed("TransactionID_1", "TransactionID")


def drop_null_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored transactions that have a time of sale (the input of the calendar reports)."""
    return _tx(spark, tables_dir).where("TransactionDate IS NOT NULL")


def existing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored transaction IDs, read with a key-only scan (the load's anti-join side)."""
    return _tx(spark, tables_dir).select("TransactionID")


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the stored tables if absent, keeping existing rows: a store seeded
    from the stored tables is created again and read back in joined form."""
    store = TableStore(spark, work_path(spark, "created"))
    store.seed(_tx(spark, tables_dir), _details(spark, tables_dir))
    store.create_if_absent()
    return load.stored_joined(store.transactions(), store.details())


def timestamp_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored transaction's calendar date of sale."""
    return _tx(spark, tables_dir).select("TransactionID", F.to_date("TransactionDate").alias("day"))


def date_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per day keyed by the day's midnight, as the daily chart's axis uses it."""
    per_day = reports.transactions_per_day(_tx(spark, tables_dir))
    return per_day.select(F.col("day").cast("timestamp_ntz").alias("day_start"), "transactions")


EXISTING_KEYS_SQL = "SELECT TransactionID FROM loaded_transactions"

DROP_NULL_DATES_SQL = "SELECT * FROM loaded_transactions WHERE TransactionDate IS NOT NULL"

TIMESTAMP_TO_DATE_SQL = "SELECT TransactionID, CAST(TransactionDate AS DATE) AS day FROM loaded_transactions"

STORED_TABLES_JOINED_SQL = """
SELECT COALESCE(t.TransactionID, d.TransactionID) AS TransactionID, t.StoreID, t.CustomerID, t.TransactionDate,
       t.TotalAmount, d.TransactionDetailID, d.ProductID, d.CampaignID, d.Quantity, d.TotalPrice, d.PriceAtPurchase
FROM loaded_transactions t FULL OUTER JOIN loaded_details d ON t.TransactionID = d.TransactionID
"""
