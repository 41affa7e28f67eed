"""Sales reports over the stored transactions and the store directory.

Every report aggregates before it joins: per-store totals are computed with
a partial (map-side) aggregate, so the hot flagship store never concentrates
raw rows in one task, and only one row per store meets the store directory.
Money is summed exactly as two-decimal values and returned as a double, so
the result does not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassaflow.functions import format_percent, format_timestamp
from kassaflow.schemas import TRANSACTION_COLUMNS

MONEY = "decimal(18,2)"
LARGE_AMOUNT = 1e15


def exact_part(c: Column) -> Column:
    """The amounts that MONEY can hold, as two-decimal values."""
    return F.when(F.abs(c) < LARGE_AMOUNT, c).cast(MONEY)


def large_part(c: Column) -> Column:
    """The others, which as doubles have no decimals."""
    return F.when(F.abs(c) >= LARGE_AMOUNT, c)


def money_value(exact_sum: Column, large_sum: Column) -> Column:
    """A total as a double from the sums of both parts; 0.0 when both are null."""
    return F.coalesce(exact_sum.cast("double"), F.lit(0.0)) + F.coalesce(large_sum, F.lit(0.0))


def money_total(c: Column) -> Column:
    """Exact sum of two-decimal amounts as a double; 0.0 when every value is null."""
    return money_value(F.sum(exact_part(c)), F.sum(large_part(c)))


def _store_totals(transactions: DataFrame) -> DataFrame:
    return (
        transactions.where(F.col("StoreID").isNotNull())
        .groupBy("StoreID")
        .agg(money_total(F.col("TotalAmount")).alias("TotalAmount"))
    )


def sales_by_store_id(transactions: DataFrame) -> DataFrame:
    """Total sales per non-null StoreID, in ascending StoreID order."""
    return _store_totals(transactions).orderBy("StoreID")


SALES_BY_STORE_ID_SQL = """
SELECT StoreID, CAST(COALESCE(SUM(CAST(TotalAmount AS DECIMAL(18,2))), 0) AS DOUBLE) AS TotalAmount
FROM loaded_transactions WHERE StoreID IS NOT NULL
GROUP BY StoreID ORDER BY StoreID
"""


def sales_by_store(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Flagship report: total per store with its name, largest total first.

    A store listed twice in the directory gives two rows; an unlisted store
    gives one row with a null name. Ties on the total are ordered by StoreID.
    """
    named = _store_totals(transactions).join(
        stores.where(F.col("StoreID").isNotNull()).select("StoreID", "StoreName"), "StoreID", "left"
    )
    return named.select("StoreID", "TotalAmount", "StoreName").orderBy(F.desc("TotalAmount"), "StoreID")


SALES_BY_STORE_SQL = """
SELECT t.StoreID, t.TotalAmount, s.StoreName
FROM (
  SELECT StoreID, CAST(COALESCE(SUM(CAST(TotalAmount AS DECIMAL(18,2))), 0) AS DOUBLE) AS TotalAmount
  FROM loaded_transactions WHERE StoreID IS NOT NULL GROUP BY StoreID
) t LEFT JOIN store_names s ON t.StoreID = s.StoreID
ORDER BY t.TotalAmount DESC, t.StoreID
"""


def transactions_with_store(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Every transaction with its store name; a null StoreID matches the
    directory's null-ID entry, and a StoreID listed twice doubles its rows."""
    s = stores.select(F.col("StoreID").alias("_sid"), "StoreName")
    joined = transactions.join(s, transactions["StoreID"].eqNullSafe(s["_sid"]), "left")
    return joined.select(*TRANSACTION_COLUMNS, "StoreName")


TRANSACTIONS_WITH_STORE_SQL = """
SELECT t.TransactionID, t.StoreID, t.CustomerID, t.TransactionDate, t.TotalAmount, s.StoreName
FROM loaded_transactions t LEFT JOIN store_names s ON t.StoreID IS NOT DISTINCT FROM s.StoreID
"""


def sales_by_store_name(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Total sales per store name over the null-safe store join, names ascending.

    Equal to summing ``transactions_with_store`` by name, but the transactions
    are first reduced to one exact total per StoreID (null included), so the
    join and the name aggregate see one row per store instead of every sale.
    """
    amount = F.col("TotalAmount")
    per_id = transactions.groupBy("StoreID").agg(
        F.sum(exact_part(amount)).alias("_exact"), F.sum(large_part(amount)).alias("_large")
    )
    s = stores.where(F.col("StoreName").isNotNull()).select(F.col("StoreID").alias("_sid"), "StoreName")
    joined = per_id.join(s, per_id["StoreID"].eqNullSafe(s["_sid"]), "inner")
    return (
        joined.groupBy("StoreName")
        .agg(money_value(F.sum("_exact"), F.sum("_large")).alias("TotalAmount"))
        .orderBy("StoreName")
    )


SALES_BY_STORE_NAME_SQL = """
SELECT s.StoreName, CAST(COALESCE(SUM(CAST(t.TotalAmount AS DECIMAL(18,2))), 0) AS DOUBLE) AS TotalAmount
FROM loaded_transactions t JOIN store_names s ON t.StoreID IS NOT DISTINCT FROM s.StoreID
WHERE s.StoreName IS NOT NULL
GROUP BY s.StoreName ORDER BY s.StoreName
"""


def mean_store_total_by_name(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store name, the mean of the per-store totals of ``sales_by_store``."""
    rows = sales_by_store(transactions, stores).where(F.col("StoreName").isNotNull())
    return (
        rows.groupBy("StoreName")
        .agg((money_total(F.col("TotalAmount")) / F.count("TotalAmount")).alias("TotalAmount"))
        .orderBy("StoreName")
    )


MEAN_STORE_TOTAL_BY_NAME_SQL = """
WITH totals AS (
  SELECT StoreID, COALESCE(SUM(CAST(TotalAmount AS DECIMAL(18,2))), 0) AS total
  FROM loaded_transactions WHERE StoreID IS NOT NULL GROUP BY StoreID
)
SELECT s.StoreName, CAST(AVG(t.total) AS DOUBLE) AS TotalAmount
FROM totals t JOIN store_names s ON t.StoreID = s.StoreID
WHERE s.StoreName IS NOT NULL
GROUP BY s.StoreName ORDER BY s.StoreName
"""


def store_sales_share(transactions: DataFrame, stores: DataFrame) -> DataFrame:
    """Each store name's percentage of all named sales, with a one-decimal label.

    The window spans the per-name totals only (one row per store name), never
    the transactions. A zero grand total gives null shares.
    """
    by_name = sales_by_store_name(transactions, stores)
    names, amount = Window.partitionBy(), F.col("TotalAmount")
    grand = money_value(F.sum(exact_part(amount)).over(names), F.sum(large_part(amount)).over(names))
    share = F.when(grand != 0, F.try_divide(F.col("TotalAmount") * 100, grand))
    return (
        by_name.withColumn("share", share)
        .withColumn("label", format_percent(F.col("share")))
        .select("StoreName", "TotalAmount", "share", "label")
        .orderBy("StoreName")
    )


STORE_SALES_SHARE_SQL = """
WITH by_name AS (
  SELECT s.StoreName, CAST(COALESCE(SUM(CAST(t.TotalAmount AS DECIMAL(18,2))), 0) AS DOUBLE) AS TotalAmount
  FROM loaded_transactions t JOIN store_names s ON t.StoreID IS NOT DISTINCT FROM s.StoreID
  WHERE s.StoreName IS NOT NULL GROUP BY s.StoreName
), grand AS (SELECT CAST(SUM(CAST(TotalAmount AS DECIMAL(18,2))) AS DOUBLE) AS g FROM by_name)
SELECT StoreName, TotalAmount,
       CASE WHEN g <> 0 THEN TotalAmount * 100 / g END AS share,
       CASE WHEN g <> 0 THEN printf('%.1f%%', ROUND(TotalAmount * 100 / g, 1)) END AS label
FROM by_name, grand ORDER BY StoreName
"""


def transactions_per_day(transactions: DataFrame) -> DataFrame:
    """Number of transactions per calendar day of the wall-clock time, ascending."""
    return (
        transactions.where(F.col("TransactionDate").isNotNull())
        .groupBy(F.to_date("TransactionDate").alias("day"))
        .agg(F.count(F.lit(1)).alias("transactions"))
        .orderBy("day")
    )


TRANSACTIONS_PER_DAY_SQL = """
SELECT CAST(TransactionDate AS DATE) AS day, COUNT(*) AS transactions
FROM loaded_transactions WHERE TransactionDate IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def daily_store_sales(transactions: DataFrame) -> DataFrame:
    """Transaction count and exact sales per (calendar day, StoreID)."""
    return (
        transactions.where(F.col("TransactionDate").isNotNull() & F.col("StoreID").isNotNull())
        .groupBy(F.to_date("TransactionDate").alias("day"), "StoreID")
        .agg(F.count(F.lit(1)).alias("transactions"), money_total(F.col("TotalAmount")).alias("TotalAmount"))
        .orderBy("day", "StoreID")
    )


DAILY_STORE_SALES_SQL = """
SELECT CAST(TransactionDate AS DATE) AS day, StoreID, COUNT(*) AS transactions,
       CAST(COALESCE(SUM(CAST(TotalAmount AS DECIMAL(18,2))), 0) AS DOUBLE) AS TotalAmount
FROM loaded_transactions WHERE TransactionDate IS NOT NULL AND StoreID IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def activity_heatmap(transactions: DataFrame) -> DataFrame:
    """Transactions per (weekday, hour); weekday 0 is Monday. Empty cells are absent."""
    return (
        transactions.where(F.col("TransactionDate").isNotNull())
        .groupBy(F.weekday("TransactionDate").alias("weekday"), F.hour("TransactionDate").alias("hour"))
        .agg(F.count(F.lit(1)).alias("transactions"))
        .orderBy("weekday", "hour")
    )


ACTIVITY_HEATMAP_SQL = """
SELECT CAST(isodow(TransactionDate) - 1 AS INTEGER) AS weekday, CAST(hour(TransactionDate) AS INTEGER) AS hour,
       COUNT(*) AS transactions
FROM loaded_transactions WHERE TransactionDate IS NOT NULL GROUP BY 1, 2
"""


def activity_by_date_hour(transactions: DataFrame) -> DataFrame:
    """Transactions per (calendar date, hour). Empty cells are absent."""
    return (
        transactions.where(F.col("TransactionDate").isNotNull())
        .groupBy(F.to_date("TransactionDate").alias("day"), F.hour("TransactionDate").alias("hour"))
        .agg(F.count(F.lit(1)).alias("transactions"))
        .orderBy("day", "hour")
    )


ACTIVITY_BY_DATE_HOUR_SQL = """
SELECT CAST(TransactionDate AS DATE) AS day, CAST(hour(TransactionDate) AS INTEGER) AS hour, COUNT(*) AS transactions
FROM loaded_transactions WHERE TransactionDate IS NOT NULL GROUP BY 1, 2
"""


def formatted_dates(transactions: DataFrame) -> DataFrame:
    """Each transaction's time as stored text, 'yyyy-MM-dd HH:mm:ss'."""
    return transactions.select("TransactionID", format_timestamp(F.col("TransactionDate")).alias("formatted"))


FORMAT_TIMESTAMP_SQL = """
SELECT TransactionID, strftime(TransactionDate, '%Y-%m-%d %H:%M:%S') AS formatted FROM loaded_transactions
"""
