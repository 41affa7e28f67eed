"""Integrity checks over the stored tables and the store directory.

These only report; nothing here blocks a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.schemas import DETAIL_COLUMNS, TRANSACTION_COLUMNS


def transactions_missing_details(transactions: DataFrame, details: DataFrame) -> DataFrame:
    """Stored transactions with no stored detail line (a load stopped between writes)."""
    return transactions.join(details.select("TransactionID"), "TransactionID", "left_anti").select(
        *TRANSACTION_COLUMNS
    )


TRANSACTIONS_MISSING_DETAILS_SQL = """
SELECT * FROM loaded_transactions t
WHERE NOT EXISTS (SELECT 1 FROM loaded_details d WHERE d.TransactionID = t.TransactionID)
"""


def orphan_details(transactions: DataFrame, details: DataFrame) -> DataFrame:
    """Stored details whose transaction is null or not stored (the foreign key check)."""
    return details.join(transactions.select("TransactionID"), "TransactionID", "left_anti").select(*DETAIL_COLUMNS)


CHECK_FOREIGN_KEY_SQL = """
SELECT * FROM loaded_details d
WHERE d.TransactionID IS NULL
   OR NOT EXISTS (SELECT 1 FROM loaded_transactions t WHERE t.TransactionID = d.TransactionID)
"""


def store_directory_issues(stores: DataFrame) -> DataFrame:
    """Directory entries that change report results, one row per (entry, issue).

    Issues: 'null_id', 'repeated_id' (a non-null ID on several rows),
    'shared_name' (a name carried by two or more distinct non-null IDs) and
    'null_name'.
    """
    repeated_ids = (
        stores.where(F.col("StoreID").isNotNull()).groupBy("StoreID").count().where(F.col("count") > 1).select("StoreID")
    )
    shared_names = (
        stores.where(F.col("StoreID").isNotNull() & F.col("StoreName").isNotNull())
        .groupBy("StoreName")
        .agg(F.countDistinct("StoreID").alias("ids"))
        .where(F.col("ids") >= 2)
        .select("StoreName")
    )
    null_id = stores.where(F.col("StoreID").isNull()).select("StoreID", "StoreName", F.lit("null_id").alias("issue"))
    repeated = stores.join(repeated_ids, "StoreID", "left_semi").select(
        "StoreID", "StoreName", F.lit("repeated_id").alias("issue")
    )
    shared = stores.join(shared_names, "StoreName", "left_semi").select(
        "StoreID", "StoreName", F.lit("shared_name").alias("issue")
    )
    null_name = stores.where(F.col("StoreName").isNull()).select(
        "StoreID", "StoreName", F.lit("null_name").alias("issue")
    )
    return null_id.unionByName(repeated).unionByName(shared).unionByName(null_name).distinct()


CHECK_STORE_NAMES_SQL = """
SELECT DISTINCT StoreID, StoreName, 'null_id' AS issue FROM store_names WHERE StoreID IS NULL
UNION
SELECT DISTINCT StoreID, StoreName, 'repeated_id' FROM store_names
WHERE StoreID IN (SELECT StoreID FROM store_names WHERE StoreID IS NOT NULL GROUP BY StoreID HAVING COUNT(*) > 1)
UNION
SELECT DISTINCT StoreID, StoreName, 'shared_name' FROM store_names
WHERE StoreName IN (SELECT StoreName FROM store_names WHERE StoreID IS NOT NULL AND StoreName IS NOT NULL
                    GROUP BY StoreName HAVING COUNT(DISTINCT StoreID) >= 2)
UNION
SELECT DISTINCT StoreID, StoreName, 'null_name' FROM store_names WHERE StoreName IS NULL
"""
