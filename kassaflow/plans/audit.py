"""Views of the load's deltas and of what the insert-only rules leave out.

All of them work over the normalised output of every accepted feed file at
once; the ones that depend on the load's outcome take the final stored
tables as input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.schemas import DETAIL_COLUMNS, TRANSACTION_COLUMNS

VERSION_COLUMNS = ["StoreID", "CustomerID", "TransactionDate", "TotalAmount"]


def new_transactions(norm_tx: DataFrame, stored_tx: DataFrame) -> DataFrame:
    """Distinct typed feed transactions whose TransactionID is not stored (anti join
    by ID only, so a changed version of a stored transaction is not new)."""
    return (
        norm_tx.select(*TRANSACTION_COLUMNS)
        .join(stored_tx.select("TransactionID"), "TransactionID", "left_anti")
        .distinct()
    )


def new_details(norm_tx: DataFrame, norm_details: DataFrame, stored_tx: DataFrame) -> DataFrame:
    """Feed detail lines whose parent transaction is new; judged by the parent,
    never by the line's own key. Repeated lines stay repeated."""
    new_ids = new_transactions(norm_tx, stored_tx).select("TransactionID")
    return norm_details.join(new_ids, "TransactionID", "left_semi").select("FeedFile", *DETAIL_COLUMNS)


def conflicting_versions(norm_tx: DataFrame, stored_tx: DataFrame) -> DataFrame:
    """Transaction IDs given in more than one typed version across accepted files.

    A version is a distinct (StoreID, CustomerID, TransactionDate, TotalAmount)
    with null equal to null; the versions are made distinct first, so the
    count needs no per-group state beyond a counter.
    """
    version = F.struct(*VERSION_COLUMNS)
    per_id = norm_tx.groupBy("TransactionID").agg(
        F.count_distinct(version).alias("versions"), F.count_distinct("FeedFile").alias("files")
    )
    stored = stored_tx.select("TransactionID", F.lit(True).alias("_s")).distinct()
    return (
        per_id.where(F.col("versions") >= 2)
        .join(stored, "TransactionID", "left")
        .select(
            "TransactionID",
            F.col("versions").cast("bigint"),
            F.col("files").cast("bigint"),
            F.coalesce("_s", F.lit(False)).alias("stored"),
        )
    )


def detail_key_issues(norm_details: DataFrame, stored_details: DataFrame) -> DataFrame:
    """Detail keys repeated inside a file, or stored under another transaction.

    One row per (FeedFile, TransactionDetailID) with reason 'repeated_in_file'
    (takes precedence) or 'stored_elsewhere', and the number of the file's rows
    carrying the key. Rows are first reduced per (file, key, transaction).
    """
    per_tx = norm_details.groupBy("FeedFile", "TransactionDetailID", "TransactionID").agg(
        F.count(F.lit(1)).alias("_n")
    )
    stored = stored_details.select(F.col("TransactionDetailID").alias("_d"), F.col("TransactionID").alias("_t"))
    flagged = per_tx.join(stored, per_tx["TransactionDetailID"] == stored["_d"], "left").select(
        "FeedFile",
        "TransactionDetailID",
        "_n",
        (F.col("_d").isNotNull() & ~F.coalesce(F.col("_t") == F.col("TransactionID"), F.lit(False))).alias("_else"),
    )
    per_key = flagged.groupBy("FeedFile", "TransactionDetailID").agg(
        F.sum("_n").alias("rows"), F.max("_else").alias("_else")
    )
    reason = F.when(F.col("rows") > 1, "repeated_in_file").when(F.col("_else"), "stored_elsewhere")
    return per_key.select("FeedFile", "TransactionDetailID", reason.alias("reason"),
                          F.col("rows").cast("bigint")).where(F.col("reason").isNotNull())


def dropped_late_details(norm_details: DataFrame, final_tx: DataFrame, final_details: DataFrame) -> DataFrame:
    """Feed lines of stored transactions whose detail key never got stored:
    late lines the insert-only load ignores."""
    return (
        norm_details.join(final_tx.select("TransactionID"), "TransactionID", "left_semi")
        .join(final_details.select("TransactionDetailID"), "TransactionDetailID", "left_anti")
        .select("FeedFile", "TransactionDetailID", "TransactionID", "ProductID", "Quantity", "TotalPrice")
        .distinct()
    )


def ignored_transaction_edits(norm_tx: DataFrame, final_tx: DataFrame) -> DataFrame:
    """Feed versions of stored transactions that differ from the stored row
    (null equals null, amounts compared exactly), with the stored amount."""
    s = final_tx.select(
        "TransactionID", *[F.col(c).alias("_s_" + c) for c in VERSION_COLUMNS]
    )
    same = None
    for c in VERSION_COLUMNS:
        eq = F.col(c).eqNullSafe(F.col("_s_" + c))
        same = eq if same is None else (same & eq)
    return (
        norm_tx.join(s, "TransactionID", "inner")
        .where(~same)
        .select("FeedFile", *TRANSACTION_COLUMNS, F.col("_s_TotalAmount").alias("stored_amount"))
        .distinct()
    )


def landing_delay(norm_tx: DataFrame, verdicts: DataFrame) -> DataFrame:
    """How many days after the sale each feed transaction landed, per till folder.

    Over the typed transactions of accepted files with a readable date: the
    delay is the number of calendar days from TransactionDate to the file's
    LandedAt; ``till`` is the FeedFile's folder. One row per (till, delay_days)
    with the number of transaction rows, so late-data handling can be sized
    from the tail. Replays count once per file that carries them.
    """
    landed = verdicts.select("FeedFile", "LandedAt")
    rows = norm_tx.where(F.col("TransactionDate").isNotNull()).join(landed, "FeedFile")
    till = F.when(F.instr("FeedFile", "/") > 0, F.substring_index("FeedFile", "/", 1)).otherwise(F.lit(""))
    delay = F.datediff(F.to_date("LandedAt"), F.to_date("TransactionDate"))
    return (
        rows.groupBy(till.alias("till"), delay.alias("delay_days"))
        .agg(F.count(F.lit(1)).alias("transactions"))
        .orderBy("till", "delay_days")
    )
