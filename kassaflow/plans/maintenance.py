"""Maintenance of the stored tables: corrections that loads leave out, erased customer numbers, and larger files.

All write new versions of the tables and switch to them at once, so a stop at
any point leaves the tables as they were.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassaflow.operators.feed import null_tokens_to_null
from kassaflow.operators.normalize import detail_fields, transaction_fields
from kassaflow.plans.load import DETAIL_VALUE_COLUMNS, TX_VALUE_COLUMNS, finish_pending
from kassaflow.session import materialized
from kassaflow.sources.tables import TableStore

#: Bytes of a file after compaction, about.
FILE_BYTES = 256 << 20


def latest_rows(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``columns`` of each ``key`` in the latest file that has it, if that file has one version of them.

    ``rows`` has ``LandedAt`` and ``FeedFile`` as well. Repeated rows are combined
    before they are shuffled, so a line that was sent very often costs no more
    than others.
    """
    row = F.struct(*columns)
    by_file = rows.groupBy(key, "LandedAt", "FeedFile").agg(F.min(row).alias("low"), F.max(row).alias("high"))
    latest = by_file.groupBy(key).agg(
        F.max_by(F.struct("low", "high"), F.struct("LandedAt", "FeedFile")).alias("latest")
    )
    return latest.where(F.col("latest.low").eqNullSafe(F.col("latest.high"))).select(key, "latest.low.*")


def _corrected(stored: DataFrame, sent: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Stored rows that differ from what was sent last, as they should be; a null never replaces a value."""
    new = sent.select(F.col(key), *(F.col(c).alias(f"sent_{c}") for c in columns))
    both = stored.join(new, key)
    same: Column = reduce(and_, (F.coalesce(f"sent_{c}", c).eqNullSafe(F.col(c)) for c in columns))
    return both.where(~same).select(key, *(F.coalesce(f"sent_{c}", c).alias(c) for c in columns))


def corrections(feed: DataFrame, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Transactions and detail lines that the stored tables lack or hold in an older version.

    Only files that the load log does not call rejected count. A detail key that
    is known under more than one transaction is left as it is.
    """
    loaded = store.load_log().where("status <> 'rejected'").select("FeedFile", "LandedAt")
    lines = null_tokens_to_null(feed).drop("LandedAt").join(loaded, "FeedFile").select(
        "FeedFile",
        "LandedAt",
        F.struct(*(c.alias(n) for n, c in transaction_fields().items())).alias("t"),
        F.struct(*(c.alias(n) for n, c in detail_fields().items())).alias("d"),
    )
    lines = materialized(lines, "sent-lines")
    sent = latest_rows(lines.select("FeedFile", "LandedAt", "t.*"), "TransactionID", TX_VALUE_COLUMNS)
    transactions = _corrected(store.transactions(), sent, "TransactionID", TX_VALUE_COLUMNS)

    details = lines.select("FeedFile", "LandedAt", "d.*")
    key, columns = "TransactionDetailID", ["TransactionID", *DETAIL_VALUE_COLUMNS]
    stored_owner = store.details().select(key, "TransactionID")
    # One pair for each key and transaction, whether stored or sent.
    owners = details.select(key, "TransactionID").unionByName(stored_owner).distinct()
    clear = owners.groupBy(key).count().where("count = 1").select(key)
    sent = materialized(latest_rows(details, key, columns).join(clear, key, "left_semi"), "sent-details")
    missing = sent.join(stored_owner.select(key), key, "left_anti")
    return transactions, _corrected(store.details(), sent, key, columns).unionByName(missing)


def apply_corrections(feed: DataFrame, store: TableStore, on_step: Callable[[str], None] | None = None) -> dict[str, int]:
    """Bring stored rows up to date with the loaded files of ``feed``; returns how many rows of each table changed.

    Edited transactions and detail lines get the values of the latest file that
    has them, and lines that came late, or were lost when a load stopped, are
    added. No transaction is added and nothing is deleted. A second run finds
    nothing to change and writes nothing.

    A table with changes is written anew as a whole; the changes are small as a
    rule, so its rows need not be shuffled for that.
    """
    store.create_if_absent()
    finish_pending(store)
    found = dict(zip(("transactions", "details"), corrections(feed, store)))
    keys = {"transactions": "TransactionID", "details": "TransactionDetailID"}
    found = {name: materialized(rows, f"corrected-{name}") for name, rows in found.items()}
    changed = {name: rows.count() for name, rows in found.items()}
    new = {
        name: store.read(name).join(found[name].select(key), key, "left_anti").unionByName(found[name])
        for name, key in keys.items()
        if changed[name]
    }
    if new:
        store.replace(new, on_step)
    return changed


def erase_inactive_customers(store: TableStore, days: int = 180, on_step: Callable[[str], None] | None = None) -> int:
    """Remove the customer number from all sales of customers without one in the latest ``days``; returns how many customers.

    Days count back from the latest sale of all. Sales without a date keep nobody
    active. Everything else stays as it is, and a second run changes nothing.

    Old copies still hold the numbers: delete the folders that
    ``store.superseded_folders()`` and ``store.batch_folder()`` name, and feed
    files that are no longer needed. Corrections from such a file would bring
    its numbers back.
    """
    store.create_if_absent()
    finish_pending(store)
    sales, day = store.transactions(), F.to_date("TransactionDate")
    last = sales.agg(F.max(day)).first()[0]
    if last is None:
        return 0
    latest = sales.where("CustomerID IS NOT NULL").groupBy("CustomerID").agg(F.max(day).alias("latest"))
    active = F.coalesce(F.col("latest") >= F.date_sub(F.lit(last), days), F.lit(False))
    inactive = materialized(latest.where(~active).select("CustomerID"), "inactive-customers")
    number = inactive.count()
    if number:
        # Anonymous sales, of which there are many, need not be joined.
        known = sales.where("CustomerID IS NOT NULL").join(inactive.withColumn("inactive", F.lit(True)), "CustomerID", "left")
        kept = known.withColumn("CustomerID", F.when(F.col("inactive").isNull(), F.col("CustomerID"))).select(*sales.columns)
        store.replace({"transactions": kept.unionByName(sales.where("CustomerID IS NULL"))}, on_step)
    return number


def stored_files(store: TableStore, name: str) -> tuple[int, int]:
    """Number and total bytes of the files that hold rows of a table."""
    files = store.read(name).select("_metadata.file_path", "_metadata.file_size").distinct()
    count, size = files.agg(F.count(F.lit(1)), F.sum("file_size")).first()
    return count, size or 0


def compact(store: TableStore, on_step: Callable[[str], None] | None = None, file_bytes: int = FILE_BYTES) -> dict[str, int]:
    """Rewrite the stored tables into files of about ``file_bytes``; returns the number of files of each rewritten table.

    Rows stay as they are. A table that has no more files than it needs is left
    alone. Files are joined without a shuffle.
    """
    store.create_if_absent()
    finish_pending(store)
    wanted = {}
    for name in ("transactions", "details"):
        files, size = stored_files(store, name)
        needed = max(1, -(-size // file_bytes))
        if needed < files:
            wanted[name] = needed
    if wanted:
        store.replace({name: store.read(name).coalesce(n) for name, n in wanted.items()}, on_step)
    return wanted
