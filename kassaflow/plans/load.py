"""The incremental, insert-only load of landed feed files.

Rules, applied to the files in (LandedAt, FeedFile) order as if one at a time:

* a file rejected by the feed checks (``normalize``), or whose lines name a
  ``problem`` found when it was read, changes nothing;
* a transaction of the file is new if its ID is not stored when the file's
  turn comes;
* the file is also rejected if a new transaction has more than one typed
  version, or if among the detail lines of new transactions a detail key
  repeats or is already stored under another transaction;
* otherwise its new transactions are stored with their detail lines, except
  lines already stored under the same transaction (left by a stopped load);
  lines of other transactions and changed versions of stored ones are
  ignored. Nothing is ever updated or deleted.

Set-based evaluation
--------------------
Whether a file is accepted depends on earlier files only through
transactions that several files carry and detail keys that several
transactions use. A transaction carried by a single file and not stored is
new in that file whatever happens before it, so its checks are decided once.
The remaining, dependent part is small; it is solved by iterating

    rejected_{k+1} = F(rejected_k)

where F evaluates every file's checks assuming the files outside
``rejected_k`` are the loaded ones. The rules only look backwards in load
order, so this system has exactly one solution and the iteration reaches it
(after at most as many rounds as the longest chain of files whose outcome
flips because of an earlier flip; in practice two or three). Every round is a
few joins over the dependent tables, which are checkpointed, so the whole
load is a fixed number of distributed jobs instead of one job per file.

Writing
-------
A run stages everything it will append under ``_batches/<id>`` and journals
the batch as planned; it then appends details, then transactions, then log
rows, each minus what is already stored, and journals the batch as
committed. A run that stops anywhere in between is finished, not re-planned,
by the next run, so the final tables equal those of an uninterrupted load.
Files already in the load log are skipped, so a second run over the same
input adds nothing.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.operators.feed import bad_key, id_mismatch, null_tokens_to_null
from kassaflow.operators.normalize import detail_fields, transaction_fields
from kassaflow.plans.restatements import daily_additions
from kassaflow.schemas import BUSINESS_COLUMNS, DETAIL_COLUMNS, STORED_JOINED_COLUMNS, TRANSACTION_COLUMNS
from kassaflow.sources.tables import TableStore, path_exists

TX_VALUE_COLUMNS = ["StoreID", "CustomerID", "TransactionDate", "TotalAmount"]
DETAIL_VALUE_COLUMNS = ["ProductID", "CampaignID", "Quantity", "TotalPrice", "PriceAtPurchase"]
QUARANTINE_COLUMNS = ["FeedFile", "LandedAt"] + BUSINESS_COLUMNS + ["reason"]


def typed_feed_lines(feed: DataFrame) -> DataFrame:
    """One typed row per feed line, with the row-level check flags.

    Columns: FeedFile, LandedAt, problem, _mismatch, _badkey, the five
    transaction columns and, prefixed ``d_``, the seven detail columns. Parsing
    happens once here; the load reads this materialised table from then on.
    """
    tokened = null_tokens_to_null(feed)
    return tokened.select(
        "FeedFile",
        "LandedAt",
        (F.col("problem") if "problem" in feed.columns else F.lit(None).cast("string")).alias("problem"),
        id_mismatch().alias("_mismatch"),
        bad_key().alias("_badkey"),
        *[c.alias(n) for n, c in transaction_fields().items()],
        *[c.alias("d_" + n) for n, c in detail_fields().items()],
    )


@dataclass
class LoadPlan:
    files: DataFrame  # FeedFile, LandedAt, status, reason, new_transactions, new_details
    transactions: DataFrame  # FeedFile + transaction columns to append
    details: DataFrame  # FeedFile + detail columns to append
    rounds: int


def _file_verdicts(lines: DataFrame) -> DataFrame:
    v = lines.groupBy("FeedFile").agg(
        F.min("LandedAt").alias("LandedAt"),
        F.max("_mismatch").alias("_m"),
        F.max("_badkey").alias("_b"),
        F.max("problem").alias("_p"),
    )
    reason = F.coalesce("_p", F.when(F.col("_m"), "id_mismatch").when(F.col("_b"), "bad_key"))
    return v.select(
        "FeedFile",
        "LandedAt",
        F.struct("LandedAt", "FeedFile").alias("ok"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def stored_among(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of a stored table whose key is among ``keys``, a written table of one column.

    A load brings few keys compared with what is stored. As the size of a written
    table is known, Spark broadcasts the keys as long as they are small enough,
    and the stored rows are filtered where they are read instead of shuffled.
    """
    return stored.join(keys, keys.columns, "left_semi")


def plan_load(
    spark: SparkSession,
    lines: DataFrame,
    stored_tx: DataFrame,
    stored_details: DataFrame,
    work_dir: str | None = None,
) -> LoadPlan:
    """Decide every file's outcome and the rows to append, against the stored tables.

    ``lines`` is ``typed_feed_lines`` of the files to load (materialised by the
    caller). Nothing is written here except checkpoints of small tables.
    """

    counter = [0]

    def cut(df: DataFrame) -> DataFrame:
        """Materialise an intermediate table: as Parquet under ``work_dir`` (a
        shared folder of this batch) when given, else as a reliable checkpoint."""
        if work_dir is None:
            return df.checkpoint()
        counter[0] += 1
        path = f"{work_dir}/step-{counter[0]:03d}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    files = cut(_file_verdicts(lines))
    accepted = files.where("accepted").select("FeedFile", "ok")
    good = lines.join(files.where(~F.col("accepted")).select("FeedFile"), "FeedFile", "left_anti")

    known = cut(stored_among(stored_tx.select("TransactionID"), cut(lines.select("TransactionID").distinct())))
    new = good.join(known, "TransactionID", "left_anti")
    tx = cut(new.select("FeedFile", *TRANSACTION_COLUMNS).distinct())

    # Per (file, transaction) not yet stored: number of typed versions.
    ft = tx.groupBy("FeedFile", "TransactionID").agg(F.count(F.lit(1)).alias("versions"))
    # Detail lines of transactions not yet stored, with their stored twin if any.
    # The two key columns of an accepted file's line are equal.
    det = new.select("FeedFile", *[F.col("d_" + c).alias(c) for c in DETAIL_COLUMNS])
    keys = cut(det.select("TransactionDetailID").distinct())
    twins = stored_among(stored_details.select("TransactionDetailID", "TransactionID"), keys)
    twins = twins.select(F.col("TransactionDetailID").alias("_sd"), F.col("TransactionID").alias("_st"))
    dr = (
        det.join(twins, F.col("TransactionDetailID") == F.col("_sd"), "left")
        .select(
            "FeedFile",
            *DETAIL_COLUMNS,
            (F.col("_sd").isNotNull() & F.coalesce(F.col("_st") == F.col("TransactionID"), F.lit(False))).alias(
                "_leftover"
            ),
            (F.col("_sd").isNotNull() & ~F.coalesce(F.col("_st") == F.col("TransactionID"), F.lit(False))).alias(
                "_clash0"
            ),
        )
    )
    dr = cut(dr)

    clash0 = dr.groupBy("FeedFile", "TransactionID").agg(F.max("_clash0").alias("d0clash"))
    ftpn = (
        ft.join(clash0, ["FeedFile", "TransactionID"], "left")
        .join(accepted, "FeedFile")
        .select(
            "FeedFile",
            "ok",
            "TransactionID",
            (F.col("versions") > 1).alias("conflict"),
            F.coalesce("d0clash", F.lit(False)).alias("d0clash"),
        )
    )
    ftpn = cut(ftpn)

    # Keys on more than one line of one file (among not-yet-stored transactions).
    repeated = (
        dr.groupBy("FeedFile", "TransactionDetailID").count().where(F.col("count") > 1)
        .select("FeedFile", "TransactionDetailID")
    )
    drr = cut(dr.join(repeated, ["FeedFile", "TransactionDetailID"], "left_semi").select(
        "FeedFile", "TransactionDetailID", "TransactionID"
    ))

    # Dependent transactions: carried by several files, or sharing a detail key
    # with another transaction.
    multi = ftpn.groupBy("TransactionID").count().where(F.col("count") > 1).select("TransactionID")
    shared_keys = (
        dr.groupBy("TransactionDetailID")
        .agg(F.min("TransactionID").alias("_low"), F.max("TransactionID").alias("_high"))
        .where("_low < _high")
        .select("TransactionDetailID")
    )
    dx = (
        dr.join(shared_keys, "TransactionDetailID", "left_semi")
        .join(accepted, "FeedFile")
        .select("FeedFile", "ok", "TransactionDetailID", "TransactionID")
        .distinct()
    )
    dx = cut(dx)
    dep = cut(multi.unionByName(dx.select("TransactionID")).distinct())
    ftdep = cut(ftpn.join(dep, "TransactionID", "left_semi"))

    # Files rejected whatever happens before them.
    static = (
        ftpn.join(dep, "TransactionID", "left_anti")
        .where(F.col("conflict") | F.col("d0clash"))
        .groupBy("FeedFile")
        .agg(F.max("conflict").alias("conflict"))
    )

    def step(rejected: DataFrame) -> DataFrame:
        loaded = accepted.join(rejected, "FeedFile", "left_anti")
        first = ftdep.join(loaded, "FeedFile", "left_semi").groupBy("TransactionID").agg(
            F.min("ok").alias("first_ok")
        )
        newdep = ftdep.join(first, "TransactionID", "left").select(
            "FeedFile",
            "ok",
            "TransactionID",
            "conflict",
            "d0clash",
            (F.col("first_ok").isNull() | (F.col("first_ok") >= F.col("ok"))).alias("new"),
        )
        i1 = newdep.where(F.col("new") & (F.col("conflict") | F.col("d0clash"))).groupBy("FeedFile").agg(
            F.max("conflict").alias("conflict")
        )
        newflag = newdep.select("FeedFile", "TransactionID", "new")
        i2 = (
            drr.join(newflag, ["FeedFile", "TransactionID"], "left")
            .where(F.coalesce("new", F.lit(True)))
            .groupBy("FeedFile", "TransactionDetailID")
            .count()
            .where(F.col("count") > 1)
            .select("FeedFile", F.lit(False).alias("conflict"))
        )
        mine = dx.join(newflag, ["FeedFile", "TransactionID"]).where("new").select(
            "FeedFile", "ok", "TransactionDetailID", F.col("TransactionID").alias("_t")
        )
        # Of each key, the first file that stores it and the first that stores it
        # under another transaction; one of the two decides every clash.
        theirs = (
            dx.join(first, "TransactionID")
            .where(F.col("ok") == F.col("first_ok"))
            .groupBy("TransactionDetailID", "TransactionID")
            .agg(F.min("ok").alias("_g"))
        )
        earliest = theirs.groupBy("TransactionDetailID").agg(F.min(F.struct("_g", "TransactionID")).alias("_e"))
        another = (
            theirs.join(earliest, "TransactionDetailID")
            .where(F.col("TransactionID") != F.col("_e.TransactionID"))
            .groupBy("TransactionDetailID")
            .agg(F.min("_g").alias("_a"))
        )
        stored_before = F.when(F.col("_e.TransactionID") != F.col("_t"), F.col("_e._g")).otherwise(F.col("_a"))
        i3 = (
            mine.join(earliest, "TransactionDetailID")
            .join(another, "TransactionDetailID", "left")
            .where(stored_before < F.col("ok"))
            .select("FeedFile", F.lit(False).alias("conflict"))
        )
        return (
            static.unionByName(i1).unionByName(i2).unionByName(i3)
            .groupBy("FeedFile")
            .agg(F.max("conflict").alias("conflict"))
        )

    rejected = spark.createDataFrame([], "FeedFile string, conflict boolean")
    rounds = 0
    while True:
        rounds += 1
        nxt = cut(step(rejected))
        changed = (
            nxt.select("FeedFile").join(rejected.select("FeedFile"), "FeedFile", "full_outer")
            .join(nxt.select("FeedFile", F.lit(1).alias("_a")), "FeedFile", "left")
            .join(rejected.select("FeedFile", F.lit(1).alias("_b")), "FeedFile", "left")
            .where(F.col("_a").isNull() | F.col("_b").isNull())
            .limit(1)
            .count()
        )
        rejected = nxt
        if changed == 0:
            break

    plan = _finish(files, accepted, rejected, ftpn, tx, dr, rounds)
    # Written, so that the raw lines of rejected files are picked out without shuffling all lines.
    plan.files = cut(plan.files)
    return plan


def _finish(files, accepted, rejected, ftpn, tx, dr, rounds) -> LoadPlan:
    """Rows to append once the rejected files are known: each new transaction
    is stored by the first loaded file (in load order) that carries it."""
    loaded = accepted.join(rejected, "FeedFile", "left_anti")
    storing = (
        ftpn.join(loaded, "FeedFile", "left_semi")
        .groupBy("TransactionID")
        .agg(F.min_by("FeedFile", "ok").alias("FeedFile"))
    )
    new_tx = tx.join(storing, ["FeedFile", "TransactionID"], "left_semi")
    new_det = dr.join(storing, ["FeedFile", "TransactionID"], "left_semi").where(~F.col("_leftover")).select(
        "FeedFile", *DETAIL_COLUMNS
    )
    state_reason = F.when(F.col("conflict"), "conflicting_version").otherwise("detail_key")
    outcome = files.join(rejected.select("FeedFile", state_reason.alias("_sr")), "FeedFile", "left").select(
        "FeedFile",
        "LandedAt",
        "accepted",
        F.coalesce("reason", "_sr").alias("reason"),
    )
    return LoadPlan(files=outcome, transactions=new_tx, details=new_det, rounds=rounds)


def _log_rows(outcome: DataFrame, staged_tx: DataFrame, staged_det: DataFrame, batch_id: str) -> DataFrame:
    ntx = staged_tx.groupBy("FeedFile").agg(F.count(F.lit(1)).alias("new_transactions"))
    ndet = staged_det.groupBy("FeedFile").agg(F.count(F.lit(1)).alias("new_details"))
    o = outcome.join(ntx, "FeedFile", "left").join(ndet, "FeedFile", "left")
    status = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(F.coalesce("new_transactions", F.lit(0)) > 0, "loaded")
        .otherwise("nothing_new")
    )
    loaded = status == "loaded"
    return o.select(
        "FeedFile",
        "LandedAt",
        F.lit(None).cast("bigint").alias("load_order"),
        status.alias("status"),
        "reason",
        F.when(loaded, F.coalesce("new_transactions", F.lit(0))).otherwise(0).cast("bigint").alias("new_transactions"),
        F.when(loaded, F.coalesce("new_details", F.lit(0))).otherwise(0).cast("bigint").alias("new_details"),
        F.lit(batch_id).alias("batch_id"),
    )


def _staged_attempt(store: TableStore, batch_id: str) -> str | None:
    """Folder of the attempt that fully staged ``batch_id`` (its log is written
    last), or None. Each attempt stages into a folder of its own, so a stopped
    attempt's partial files are never overwritten, only ignored."""
    logs = store.batch_path(batch_id, "attempt-*/log")
    if not path_exists(store.spark, logs):
        return None
    rows = store.spark.read.parquet(logs).select("batch_id").distinct().orderBy("batch_id").limit(1).collect()
    return store.batch_path(rows[0]["batch_id"], "") if rows else None


def commit(store: TableStore, batch_id: str, on_step: Callable[[str], None] | None, again: bool = True) -> None:
    """Append a staged batch: details, then transactions, then what they add to
    each day, rows set aside and log rows, each minus what is already stored, so
    repeating it is safe. With ``again`` false, the batch was planned in this run,
    which left out stored details and transactions; these are not looked up again."""

    def missing(staged: DataFrame, name: str, *key: str) -> DataFrame:
        return staged.join(store.read(name).select(*key), list(key), "left_anti")

    spark = store.spark
    attempt = _staged_attempt(store, batch_id)
    if attempt is None:
        return
    staged_det = spark.read.parquet(f"{attempt}details")
    staged_tx = spark.read.parquet(f"{attempt}transactions")
    staged_log = spark.read.parquet(f"{attempt}log")
    details_key = ("TransactionDetailID", "TransactionID")
    store.append("details", missing(staged_det, "details", *details_key) if again else staged_det)
    if on_step:
        on_step("details_written")
    store.append("transactions", missing(staged_tx, "transactions", "TransactionID") if again else staged_tx)
    if on_step:
        on_step("transactions_written")
    store.append("additions", missing(daily_additions(staged_tx), "additions", "FeedFile", "day"))
    for name in ("quarantine", "set_aside"):
        if path_exists(spark, f"{attempt}{name}"):
            store.append(name, missing(spark.read.parquet(f"{attempt}{name}"), name, "FeedFile"))
    store.append("load_log", missing(staged_log, "load_log", "FeedFile"))
    store.journal_mark(batch_id, "committed")


def finish_pending(store: TableStore, on_step: Callable[[str], None] | None = None) -> None:
    """Commit every batch that an earlier run staged and did not finish."""
    for pending in store.unfinished_batches():
        commit(store, pending, on_step)


def stage_load(feed: DataFrame, store: TableStore, attempt_id: str, quarantine: bool, by_file: bool = False) -> str | None:
    """Decide the files of ``feed`` and write what they add below the batch folder ``attempt_id``.

    Returns the folder, with the tables ``details``, ``transactions``, ``log``
    and, if asked for, ``quarantine``; None if the feed has no rows. With
    ``by_file``, all but the log have a subfolder for each file, named as
    ``file_folder`` does.
    """
    spark = store.spark
    staged = store.batch_path(attempt_id, "")
    typed_feed_lines(feed).write.parquet(f"{staged}typed")
    lines = spark.read.parquet(f"{staged}typed")
    if lines.isEmpty():
        return None
    plan = plan_load(spark, lines, store.transactions(), store.details(), work_dir=f"{staged}work")

    def write(df: DataFrame, name: str, grouped: bool = False) -> None:
        if by_file:
            write_by_file(df, f"{staged}{name}", grouped)
        else:
            df.write.parquet(f"{staged}{name}")

    write(plan.details, "details")
    write(plan.transactions, "transactions")
    if quarantine:
        rejected = plan.files.where(F.col("reason").isNotNull()).select("FeedFile", "reason")
        write(feed.join(rejected, "FeedFile").select(*QUARANTINE_COLUMNS), "quarantine", grouped=True)
    # A table without rows, written by file, has no file to take the columns from.
    staged_tx, staged_det = (
        spark.read.schema("FeedFile string").parquet(f"{staged}{name}") for name in ("transactions", "details")
    )
    # The log is staged last: its presence marks the attempt as fully planned.
    _log_rows(plan.files, staged_tx, staged_det, attempt_id).write.parquet(f"{staged}log")
    return staged


def write_by_file(df: DataFrame, path: str, grouped: bool = False) -> None:
    """Write the rows of each FeedFile to a subfolder of its own, named as ``file_folder`` does.

    The number of tasks is set, as a task for all these small files would take long.
    ``grouped`` rows already lie together by file, as raw lines do, and are written without a shuffle.
    """
    rows = df.withColumn("file", F.md5("FeedFile"))
    if not grouped:
        rows = rows.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, "file")
    rows.write.partitionBy("file").parquet(path)


def file_folder(staged: str, name: str, feed_file: str) -> str:
    """Where ``stage_load`` put a file's part of a table when asked to write by file."""
    return f"{staged}{name}/file={hashlib.md5(feed_file.encode()).hexdigest()}"


def run_load(
    spark: SparkSession,
    feed: DataFrame,
    store: TableStore,
    on_step: Callable[[str], None] | None = None,
    quarantine: bool = False,
) -> DataFrame:
    """Load every feed file not yet in the store's load log; returns this run's log rows.

    ``feed`` has the feed_rows layout (FeedFile, LandedAt and twelve raw text
    columns), and optionally ``problem``, the reason to reject a file that could
    not be read properly. ``on_step`` is called with the name of each completed
    write. With ``quarantine``, the raw rows of every rejected file are set
    aside in the store's ``quarantine`` table with the reason.

    The run first finishes any batch an earlier run staged but did not commit,
    then plans the files not yet logged.
    """
    store.create_if_absent()
    finish_pending(store, on_step)
    todo = feed.join(store.load_log().select("FeedFile"), "FeedFile", "left_anti")
    batch_id = store.new_batch_id()
    # Everything this attempt writes goes below a folder of its own.
    staged = stage_load(todo, store, f"{batch_id}/attempt-{uuid.uuid4().hex[:12]}", quarantine)
    if staged is None:
        return spark.createDataFrame([], store.TABLES["load_log"])
    store.journal_mark(batch_id, "planned")
    if on_step:
        on_step("planned")
    commit(store, batch_id, on_step, again=False)
    return spark.read.parquet(f"{staged}log")


def stored_joined(store_tx: DataFrame, store_details: DataFrame) -> DataFrame:
    """Stored transactions full outer joined to stored details on TransactionID:
    one row per detail plus one per transaction without details."""
    d = store_details.withColumnRenamed("TransactionID", "_dt")
    j = store_tx.join(d, store_tx["TransactionID"] == d["_dt"], "full_outer")
    return j.select(
        F.coalesce(store_tx["TransactionID"], F.col("_dt")).alias("TransactionID"),
        *[c for c in STORED_JOINED_COLUMNS if c != "TransactionID"],
    )
