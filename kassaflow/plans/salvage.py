"""Store the sound transactions of files that a load has rejected whole.

The files are taken in load order, as if one at a time. Of a file's
transactions that are not stored yet, one is faulty if

* one of its lines has two different transaction keys, or lacks one
  (``id_mismatch``), or has no readable detail key (``bad_key``),
* its lines give several versions of it (``conflicting_version``), or
* one of its detail keys is also on another line of the file with other values,
  or stored under another transaction (``detail_key``).

The others are stored. A line with two different transaction keys counts for both.

All of this but the last point is decided for all files at once. What is left
are transactions and detail keys that several files bring: the first file in
load order gets them. Each round stores the transactions that are first
everywhere and drops those that wanted the same. Mostly one or two rounds do.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.operators.feed import bad_key, id_mismatch, null_tokens_to_null
from kassaflow.operators.normalize import detail_fields, transaction_fields
from kassaflow.plans.load import QUARANTINE_COLUMNS, TX_VALUE_COLUMNS, commit, finish_pending
from kassaflow.schemas import BUSINESS_COLUMNS
from kassaflow.session import materialized
from kassaflow.sources.tables import TableStore

#: Reasons for which a file is rejected although its lines could be read.
REASONS = ["id_mismatch", "bad_key", "conflicting_version", "detail_key"]
OWNER = ["FeedFile", "TransactionID"]


def _lines(feed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The lines of the rejected files: as they came (``raw``) and typed (``t`` and ``d``)."""
    sent = feed.join(rejected, "FeedFile").withColumn("raw", F.struct(*BUSINESS_COLUMNS))
    return null_tokens_to_null(sent).select(
        "FeedFile",
        "LandedAt",
        "turn",
        "raw",
        id_mismatch().alias("mismatch"),
        bad_key().alias("bad"),
        F.struct(*(c.alias(n) for n, c in transaction_fields().items())).alias("t"),
        F.struct(*(c.alias(n) for n, c in detail_fields().items())).alias("d"),
    )


def _verdicts(lines: DataFrame, store: TableStore) -> DataFrame:
    """Per file and transaction: why it is not stored, as far as other rejected files don't matter; else null."""
    key = F.col("d.TransactionDetailID")
    keys = lines.where(key.isNotNull()).groupBy("FeedFile", key.alias("key")).agg(F.min("d").alias("low"), F.max("d").alias("high"))
    stored = store.details().select(F.col("TransactionDetailID").alias("key"), F.coalesce("TransactionID", F.lit(-1)).alias("owner"))
    # Few stored rows have a key or an ID of a rejected file, and only those go on.
    owners = stored.join(keys.select("key").distinct(), "key")
    keys = keys.join(owners, "key", "left").select(
        "FeedFile", "key", (F.col("low") != F.col("high")).alias("several"), "owner"
    )
    named = F.explode(F.array_distinct(F.array_compact(F.array("t.TransactionID", "d.TransactionID"))))
    members = lines.select("*", named.alias("TransactionID"), key.alias("key")).join(keys, ["FeedFile", "key"], "left")
    version = F.struct(*(f"t.{c}" for c in TX_VALUE_COLUMNS))
    checked = members.groupBy("turn", *OWNER).agg(
        F.max("mismatch").alias("mismatch"),
        F.max(F.col("key").isNull()).alias("bad"),
        F.min(version).alias("low"),
        F.max(version).alias("high"),
        F.max(F.coalesce("several", F.lit(False)) | F.coalesce(F.col("owner") != F.col("TransactionID"), F.lit(False))).alias("clash"),
    )
    known = store.transactions().select("TransactionID").join(checked.select("TransactionID").distinct(), "TransactionID")
    reason = (
        F.when(F.col("known"), "already_stored")
        .when(F.col("mismatch"), "id_mismatch")
        .when(F.col("bad"), "bad_key")
        .when(F.col("low") != F.col("high"), "conflicting_version")
        .when(F.col("clash"), "detail_key")
    )
    known = known.distinct().withColumn("known", F.lit(True))
    return checked.join(known, "TransactionID", "left").select("turn", *OWNER, reason.alias("reason"))


def _first_come(claims: DataFrame) -> DataFrame:
    """The owners that get all they claim, if every ``claimed`` thing goes to the first ``turn`` that can have all of its own."""
    stored = claims.select(*OWNER).limit(0)
    while not claims.isEmpty():
        first = claims.groupBy("claimed").agg(F.min("turn").alias("first"))
        served = claims.join(first, "claimed").groupBy(*OWNER).agg(F.min(F.col("turn") == F.col("first")).alias("all"))
        served = materialized(served.where("all").select(*OWNER), "salvaged")
        gone = claims.join(served, OWNER, "left_semi").select("claimed").distinct()
        settled = claims.join(gone, "claimed", "left_semi").select(*OWNER).distinct()
        claims = materialized(claims.join(settled, OWNER, "left_anti"), "claims")
        stored = stored.unionByName(served)
    return stored


def salvage_rejected_files(feed: DataFrame, store: TableStore, on_step: Callable[[str], None] | None = None) -> None:
    """Store the sound transactions of the files of ``feed`` that the load log calls rejected.

    Each gets one detail for each different typed line. Lines that stay unstored
    go to the table ``set_aside`` with their reason. The rows are staged and
    stored like those of a load: after a stop, the next load or salvage finishes
    the work. A second run adds nothing.
    """
    store.create_if_absent()
    finish_pending(store, on_step)
    log = store.load_log().where((F.col("status") == "rejected") & F.col("reason").isin(REASONS))
    lines = _lines(feed, log.select("FeedFile", F.struct("LandedAt", "FeedFile").alias("turn")))
    lines = materialized(lines, "rejected-lines")
    if lines.isEmpty():
        return
    verdicts = materialized(_verdicts(lines, store), "verdicts")
    sound = verdicts.where("reason IS NULL").drop("reason")
    own = lines.select("FeedFile", "t.TransactionID", "d.TransactionDetailID").join(sound, OWNER)
    claimed = F.explode(
        F.array(
            F.struct(F.lit("transaction").alias("kind"), F.col("TransactionID").alias("id")),
            F.struct(F.lit("detail").alias("kind"), F.col("TransactionDetailID").alias("id")),
        )
    )
    claims = own.select("turn", *OWNER, claimed.alias("claimed")).distinct()
    stored = materialized(_first_come(materialized(claims, "claims")), "stored")

    batch = store.new_batch_id()
    attempt = f"{batch}/attempt-{uuid.uuid4().hex[:12]}"

    def stage(name: str, rows: DataFrame) -> None:
        rows.write.parquet(store.batch_path(attempt, name))

    kept = lines.withColumn("TransactionID", F.col("t.TransactionID")).join(stored, OWNER, "left_semi")
    stage("transactions", kept.select("FeedFile", "t.*").distinct())
    stage("details", kept.select("FeedFile", "d.*").distinct())

    taken = stored.select("TransactionID", F.lit("already_stored").alias("taken"))
    lost = sound.join(stored, OWNER, "left_anti").join(taken, "TransactionID", "left")
    lost = lost.select(*OWNER, F.coalesce("taken", F.lit("detail_key")).alias("why"))
    why = verdicts.where("reason IS NOT NULL").select(*OWNER, F.col("reason").alias("why")).unionByName(lost)
    reason = F.when(F.col("mismatch"), "id_mismatch").when(F.col("bad"), "bad_key").otherwise(F.col("why"))
    rest = lines.withColumn("TransactionID", F.col("t.TransactionID")).join(why, OWNER, "left").withColumn("reason", reason)
    stage("set_aside", rest.where("reason IS NOT NULL").select("FeedFile", "LandedAt", "raw.*", "reason").select(*QUARANTINE_COLUMNS))
    # These files are in the load log already; staged last, it marks the attempt as complete.
    stage("log", log.withColumn("batch_id", F.lit(attempt)))
    store.journal_mark(batch, "planned")
    commit(store, batch, on_step)
