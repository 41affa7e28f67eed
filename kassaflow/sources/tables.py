"""The stored tables: transactions, details, the per-file load log and a
journal of load batches, each a Parquet folder under one store root.

Loads only ever append to a table. Work that changes or rewrites stored rows
writes the whole table to a new folder and then switches to it: the table
``versions`` names the current folder of each table that was ever replaced. One
file written there switches any number of tables at once, so a stop at any
point leaves either the old tables or the new ones. Folders that are no longer
current stay until their owner removes them (``superseded_folders``).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassaflow.schemas import BUSINESS_COLUMNS, DETAIL_SCHEMA, LOAD_LOG_SCHEMA, TRANSACTION_SCHEMA

JOURNAL_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.StringType(), False), T.StructField("state", T.StringType(), False)]
)

# Raw rows of rejected feed files, with the reason the load gave.
QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("FeedFile", T.StringType(), False), T.StructField("LandedAt", T.TimestampNTZType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in BUSINESS_COLUMNS]
    + [T.StructField("reason", T.StringType(), True)]
)

# What each loaded file added to the sales of each day: the amounts that two decimals can hold, and larger ones.
ADDITION_SCHEMA = T.StructType(
    [
        T.StructField("FeedFile", T.StringType(), False),
        T.StructField("day", T.DateType(), False),
        T.StructField("transactions", T.LongType(), False),
        T.StructField("exact", T.DecimalType(28, 2), True),
        T.StructField("large", T.DoubleType(), True),
    ]
)

# Where a table is since a version; the latest row of each table counts.
VERSION_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("folder", T.StringType(), False),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a dataset exists at ``path``; only a missing path counts as absent."""
    try:
        spark.read.schema("x int").parquet(path)
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        raise


class TableStore:
    """A folder holding the stored tables of the daily load.

    Where the tables are is looked up once and again by ``create_if_absent``,
    with which every load begins. Let only one job at a time change a store.
    """

    TABLES = {
        "transactions": TRANSACTION_SCHEMA,
        "details": DETAIL_SCHEMA,
        "load_log": LOAD_LOG_SCHEMA,
        "journal": JOURNAL_SCHEMA,
        "quarantine": QUARANTINE_SCHEMA,
        "set_aside": QUARANTINE_SCHEMA,
        "additions": ADDITION_SCHEMA,
        "versions": VERSION_SCHEMA,
    }

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folders: dict[str, str] | None = None

    def path(self, name: str) -> str:
        """The current folder of a table."""
        if self._folders is None:
            self._folders = {}
            if path_exists(self.spark, f"{self.root}/versions"):
                latest = self.read("versions").groupBy("table_name").agg(F.max_by("folder", "version"))
                self._folders = dict(latest.collect())
        return f"{self.root}/{self._folders.get(name, name)}"

    def batch_path(self, batch_id: str, part: str) -> str:
        """Path of ``part`` in a batch's folder (the folder itself, with a
        trailing slash, when ``part`` is empty)."""
        return f"{self.batch_folder()}/{batch_id}/{part}"

    def batch_folder(self) -> str:
        """The folder of all batches' working files. None is needed once its batch is stored."""
        return f"{self.root}/_batches"

    def create_if_absent(self) -> None:
        """Create every table that does not exist yet; existing rows are kept."""
        self._folders = None
        for name, schema in self.TABLES.items():
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        # Subfolders only divide a table's files; what they are called does not count.
        reader = self.spark.read.schema(self.TABLES[name]).option("recursiveFileLookup", True)
        return reader.parquet(self.path(name))

    def transactions(self) -> DataFrame:
        return self.read("transactions")

    def details(self) -> DataFrame:
        return self.read("details")

    def load_log(self) -> DataFrame:
        return self.read("load_log")

    def append(self, name: str, df: DataFrame) -> None:
        df.select(*self.TABLES[name].names).write.mode("append").parquet(self.path(name))

    def replace(self, tables: dict[str, DataFrame], on_step: Callable[[str], None] | None = None) -> None:
        """Replace the rows of all ``tables`` at once.

        The frames may read the tables that they replace. ``on_step`` is called
        after each completed write.
        """
        step = on_step or (lambda name: None)
        version = (self.read("versions").agg(F.max("version")).first()[0] or 0) + 1
        folders = {name: f"_versions/{self.new_batch_id()}/{name}" for name in tables}
        for name, df in tables.items():
            df.select(*self.TABLES[name].names).write.parquet(f"{self.root}/{folders[name]}")
            step(f"{name}_written")
        rows = [(version, name, folder) for name, folder in folders.items()]
        self.append("versions", self.spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1))
        self._folders |= folders
        step("switched")

    def superseded_folders(self) -> list[str]:
        """Folders of earlier versions, which nothing reads any more."""
        self._folders = None
        current = {self.path(name) for name in self.TABLES}
        ever = self.read("versions").select("table_name", "folder").collect()
        named = {f"{self.root}/{folder}" for name, own in ever for folder in (name, own)}
        return sorted(named - current)

    def seed(self, transactions: DataFrame, details: DataFrame) -> None:
        """Start the store from existing table contents (written once, as a copy)."""
        transactions.select(*TRANSACTION_SCHEMA.names).write.mode("errorifexists").parquet(self.path("transactions"))
        details.select(*DETAIL_SCHEMA.names).write.mode("errorifexists").parquet(self.path("details"))
        self.create_if_absent()

    def journal_mark(self, batch_id: str, state: str) -> None:
        self.append("journal", self.spark.createDataFrame([(batch_id, state)], JOURNAL_SCHEMA))

    def unfinished_batches(self) -> list[str]:
        """Batches staged (planned) but not committed, oldest first by id."""
        j = self.read("journal")
        planned = j.where(F.col("state") == "planned").select("batch_id")
        committed = j.where(F.col("state") == "committed").select("batch_id")
        rows = planned.join(committed, "batch_id", "left_anti").distinct().orderBy("batch_id").collect()
        return [r["batch_id"] for r in rows]

    @staticmethod
    def new_batch_id() -> str:
        # Sortable by creation: a hex time prefix, then randomness.
        return f"{int(time.time() * 1000):013x}-{uuid.uuid4().hex[:8]}"
