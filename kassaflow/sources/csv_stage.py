"""Staging normalised output as headed CSV folders, and reading it back."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassaflow.schemas import DETAIL_SCHEMA, TRANSACTION_SCHEMA

STAGED_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

STAGED_TRANSACTION_SCHEMA = T.StructType([T.StructField("FeedFile", T.StringType())] + TRANSACTION_SCHEMA.fields)
STAGED_DETAIL_SCHEMA = T.StructType([T.StructField("FeedFile", T.StringType())] + DETAIL_SCHEMA.fields)

_WRITE_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": STAGED_TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}
_READ_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": STAGED_TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_staged_csv(df: DataFrame, folder: str) -> str:
    """Stage ``df`` as headed CSV in ``folder``, replacing what it held for readers.

    Each write goes to a new ``run=<id>`` subfolder (ids sort by time) and the
    readers below take the latest run, so a second write supersedes the first
    without deleting anything. Nulls are empty fields; values are never trimmed.
    """
    run = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}{time.time_ns() % 1_000_000_000:09d}-{uuid.uuid4().hex[:6]}"
    target = f"{folder.rstrip('/')}/run={run}"
    df.write.options(**_WRITE_OPTIONS).csv(target)
    return target


def latest_run(spark: SparkSession, folder: str) -> str:
    """Path of the latest staged run in ``folder``."""
    # A file listing only: the binaryFile source reads no content unless asked.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    latest = files.agg(F.max(F.col("run").cast("string"))).first()[0]
    return f"{folder.rstrip('/')}/run={latest}"


def stage_normalized(transactions: DataFrame, details: DataFrame, tx_folder: str, details_folder: str) -> None:
    """Stage normalised transactions and details as two CSV folders."""
    write_staged_csv(transactions.select(*STAGED_TRANSACTION_SCHEMA.names), tx_folder)
    write_staged_csv(details.select(*STAGED_DETAIL_SCHEMA.names), details_folder)


def read_staged(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read the latest staged run of a CSV folder with its declared column types."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(latest_run(spark, folder))


def read_staged_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Read a staged transaction folder letting Spark infer the column types.

    Timestamps are inferred without a zone (the staged text has none); the
    inferred columns are then given the staged table's declared types, since a
    sparse column (all empty) infers as text.
    """
    previous = spark.conf.get("spark.sql.timestampType", None)
    spark.conf.set("spark.sql.timestampType", "TIMESTAMP_NTZ")
    try:
        df = spark.read.options(inferSchema=True, **_READ_OPTIONS).csv(latest_run(spark, folder))
    finally:
        if previous is None:
            spark.conf.unset("spark.sql.timestampType")
        else:
            spark.conf.set("spark.sql.timestampType", previous)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGED_TRANSACTION_SCHEMA.fields])
