"""Locations and typed reads of the tables a tables folder holds.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``:
``feed_rows`` (landed feed lines, all text), ``loaded_transactions`` and
``loaded_details`` (the stored tables) and ``store_names`` (store directory).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.schemas import DETAIL_SCHEMA, FEED_SCHEMA, STORE_SCHEMA, TRANSACTION_SCHEMA

FEED_ROWS = "feed_rows"
LOADED_TRANSACTIONS = "loaded_transactions"
LOADED_DETAILS = "loaded_details"
STORE_NAMES = "store_names"

SCHEMAS = {
    FEED_ROWS: FEED_SCHEMA,
    LOADED_TRANSACTIONS: TRANSACTION_SCHEMA,
    LOADED_DETAILS: DETAIL_SCHEMA,
    STORE_NAMES: STORE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared column order and types."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_ROWS)


def loaded_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOADED_TRANSACTIONS)


def loaded_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOADED_DETAILS)


def store_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORE_NAMES)
