"""From raw documents to training sequences.

The stages run in the order of STAGES. Each reads what the one before it has
written, so a run that loses executors repeats a stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.llm.language import UNDETERMINED, fit_languages, identify_languages
from kassaflow.llm.near_duplicates import near_duplicates
from kassaflow.llm.packing import pack, packed_texts
from kassaflow.llm.queries import SEQUENCE_CHARS, packable
from kassaflow.llm.repeated_passages import repeated_passages, without_passages
from kassaflow.llm.storage import stored


def with_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; name the language where it is missing.

    These are documents without text or without any letter in it.
    """
    found = identify_languages(docs, fit_languages(docs)).where(F.col("lang_pred") != UNDETERMINED)
    found = found.select("doc_id", "lang_pred").dropDuplicates(["doc_id"])
    joined = docs.select(F.struct("*").alias("doc")).join(found, F.col("doc.doc_id") == F.col("doc_id"))
    lang = F.coalesce("doc.lang", "lang_pred")
    return joined.select(*(lang.alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def repeated_text_once(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages out that an earlier document has too; documents that are nothing else go."""
    cut = without_passages(docs, repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).where(F.trim("text") != "").select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences and return their texts."""
    return packed_texts(stored(pack(packable(docs), SEQUENCE_CHARS), "pieces"), docs)


STAGES = [
    ("language", with_known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", repeated_text_once),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the training sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
