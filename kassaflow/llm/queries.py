"""The operators with production settings, each over its whole table.

Every function takes the session and a folder of Parquet tables.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.llm.byte_pairs import decode_ids, encode_texts, read_ranks
from kassaflow.llm.language import fit_languages, identify_languages
from kassaflow.llm.near_duplicates import near_duplicates
from kassaflow.llm.near_embeddings import near_embeddings
from kassaflow.llm.packing import pack
from kassaflow.llm.personal_data import SURE_KINDS, find_personal_data, joined_spans
from kassaflow.llm.repeated_passages import repeated_passages
from kassaflow.llm.sharding import shard_by_size

#: Characters of a training sequence.
SEQUENCE_CHARS = 16_384


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents; a quarter of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).withColumn("held_out", held_out)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 five-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), percent=85)


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document has too."""
    return repeated_passages(table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into sequences of SEQUENCE_CHARS characters, copies of a text never together."""
    return pack(packable(table(spark, tables_dir, "documents")), SEQUENCE_CHARS)


def packable(docs: DataFrame) -> DataFrame:
    """Documents measured in characters, equal texts forming a cluster."""
    return docs.select(
        "doc_id",
        F.length("text").alias("length"),
        "source",
        F.when(F.length("text") > 0, F.xxhash64("text")).alias("cluster"),
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    shards = shard_by_size(table(spark, tables_dir, "documents"), 8)
    return shards.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the token ids of all documents and of the text that they decode to.

    ``tokenizer_dir`` holds the rank file; the default is the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode_texts(table(spark, tables_dir, "documents"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return near_embeddings(table(spark, tables_dir, "embeddings"), least_cosine=0.9)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts of the sure kinds, and all spans as text."""
    found = find_personal_data(table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind in SURE_KINDS),
        F.sha2(joined_spans(SURE_KINDS), 256).alias("base_sha256"),
        joined_spans().alias("spans"),
    )
