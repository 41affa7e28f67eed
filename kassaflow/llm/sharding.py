"""Shards of equal size, by sampled splitters.

Records are ordered by the hash of their text, so equal texts are neighbours.
A sample in which large records are more likely gives RANGES - 1 splitters
that cut this order into ranges of about equal bytes. A range with too many
rows is subdivided by text; only a text with too many copies for one part is
divided itself, into parts that follow each other. The exact sizes
of all ranges then tell where every record lies in the whole order, and the
order is cut into shards at equal numbers of bytes. No task sorts more than
one subdivided range.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassaflow.llm.storage import stored

RANGES = 64
SAMPLES_PER_RANGE = 32
#: A range is subdivided beyond this many rows, or beyond twice the average.
RANGE_ROWS = 1_000_000
#: Copies of a text stay in one shard if together they hold at most this part of it.
TOGETHER = 1 / 64


def splitters(records: DataFrame, total: int) -> list[int]:
    """Keys that cut ``records`` into RANGES parts of about equal ``size``."""
    weight = F.col("size") * (RANGES * SAMPLES_PER_RANGE / total)
    sample = records.where(F.rand(7) < weight).select("key", F.greatest(weight, F.lit(1.0)).alias("weight"))
    keys, upto = [], []
    for row in sorted(sample.collect()):
        keys.append(row["key"])
        upto.append((upto[-1] if upto else 0.0) + row["weight"])
    if not keys:
        return []
    return sorted({keys[bisect_left(upto, upto[-1] * i / RANGES)] for i in range(1, RANGES)})


def range_of(key: Column, bounds: list[int], first: int = 0) -> Column:
    """The number of ``bounds`` below ``key``, by binary search."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(key <= bounds[middle], range_of(key, bounds[:middle], first)).otherwise(
        range_of(key, bounds[middle + 1 :], first + middle + 1)
    )


def shard_by_size(docs: DataFrame, shards: int) -> DataFrame:
    """Deal documents into ``shards`` shards of nearly equal size.

    ``docs`` has ``doc_id`` (bigint, unique) and ``text``; other columns are
    ignored. The size of a document is the number of UTF-8 bytes of its text
    plus 1; a null text counts as empty. Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` (0 to shards - 1) and ``slot``, its place in the
    shard, without gaps from 0. Shards differ by little more than the largest
    document. Equal texts share a shard unless they fill a large part of it.
    """
    text = F.coalesce("text", F.lit(""))
    records = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    records = stored(records, "records")
    total, count = records.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    bounds = splitters(records, total) if total else []

    ranged = records.withColumn("range", range_of(F.col("key"), bounds))
    most = min(RANGE_ROWS, 2 * count // RANGES + 1)
    lumps = records.groupBy("key").count().where(F.col("count") > most).select("key", F.col("key").cast("string").alias("lump"))
    ranged = ranged.join(F.broadcast(lumps), "key", "left").withColumn("lump", F.coalesce("lump", F.lit("")))
    parts = ranged.groupBy("range", "lump").agg(F.ceil(F.count("*") / most).alias("parts"))
    dealt_by = F.when(F.col("lump") == "", F.xxhash64("key")).otherwise(F.xxhash64("doc_id"))
    ranged = ranged.join(F.broadcast(parts), ["range", "lump"]).withColumn("part", F.pmod(dealt_by, "parts"))

    part = ["range", "lump", "part"]
    in_order = Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        ranged.groupBy(*part)
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            *part,
            F.sum("bytes").over(Window.partitionBy("range", "lump")).alias("lump_size"),
            F.coalesce(F.sum("bytes").over(in_order), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(in_order), F.lit(0)).alias("rows_before"),
        )
        .withColumn("lump_before", F.min("bytes_before").over(Window.partitionBy("range", "lump")))
    )
    row = Window.partitionBy(*part).orderBy("key", "doc_id")
    copies = Window.partitionBy(*part, "key")
    own_end = F.col("bytes_before") + F.col("upto")
    whole = F.col("lump") == ""
    copies_size = F.when(whole, F.col("copies_size")).otherwise(F.col("lump_size"))
    copies_end = F.when(whole, F.col("bytes_before") + F.col("copies_end")).otherwise(F.col("lump_before") + F.col("lump_size"))
    middle = F.when(copies_size <= total * TOGETHER / shards, copies_end - copies_size / 2).otherwise(own_end - F.col("size") / 2)
    placed = (
        ranged.withColumn("upto", F.sum("size").over(row.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("row", F.row_number().over(row))
        .withColumn("copies_size", F.sum("size").over(copies))
        .withColumn("copies_end", F.max("upto").over(copies))
        .join(before, part)
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.least(F.lit(shards - 1), F.floor(middle * shards / max(total, 1))).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("row")).alias("place"),
        )
    )
    placed = stored(placed, "placed")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(first, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
