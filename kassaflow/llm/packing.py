"""Packing of documents into training sequences of a fixed length.

Documents go into the fullest bin that still has room (best fit), longest
first, under two conflict rules: a bin holds at most ``per_source`` documents
of one source, and no two documents of one duplicate cluster. Open bins are
ordered by the room left in them and carry a bitmap of the clusters and one of
the sources that are used up in them. The search starts at the tightest bin
that has room and goes on to the next larger ones until the bitmaps allow one.

Documents are dealt at random into groups of about GROUP_ROWS, which are
packed independently, each in one task. That bounds the search and the memory,
and spreads a large source or cluster over all groups.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_ROWS = 5000


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> list[int]:
    """The bin of each item; items come longest first and none exceeds ``capacity``.

    A source or cluster of None conflicts with nothing.
    """
    bits: dict = {}
    room: list[tuple[int, int]] = []
    full: list[int] = []
    used: list[dict] = []
    out = []
    for length, source, cluster in zip(lengths, sources, clusters):
        source_bit = 0 if source is None else 1 << bits.setdefault(("source", source), len(bits))
        cluster_bit = 0 if cluster is None else 1 << bits.setdefault(("cluster", cluster), len(bits))
        at = bisect_left(room, (length, -1))
        while at < len(room) and full[room[at][1]] & (source_bit | cluster_bit):
            at += 1
        if at < len(room):
            left, bin_ = room.pop(at)
        else:
            left, bin_ = capacity, len(full)
            full.append(0)
            used.append({})
        full[bin_] |= cluster_bit
        if source_bit:
            used[bin_][source] = used[bin_].get(source, 0) + 1
            if used[bin_][source] >= per_source:
                full[bin_] |= source_bit
        if left > length:
            insort(room, (left - length, bin_))
        out.append(bin_)
    return out


def pack(docs: DataFrame, capacity: int, per_source: int = 4) -> DataFrame:
    """Assign every document, cut where it is longer than a sequence, to a bin.

    ``docs`` has ``doc_id`` (bigint, unique), ``length`` (of the text, in
    whatever unit ``capacity`` is given), ``source`` and ``cluster``; other
    columns are ignored. Returns one row for each piece of a document:
    ``bin_id`` (string), ``doc_id``, ``piece`` (0, 1, ...), ``start`` and
    ``length`` (the part of the document) and ``offset`` (where it lies in the
    bin). Every unit of every document is in exactly one piece. A document
    longer than ``capacity`` fills bins of its own, and what is left of it is
    packed like a document. One of length 0 or null is a piece of length 0. A
    null source or cluster conflicts with nothing.
    """
    if capacity < 1 or per_source < 1:
        raise ValueError("capacity and per_source must be at least 1")
    groups = max(1, round(docs.count() / GROUP_ROWS))
    items = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int").alias("group"),
        "doc_id",
        F.coalesce(F.col("length"), F.lit(0)).cast("bigint").alias("length"),
        F.col("source").cast("string").alias("source"),
        F.col("cluster").cast("string").alias("cluster"),
    )

    def pack_group(key, rows):
        group = key[0].as_py()
        columns = rows.to_pydict()
        whole = [max(0, (n - 1) // capacity) for n in columns["length"]]
        rest = [n - k * capacity for n, k in zip(columns["length"], whole)]
        order = sorted(range(len(rest)), key=lambda i: (-rest[i], columns["doc_id"][i]))
        bins = best_fit(*([x[i] for i in order] for x in (rest, columns["source"], columns["cluster"])), capacity, per_source)
        filled: dict[int, int] = {}
        out = []
        for place, (i, bin_) in enumerate(zip(order, bins)):
            doc = columns["doc_id"][i]
            out += [(f"{group}-{place}-{k}", doc, k, k * capacity, capacity, 0) for k in range(whole[i])]
            offset = filled.get(bin_, 0)
            out.append((f"{group}-{bin_}", doc, whole[i], whole[i] * capacity, rest[i], offset))
            filled[bin_] = offset + rest[i]
        names = ["bin_id", "doc_id", "piece", "start", "length", "offset"]
        types = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        return pa.table({n: pa.array(x, t) for n, x, t in zip(names, zip(*out), types)})

    return items.groupBy("group").applyInArrow(
        pack_group, "bin_id string, doc_id bigint, piece int, start bigint, length bigint, offset bigint"
    )


def packed_texts(pieces: DataFrame, docs: DataFrame) -> DataFrame:
    """The sequences themselves, for ``pieces`` whose unit is a character.

    Returns one row for each bin: ``bin_id``, ``doc_ids`` and ``texts`` in the
    order of their offsets. Where one ends and the next begins, training puts
    its end-of-text token.
    """
    part = F.substring(F.coalesce("text", F.lit("")), F.col("start").cast("int") + 1, F.col("length").cast("int"))
    return (
        pieces.join(docs.select("doc_id", "text"), "doc_id")
        .groupBy("bin_id")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", part.alias("text")))).alias("parts"))
        .select("bin_id", F.col("parts.doc_id").alias("doc_ids"), F.col("parts.text").alias("texts"))
    )
