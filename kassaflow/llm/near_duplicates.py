"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; the sketch of a document is the
SKETCH_SIZE smallest hashes of its shingle set. The work then goes from cheap
to exact:

1. Documents with equal shingle sets form a class, and one of them stands for it.
2. Inverted lists of the retained values find overlaps. Two sets that are
   similar enough share at least ``required`` retained values, so one of the
   first ``length - required + 1`` values of each, rarest first, is common to
   both; only these are listed. Text of its own that no other document has
   thereby keeps a document out of the lists of common passages.
3. The documents of a list of up to SHORT_LIST are compared with each
   other. A longer list has one lead for each step of set size, and its members
   are first compared with the leads of about their size only.
4. The sketch of the union estimates the similarity of each pair and drops the
   hopeless ones; the full shingle sets of the others decide.
5. Members of a longer list that are in different groups after that are listed
   once more, by the rarest part of their full shingle sets. Similar sets share
   one of these; letters that share a form and little else do not. Members that
   meet again are all compared by their full sets, in blocks. Each pair of blocks
   is a task of its own and gives back one link for a document at most, never all
   pairs.
6. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassaflow.llm.components import connected_components
from kassaflow.llm.storage import stored
from kassaflow.llm.words import mixed, shingled, text_slices, words_of

SHINGLE_WORDS = 5
SKETCH_SIZE = 64
#: Standard deviations that an estimate from a sketch may lie below the truth.
MARGIN = 5
#: Documents of an inverted list that are all compared with each other, at most.
SHORT_LIST = 32
#: Ratio of set sizes from one size step to the next.
STEP = 1.08
#: Documents, and shingles of all of them, in a block of a long list.
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 2_000_000
#: Documents in which common shingles are looked for, and how many of those are told apart at most.
SAMPLE_DOCS = 2048
COMMON_SHINGLES = 1 << 18
#: Shingles that are counted together.
COLUMNS = 1024


def shingle_sets(texts: pa.LargeStringArray, words: int) -> list[np.ndarray]:
    """The distinct shingle hashes of every text, sorted."""
    found = words_of(texts, fold_case=True)
    shingles = shingled(found.hashes, words).view(np.int64)
    out = []
    for begin, end in zip(found.first[:-1], found.first[1:]):
        if end - begin >= words:
            own = np.sort(shingles[begin : end - words + 1])
        else:
            own = shingled(found.hashes[begin:end], words).view(np.int64)
        out.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return out


def sketches(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, ``n_shingles``, two independent digests of the shingle set and its sketch."""

    def sketch(batches):
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), words)
            spread = [mixed(s.view(np.uint64)) for s in sets]
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "n_shingles": [len(s) for s in sets],
                    "digest_sum": np.array([s.sum(dtype=np.uint64) for s in spread], np.uint64).view(np.int64),
                    "digest_xor": np.array([np.bitwise_xor.reduce(s) for s in spread], np.uint64).view(np.int64),
                    "sketch": pa.array([s[:SKETCH_SIZE] for s in sets], pa.list_(pa.int64())),
                }
            )

    schema = "id bigint, n_shingles bigint, digest_sum bigint, digest_xor bigint, sketch array<bigint>"
    return docs.mapInArrow(sketch, schema)


def _required(size: Column, similarity: float) -> Column:
    """Retained values that the sketch of a set has in common with that of any similar set, at least."""
    spread = MARGIN * math.sqrt(SKETCH_SIZE * similarity * (1 - similarity))
    return F.least(F.ceil(size * similarity), F.lit(math.floor(SKETCH_SIZE * similarity - spread)))


def inverted_lists(classes: DataFrame, similarity: float) -> DataFrame:
    """The classes (``id``) listed for each ``value``; ``alone`` is null in a list of more than SHORT_LIST."""
    values = classes.select("id", "n_shingles", F.explode("sketch").alias("value"))
    common = values.groupBy("value").count().where("count > 1")
    return (
        values.join(common, "value")
        .groupBy("id", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("shared"))
        .withColumn("length", F.size("shared") - _required(F.col("n_shingles"), similarity) + 1)
        .where("length > 0")
        .select(
            "id",
            "n_shingles",
            F.floor(F.log("n_shingles") / math.log(STEP)).alias("step"),
            F.explode(F.slice("shared", F.lit(1), F.col("length").cast("int"))).alias("own"),
        )
        .select("id", "n_shingles", "step", "own.value", F.when(F.col("own.count") <= SHORT_LIST, F.col("id")).alias("alone"))
    )


def candidate_pairs(listed: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a`` > ``b`` of a short inverted list, or of a member and a lead of a longer one."""
    leads = (
        listed.groupBy("value", "step", "alone")
        .agg(F.min("id").alias("lead"))
        .groupBy("value")
        .agg(F.collect_list(F.struct("step", "lead")).alias("leads"))
    )
    reach = math.ceil(math.log(1 / similarity) / math.log(STEP))
    near = F.filter("leads", lambda x: (F.abs(x["step"] - F.col("step")) <= reach) & (x["lead"] != F.col("id")))
    return (
        listed.join(leads, "value")
        .select("id", F.explode(near["lead"]).alias("lead"))
        .select(F.greatest("id", "lead").alias("a"), F.least("id", "lead").alias("b"))
        .distinct()
    )


def _promising(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose similarity, estimated from the sketch of the union, may reach the wanted one."""
    used = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    used = stored(classes.select("id", "sketch").join(used, "id"), "sketches")
    union = F.slice(F.sort_array(F.array_union("x", "y")), 1, SKETCH_SIZE)
    both = F.size(F.array_intersect(F.array_intersect("union", "x"), "y"))
    least = similarity - MARGIN * math.sqrt(similarity * (1 - similarity) / SKETCH_SIZE)
    return (
        pairs.join(used.select(F.col("id").alias("a"), F.col("sketch").alias("x")), "a")
        .join(used.select(F.col("id").alias("b"), F.col("sketch").alias("y")), "b")
        .withColumn("union", union)
        .where(both >= least * F.size("union"))
        .select("a", "b")
    )


def confirmed_links(pairs: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """Pairs whose full shingle sets are at least ``percent`` per cent alike."""

    def confirm(batches):
        for batch in batches:
            for part in text_slices(text_slices([batch], "x"), "y"):
                keep = []
                for x, y in zip(shingle_sets(part.column("x"), words), shingle_sets(part.column("y"), words)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("x")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(confirm, "a bigint, b bigint")
    )


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set has in common with each other one, as a matrix."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, first, which, holders = np.unique(np.concatenate(sets), return_index=True, return_inverse=True, return_counts=True)
    shared = holders[which] > 1
    # Numbered by first holder, so that the shingles of similar sets are counted together.
    row, column = row[shared], np.unique(first[which][shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    edges = np.searchsorted(column, np.arange(0, column[-1] + COLUMNS + 1, COLUMNS)) if len(column) else []
    for begin, end in zip(edges[:-1], edges[1:]):
        rows, at = np.unique(row[begin:end], return_inverse=True)
        held = np.zeros((len(rows), COLUMNS), np.float32)
        held[at, column[begin:end] % COLUMNS] = 1
        both[np.ix_(rows, rows)] += held @ held.T
    return both


def links_among(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that are linked with others of the same cell, and the smallest one that each hangs together with."""
    both = common_shingles(sets).astype(np.float64)
    size = np.array([len(s) for s in sets])
    a, b = np.nonzero(np.triu(100 * both >= percent * (size[:, None] + size - both), 1))
    root = ids.copy()
    while len(a):
        least = np.minimum(root[a], root[b])
        if (root[a] == least).all() and (root[b] == least).all():
            break
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
    return ids[root != ids], root[root != ids]


def common_values(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles in a sample of SAMPLE_DOCS texts, sorted, and how many of these have each."""

    def count(batches):
        parts = [np.empty(0, np.int64)]
        for batch in batches:
            for part in text_slices([batch]):
                parts += shingle_sets(part.column("text"), words)
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        often = np.argsort(-counts, kind="stable")[:COMMON_SHINGLES]
        often = np.sort(often[counts[often] > 1])
        yield pa.record_batch({"value": values[often], "count": counts[often].astype(np.int64)})

    sample = texts.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCS).select("text").coalesce(1)
    found = sample.mapInArrow(count, "value bigint, count bigint").toArrow().sort_by("value")
    return found.column("value").to_numpy(), found.column("count").to_numpy()


def rare_values(texts: DataFrame, percent: int, words: int) -> DataFrame:
    """``id`` and each ``value`` of the rarest part of its shingle set.

    Two sets that are ``percent`` per cent alike have one of these in common, as
    long as all sets are put in the same order. Shingles that are common in a
    sample come last in it, so the choice of the sample affects the length of
    the lists only.
    """
    common, counts = common_values(texts, words)

    def list_rarest(batches):
        for batch in batches:
            for part in text_slices([batch]):
                found = []
                for own in shingle_sets(part.column("text"), words):
                    at = np.minimum(np.searchsorted(common, own), max(len(common) - 1, 0))
                    often = np.where(common[at] == own, counts[at], 0) if len(common) else np.zeros(len(own), np.int64)
                    found.append(own[np.lexsort((own, often))][: len(own) + percent * len(own) // -100 + 1])
                ids = np.repeat(part.column("id").to_numpy(), [len(f) for f in found])
                yield pa.record_batch({"id": ids, "value": np.concatenate(found)})

    return texts.select("id", "text").mapInArrow(list_rarest, "id bigint, value bigint")


def links_in_long_lists(listed: DataFrame, links: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """Links that join the members of long lists which ``links`` leave in different groups.

    Lists with members in common are taken together, so that two documents meet
    once and not in every list. A large group has blocks of its own, which are
    not compared with each other.
    """
    group = F.coalesce("component_id", "id").alias("group")
    members = listed.where("alone is null").join(connected_components(links), "id", "left")
    members = stored(members.select("id", "n_shingles", "value", group), "members")

    def divided(lists: DataFrame) -> DataFrame:
        """The lists whose members are in different groups, with their first member."""
        ends = (F.min("id").alias("lead"), F.min("group").alias("low"), F.max("group").alias("high"))
        return lists.groupBy("value").agg(*ends).where("low < high").select("value", "lead")

    members = members.join(divided(members), "value").select("id", "n_shingles", "group").distinct()
    members = stored(members, "members")
    rare = rare_values(texts.join(members.select("id"), "id"), percent, words)
    rare = stored(rare.join(members.select("id", "group"), "id"), "rare-values")
    met = connected_components(rare.join(divided(rare), "value").select(F.col("id").alias("a"), F.col("lead").alias("b")))
    members = members.join(met.withColumnRenamed("component_id", "met"), "id")

    blocks = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)
    large = stored(members.groupBy("met", "group").agg((blocks > 0.5).alias("large")).where("large"), "large")
    members = members.join(large, ["met", "group"], "left").withColumn("large", F.coalesce("large", F.lit(False)))
    members = stored(members.withColumn("owner", F.when(F.col("large"), F.col("group")).otherwise(F.col("met"))), "members")
    owner = ["met", "large", "owner"]
    parts = stored(members.groupBy(*owner).agg(F.ceil(blocks).alias("parts")), "parts")
    members = members.join(parts, owner).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))

    block = F.struct("large", "owner", "part")
    every = parts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    cells = (
        every.select("met", block.alias("x"))
        .join(every.select("met", block.alias("y")), "met")
        .where("x <= y AND NOT (x.large AND y.large AND x.owner = y.owner)")
        .select("met", F.xxhash64("met", "x", "y").alias("cell"), F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    )
    dealt = members.select("id", "met", block.alias("block")).join(cells, ["met", "block"]).select("cell", "id").join(texts, "id")

    def compare(cell: pa.Table) -> pa.Table:
        sets = [s for part in text_slices(cell.to_batches()) for s in shingle_sets(part.column("text"), words)]
        a, b = links_among(cell.column("id").to_numpy(), sets, percent)
        return pa.table({"a": a, "b": b})

    return dealt.select("cell", "id", "text").groupBy("cell").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of documents whose shingle sets are ``percent`` per cent alike or more.

    ``docs`` has ``doc_id`` (bigint, unique) and ``text``; other columns are
    ignored. A-Z count as a-z. Returns for each document ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id of its group) and
    ``kept`` (whether it is that one). A text with fewer than ``words`` words is
    a single shingle; a null text or one without words has none and stays alone.
    """
    similarity = percent / 100
    docs = docs.select(F.col("doc_id").alias("id"), "text")
    digest = ["n_shingles", "digest_sum", "digest_xor"]
    sketched = stored(sketches(docs, words), "sketches")
    classes = sketched.where("n_shingles > 0").groupBy(*digest).agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
    classes = stored(classes, "classes")
    listed = stored(inverted_lists(classes, similarity), "lists")
    pairs = stored(_promising(stored(candidate_pairs(listed, similarity), "pairs"), classes, similarity), "pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).unionByName(listed.where("alone IS NULL").select("id"))
    texts = stored(docs.join(needed.distinct(), "id"), "texts")
    links = stored(confirmed_links(pairs, texts, percent, words), "links")
    components = connected_components(links.unionByName(links_in_long_lists(listed, links, texts, percent, words)))
    groups = classes.join(components, "id", "left").select(
        *digest, F.coalesce("component_id", "id").alias("component_id")
    )
    component = F.coalesce("component_id", "id")
    return sketched.join(groups, digest, "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
