"""The trie of conversations: which first turns they have in common, and what that saves.

A node stands for the first turns of one or more conversations, the root for no
turn at all. Most nodes belong to a single conversation, its tail. They are
told apart before anything is shuffled:

1. Every turn gets a digest of all turns up to it.
2. A count-min sketch counts the digests. Its counts stop at two and are never
   too low, so a digest that has one somewhere in its row belongs to a single
   conversation. Its node is complete there and then.
3. Only the other digests are shuffled and grouped exactly.

What a node says of its subtree is a sum over its members: each node is counted
by its smallest member, which passes through all nodes above it. So no step
goes through the trie level by level.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassaflow.llm.storage import stored
from kassaflow.llm.words import mixed

#: Rows of the sketch and the counts in each, as a power of two. A fuller sketch
#: proves fewer nodes single; the others are grouped exactly, so results stay.
SKETCH_ROWS = 4
SKETCH_POWER = 22
CHUNK_BYTES = 4096
#: A node with more than one in so many of all grouped rows is looked up by broadcast, so there are fewer than that.
HOT_SHARE = 1000
#: Conversation ids that are listed together.
LISTED = 4096

NODE = ["x", "y"]


@dataclass
class Trie:
    """``nodes`` has a row for each node, ``ends`` one for each conversation that ends at a node of several.

    Nodes are told apart by the digest ``x``, ``y``. Columns of ``nodes``:
    ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null at the
    root), ``n_convs`` (members), ``n_ends`` (members without a further turn),
    ``n_children``, ``n_leaves`` (childless nodes of the subtree) and
    ``saved_bytes`` (text that the subtree does not have to repeat).
    """

    nodes: DataFrame
    ends: DataFrame


def prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for each conversation and number of first turns: their digest, that without the last turn, its bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    own = turns.select(
        "conv_id",
        "turn",
        F.octet_length(text).cast("bigint").alias("bytes"),
        F.xxhash64(F.lit(1), role, text).alias("one"),
        F.xxhash64(F.lit(2), role, text).alias("two"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "one", "two")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = own.withColumn("depth", F.row_number().over(order).cast("bigint"))
    own = own.withColumns({c: F.bit_xor(F.xxhash64(F.lit(c), "depth", "one", "two")).over(so_far) for c in NODE})
    own = own.select(
        "conv_id",
        "depth",
        *NODE,
        *(F.lag(c, 1, 0).over(order).alias(f"parent_{c}") for c in NODE),
        "bytes",
        F.lead("depth").over(order).isNull().cast("bigint").alias("ends"),
    )
    root = {"depth": 0, "x": 0, "y": 0, "parent_x": None, "parent_y": None, "bytes": 0}
    root = {c: F.lit(v).cast("bigint") for c, v in root.items()}
    own = stored(own, "prefixes")
    roots = own.where("depth = 1").select("conv_id", F.lit(0).cast("bigint").alias("ends"))
    if conversations is not None:
        silent = conversations.select("conv_id").distinct().join(turns.select("conv_id"), "conv_id", "left_anti")
        roots = roots.unionByName(silent.withColumn("ends", F.lit(1).cast("bigint")))
    return own.unionByName(roots.withColumns(root))


def _buckets(x: np.ndarray, y: np.ndarray, power: int) -> np.ndarray:
    start, step = mixed(x.view(np.uint64)), mixed(y.view(np.uint64)) | np.uint64(1)
    return np.stack([(start + np.uint64(i) * step) >> np.uint64(64 - power) for i in range(SKETCH_ROWS)]).astype(np.int64)


def sketch_repeats(digests: DataFrame, power: int) -> np.ndarray:
    """The counts of two and more in a count-min sketch of ``x``, ``y``, as bits.

    Tasks count by themselves. Their sketches are merged in chunks, one chunk at a time.
    """
    width = max(1 << power, 8 * CHUNK_BYTES)

    def count(batches):
        once = np.zeros((SKETCH_ROWS, width), bool)
        twice = np.zeros_like(once)
        for batch in batches:
            for row, at in enumerate(_buckets(*(batch.column(c).to_numpy() for c in NODE), power)):
                at, n = np.unique(at, return_counts=True)
                twice[row, at] |= once[row, at] | (n > 1)
                once[row, at] = True
        parts = [np.packbits(x, axis=1).reshape(-1, CHUNK_BYTES) for x in (once, twice)]
        used = np.flatnonzero(parts[0].any(axis=1))
        yield pa.record_batch({"chunk": used, **{n: pa.array([p[i].tobytes() for i in used], pa.binary()) for n, p in zip(("once", "twice"), parts)}})

    def merge(batches):
        chunk, once, twice = None, None, None
        for batch in batches:
            done = []
            for at, a, b in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
                if at != chunk:
                    done += [(chunk, twice)] * (chunk is not None)
                    chunk, once, twice = at, a, b
                else:
                    once, twice = once | a, twice | b | (once & a)
            yield pa.record_batch({"chunk": pa.array([c for c, _ in done], pa.int64()), "twice": pa.array([t.tobytes() for _, t in done], pa.binary())})
        if chunk is not None:
            yield pa.record_batch({"chunk": pa.array([chunk], pa.int64()), "twice": pa.array([twice.tobytes()], pa.binary())})

    counted = digests.select(*NODE).mapInArrow(count, "chunk bigint, once binary, twice binary")
    merged = counted.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(merge, "chunk bigint, twice binary")
    bits = np.zeros((SKETCH_ROWS * width // 8 // CHUNK_BYTES, CHUNK_BYTES), np.uint8)
    for row in merged.collect():  # of a fixed size
        bits[row["chunk"]] = np.frombuffer(row["twice"], np.uint8)
    return bits.reshape(SKETCH_ROWS, -1)


def screened(rows: DataFrame, repeats: np.ndarray, power: int) -> DataFrame:
    """Add ``alone`` and ``parent_alone``: whether the sketch proves a node, or its parent, to have one member."""

    def single(x: pa.Array, y: pa.Array, depth: np.ndarray) -> np.ndarray:
        at = _buckets(*(c.fill_null(0).to_numpy() for c in (x, y)), power)
        held = np.stack([repeats[row, i >> 3] >> (7 - (i & 7)).astype(np.uint8) & 1 for row, i in enumerate(at)])
        return (depth > 0) & ~held.all(axis=0)

    def screen(batches):
        for batch in batches:
            depth = batch.column("depth").to_numpy()
            for name, prefix, level in (("alone", "", depth), ("parent_alone", "parent_", depth - 1)):
                found = single(*(batch.column(prefix + c) for c in NODE), level)
                batch = batch.append_column(name, pa.array(found))
            yield batch

    schema = ", ".join(f"{c} bigint" for c in rows.columns) + ", alone boolean, parent_alone boolean"
    return rows.mapInArrow(screen, schema)


def with_parents(children: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the smallest member of the parent. Parents of very many children are broadcast, being few."""
    parents = nodes.select(*(F.col(c).alias(f"parent_{c}") for c in NODE), F.col("conv_id").alias("parent_conv_id"), "n_convs")
    limit = (nodes.agg(F.sum("n_convs")).first()[0] or 0) / HOT_SHARE
    key = [f"parent_{c}" for c in NODE]
    hot = parents.where(F.col("n_convs") > limit).select(*key, F.col("parent_conv_id").alias("hot"))
    found = children.join(F.broadcast(hot), key, "left")
    others = parents.where(F.col("n_convs") <= limit).drop("n_convs")
    others = found.where("hot IS NULL").drop("hot").join(others, key, "left")
    return found.where("hot IS NOT NULL").withColumnRenamed("hot", "parent_conv_id").unionByName(others)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, sketch_power: int = SKETCH_POWER) -> Trie:
    """The trie of all conversations.

    ``turns`` has ``conv_id`` (bigint), ``turn`` (a number), ``role`` and
    ``text``; other columns are ignored. Turns follow by number, null first;
    those with equal numbers in an order that depends on their content alone,
    and each counts. A null role or text is an empty one. ``conversations`` may
    name more conversations (``conv_id``) that have no turn. Without any
    conversation there is no node, not even the root.
    """
    rows = prefixes(turns, conversations)
    repeats = sketch_repeats(rows.where("depth > 0"), sketch_power)
    rows = stored(screened(rows, repeats, sketch_power), "screened")
    alone, shared = rows.where("alone"), rows.where("NOT alone")

    nodes = shared.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        *(F.first(c).alias(c) for c in ("depth", "parent_x", "parent_y", "bytes")),
        F.count("*").alias("n_convs"),
        F.sum("ends").alias("n_ends"),
        F.min("parent_alone").alias("parent_alone"),
    )
    nodes = stored(nodes, "nodes")

    # What each node adds to those above it, entered once, at its smallest member.
    added = {"leaves": (F.col("n_convs") == F.col("n_ends")).cast("bigint"), "saved": (F.col("n_convs") - 1) * F.col("bytes")}
    nothing = {c: F.lit(0).cast("bigint") for c in added}
    no_node = {c: F.lit(None).cast("bigint") for c in NODE}
    place = ["conv_id", "depth", *NODE, *added]
    entries = (
        shared.withColumns(nothing)
        .select(place)
        .unionByName(nodes.withColumns(added | no_node).select(place))
        .unionByName(alone.where("ends = 1").withColumns(nothing | {"leaves": F.lit(1).cast("bigint")} | no_node).select(place))
    )
    from_here = Window.partitionBy("conv_id").orderBy(F.desc("depth"))  # with all entries of the same depth
    below = entries.select(*NODE, *(F.sum(c).over(from_here).alias(c) for c in added)).where("x IS NOT NULL")

    heads = alone.where("NOT parent_alone")
    children = nodes.where("depth > 0").select("parent_x", "parent_y").unionByName(heads.select("parent_x", "parent_y"))
    children = children.select(F.col("parent_x").alias("x"), F.col("parent_y").alias("y"), F.lit(1).cast("bigint").alias("children"))
    sums = below.withColumn("children", F.lit(0).cast("bigint")).unionByName(children.withColumns(nothing)).groupBy(*NODE)
    sums = sums.agg(F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))

    # A tail: every node of it has one member, at most one child and one leaf below.
    tail = {
        "n_convs": F.lit(1).cast("bigint"),
        "n_ends": F.col("ends"),
        "n_children": 1 - F.col("ends"),
        "n_leaves": F.lit(1).cast("bigint"),
        "saved_bytes": F.lit(0).cast("bigint"),
    }
    tails = alone.withColumns(tail)
    columns = [*NODE, "conv_id", "depth", "parent_conv_id", *tail]
    looked_up = ["conv_id", "depth", *NODE, "parent_x", "parent_y", "parent_alone", *tail]
    linked = with_parents(
        nodes.join(sums, NODE).select(looked_up).unionByName(tails.where("NOT parent_alone").select(looked_up)), nodes
    )
    only_member = F.when(F.col("parent_alone"), F.col("conv_id"))
    linked = linked.withColumn("parent_conv_id", F.coalesce(only_member, "parent_conv_id"))
    inner = tails.where("parent_alone").withColumn("parent_conv_id", F.col("conv_id"))
    return Trie(
        nodes=linked.select(columns).unionByName(inner.select(columns)),
        ends=shared.where("ends = 1").select(*NODE, "conv_id"),
    )


def with_end_digests(trie: Trie) -> DataFrame:
    """The nodes with ``ends_sha256``, the hash of the ascending, comma-joined ids of conversations that end there.

    Equal digests show that two tries group conversations alike. Ids are joined
    in short lists first; a node's lists are then hashed one after the other.
    """
    block = F.floor(F.col("conv_id") / LISTED)
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string"))
    lists = trie.ends.groupBy(*NODE, block.alias("block")).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches):
        key, state = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if (x, y) != key:
                    done += [(*key, state.hexdigest())] if key else []
                    key, state = (x, y), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield rows(done)
        yield rows([(*key, state.hexdigest())] if key else [])

    def rows(found):
        kinds = {"x": pa.int64(), "y": pa.int64(), "listed": pa.string()}
        return pa.record_batch({c: pa.array([f[i] for f in found], kind) for i, (c, kind) in enumerate(kinds.items())})

    digests = lists.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInArrow(digest, "x bigint, y bigint, listed string")
    own = F.when((F.col("n_ends") == 1) & (F.col("n_convs") == 1), F.sha2(F.col("conv_id").cast("string"), 256))
    several = trie.nodes.where("n_ends > 0 AND n_convs > 1").join(digests, NODE, "left").withColumnRenamed("listed", "ends_sha256")
    others = trie.nodes.where("n_ends = 0 OR n_convs = 1").withColumn("ends_sha256", F.coalesce(own, F.sha2(F.lit(""), 256)))
    return several.unionByName(others)
