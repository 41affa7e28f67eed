"""Near-duplicate vectors by the signs of random projections.

The side of a random hyperplane on which two vectors lie differs with a
probability of their angle over 180 degrees. A table takes so many hyperplanes
that a bucket, the vectors with equal signs, stays small however many vectors
there are; and there are so many tables that a pair at the wanted cosine
shares a bucket in one of them with probability RECALL (closer pairs more
surely). Within buckets all cosines are computed exactly. A large bucket is
cut into blocks, and every pair of blocks is a task of its own. Buckets give
back, for each vector, how many it is linked with and one vector to hang on,
never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.llm.components import connected_components
from kassaflow.llm.storage import stored

RECALL = 0.99
#: Vectors in an average bucket, and in a block of a large one. Every table needs a copy of the vectors; larger
#: buckets need fewer tables, and comparing a thousand vectors costs less than sending them again.
BUCKET_ROWS = 1024
BLOCK_ROWS = 2048


def tables_for(count: int, least_cosine: float) -> tuple[int, int]:
    """Hyperplanes of a table, and the number of tables."""
    planes = max(4, math.ceil(math.log2(max(count, 1) / BUCKET_ROWS)))
    met = (1 - math.acos(least_cosine) / math.pi) ** planes
    return min(planes, 62), math.ceil(math.log(1 - RECALL) / math.log(1 - met))


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sign_codes(vectors: DataFrame, planes: int, tables: int) -> DataFrame:
    """Add ``codes``, the bucket of each vector in every table. Vectors of different lengths never share one."""

    def sign(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch.column("vector"))
            for size in pc.unique(sizes).to_pylist():
                part = batch.filter(pc.equal(sizes, size))
                normals = np.random.default_rng(size).standard_normal((size, tables * planes))
                sides = (_matrix(part.column("vector")) @ normals > 0).reshape(len(part), tables, planes)
                codes = (sides << np.arange(planes)).sum(axis=2) ^ (size << 32)
                lists = pa.FixedSizeListArray.from_arrays(codes.ravel(), tables).cast(pa.list_(pa.int64()))
                yield part.append_column("codes", lists)

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(sign, f"id bigint, copies bigint, vector {kind}, codes array<bigint>")


def links_in(cell: pa.Table, least_cosine: float) -> pa.RecordBatch | None:
    """Links within a bucket, or between two blocks of it, that no earlier table has found."""
    table, low, high = (cell.column(c)[0].as_py() for c in ("table", "low", "high"))
    vectors = _matrix(cell.column("vector").combine_chunks())
    near = np.triu(vectors @ vectors.T >= least_cosine, 1)
    if low != high:
        block = cell.column("block").to_numpy()
        near &= block[:, None] != block
    a, b = np.nonzero(near)
    codes = cell.column("codes").combine_chunks().flatten().to_numpy().reshape(len(cell), -1)[:, :table]
    new = ~(codes[a] == codes[b]).any(axis=1)
    ids, copies = cell.column("id").to_numpy(), cell.column("copies").to_numpy()
    links = np.bincount(a[new], copies[b[new]], len(ids)) + np.bincount(b[new], copies[a[new]], len(ids))
    root = ids.copy()
    while len(a):
        least = np.minimum(root[a], root[b])
        if (root[a] == least).all() and (root[b] == least).all():
            break
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
    found = np.flatnonzero((links > 0) | (root != ids))
    return pa.record_batch({"id": ids[found], "links": links[found].astype(np.int64), "root": root[found]})


def near_embeddings(embeddings: DataFrame, least_cosine: float) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``least_cosine``.

    ``embeddings`` has ``vec_id`` (bigint, unique) and ``embedding`` (array of
    numbers); other columns are ignored. Returns for each vector ``vec_id``,
    ``n_links`` (other vectors it is linked with directly), ``component_id``
    (the smallest vec_id of its group) and ``kept`` (whether it is that one).
    Vectors that are null, empty or zero, or hold a null or a non-finite
    number, are linked with nothing. Cosines are exact, in double precision.
    Equal vectors are compared once and always linked.
    """
    vector = F.col("embedding")
    infinite = F.lit(float("inf"))
    sound = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite)) & F.exists(vector, lambda x: x != 0)
    embeddings = embeddings.select("vec_id", "embedding")
    valid = embeddings.where(sound)
    classes = valid.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = stored(classes.select("id", "copies", F.col("embedding").alias("vector")), "vectors")
    planes, tables = tables_for(classes.count(), least_cosine)
    coded = stored(sign_codes(classes, planes, tables), "codes")

    bucket = ["table", "code"]
    filled = coded.select(F.posexplode("codes").alias(*bucket)).groupBy(*bucket).count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    cells = (
        coded.select("*", F.posexplode("codes").alias(*bucket))
        .join(filled.select(*bucket, blocks.alias("blocks")), bucket)
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("id", "copies", "vector", "codes", *bucket, "low", "high", "block")
    )
    cell = [*bucket, "low", "high"]

    def compare(batches):
        rest = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            rest = part if rest is None else pa.concat_tables([rest, part])
            keys = np.column_stack([rest.column(c).to_numpy() for c in cell])
            begin = 0
            for end in np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1:
                yield links_in(rest.slice(begin, end - begin), least_cosine)
                begin = end
            rest = rest.slice(begin)
        if rest is not None and len(rest):
            yield links_in(rest, least_cosine)

    found = (
        cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(compare, "id bigint, links bigint, root bigint")
    )
    found = stored(found.groupBy("id", "root").agg(F.sum("links").alias("links")), "links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (
        classes.join(links, "id", "left")
        .join(components, "id", "left")
        .select(
            F.col("vector").alias("embedding"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return embeddings.join(groups, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
