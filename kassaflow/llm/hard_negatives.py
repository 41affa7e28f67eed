"""Hard negatives: rows of another label that score almost as high as the right ones.

Anchors that point in similar directions form a cluster. Of every block of
candidates, a cluster has one list, sorted by an upper bound of the score: the
candidate's length times the cosine of its angle to the centre, less the angle
of the farthest member. Each member walks that list and stops as soon as the
bound rules out that anything better follows. The best rows of one block are
kept for the next, so later walks are short.

Scores are inner products of vectors whose components are rounded down to
multiples of 1 / SCALE, counted in those, so they are whole numbers and do not
depend on the order of summation.

Anchors are dealt into groups that fit in memory, and candidates into slabs.
Every slab meets every group in a task of its own, which reads its candidates
batch by batch and gives back the best rows of each anchor only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassaflow.llm.storage import stored

SCALE = 256
#: Centres of anchor clusters, and the anchors that they are fitted on at most.
CLUSTERS = 64
SAMPLE = 8192
#: Anchors that share a list at most. More of them around one centre have several lists.
MEMBERS = 256
#: Anchors that one task holds.
GROUP_ANCHORS = 1 << 17
#: Slabs of candidates, and one more for each so many of them.
SLABS = 32
SLAB_ROWS = 1 << 20
#: Candidates at the start of a list that are scored together; later steps are longer.
FIRST_STEP, LONGEST_STEP = 64, 2048
#: Room for rounding in a bound, as a part of the product of both lengths.
SLACK = 1e-6


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors in whole multiples of 1 / SCALE, cut or filled up with zeros to ``width``."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    out[row[column < width], column[column < width]] = flat[column < width]
    return out


def _directions(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(rows, axis=1)
    return rows / np.where(lengths > 0, lengths, 1)[:, None], lengths


def fit_centres(anchors: DataFrame) -> np.ndarray:
    """Directions of CLUSTERS centres at most, fitted on SAMPLE anchors by k-means."""
    width = anchors.agg(F.max(F.size("vector"))).first()[0] or 0
    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().column("vector")
    rows = _directions(_matrix(sample.combine_chunks(), width))[0] if len(sample) else np.zeros((1, width))
    centres = np.unique(rows, axis=0)
    centres = np.random.default_rng(1).permutation(centres)[:CLUSTERS]
    for _ in range(8):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(np.any(sums, axis=1)[:, None], _directions(sums)[0], centres)
    return centres


class _Cluster:
    """Anchors that share a list, and the best rows that each of their wants has met so far.

    A want is a positive with its score, or nothing when positives are looked for.
    """

    def __init__(self, anchors: pa.Table, rows: np.ndarray, angles: np.ndarray, k: int, share: tuple[int, int] | None):
        self.ids, self.labels = (anchors.column(c).to_numpy() for c in ("id", "label"))
        self.rows, self.lengths = rows, np.linalg.norm(rows, axis=1)
        self.radius, self.k, self.share = angles.max(), k, share
        wants = anchors.column("wants").combine_chunks()
        self.anchor = np.repeat(np.arange(len(anchors)), pc.list_value_length(wants).to_numpy(zero_copy_only=False))
        self.positive, self.score = (wants.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("positive", "score"))
        low, high = share or (-np.inf, np.inf)
        self.low, self.high = (self.score * x if share else np.full(len(self.score), x) for x in (low, high))
        self.least = np.full(len(self.anchor), -np.inf)
        self.best = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))

    def walk(self, rows: np.ndarray, lengths: np.ndarray, angles: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        bound = lengths * np.cos(np.maximum(0, angles - self.radius)) + SLACK * lengths
        order = np.argsort(-bound)
        begin, step = 0, FIRST_STEP
        while begin < len(order):
            reach = self.lengths[self.anchor] * bound[order[begin]]
            walking = np.flatnonzero((self.least <= reach) & (self.low <= 100 * reach))
            if not len(walking):
                return
            listed = order[begin : begin + step]
            members, member = np.unique(self.anchor[walking], return_inverse=True)
            scores = self.rows[members] @ rows[listed].T
            same = self.labels[members][:, None] == labels[listed]
            fits = same & (self.ids[members][:, None] != ids[listed]) if self.share is None else ~same
            scores = np.where(fits, scores, -np.inf)[member]
            hits = scores >= np.maximum(self.least[walking], -1e300)[:, None]
            hits &= (100 * scores >= self.low[walking][:, None]) & (100 * scores <= self.high[walking][:, None])
            want, at = np.nonzero(hits)
            if len(want):
                self._keep(walking[want], scores[want, at], ids[listed][at])
            begin, step = begin + step, min(2 * step, LONGEST_STEP)

    def _keep(self, want: np.ndarray, score: np.ndarray, found: np.ndarray) -> None:
        want, score, found = (np.concatenate(x) for x in zip(self.best, (want, score, found)))
        order = np.lexsort((found, -score, want))
        want, score, found = want[order], score[order], found[order]
        rank = np.arange(len(want)) - np.searchsorted(want, want)
        self.least[want[rank == self.k - 1]] = score[rank == self.k - 1]
        self.best = tuple(x[rank < self.k] for x in (want, score, found))

    def found(self) -> pa.RecordBatch:
        want, score, found = self.best
        return pa.record_batch(
            {
                "anchor_id": self.ids[self.anchor[want]],
                "positive_id": self.positive[want],
                "positive_score": self.score[want],
                "found_id": found,
                "found_score": score.astype(np.int64),
            }
        )


def _clusters(anchors: pa.Table, centres: np.ndarray, k: int, share: tuple[int, int] | None) -> list[tuple[int, _Cluster]]:
    rows = _matrix(anchors.column("vector").combine_chunks(), centres.shape[1])
    cosines = np.clip(_directions(rows)[0] @ centres.T, -1, 1)
    nearest = np.argmax(cosines, axis=1)
    # A zero vector scores 0 with every row, wherever the list ends.
    angles = np.where(rows.any(axis=1), np.arccos(cosines.max(axis=1)), 0)
    out = []
    for c in np.unique(nearest):
        own = np.flatnonzero(nearest == c)
        own = own[np.argsort(angles[own], kind="stable")]
        for part in np.split(own, range(MEMBERS, len(own), MEMBERS)):
            out.append((c, _Cluster(anchors.take(pa.array(part)), rows[part], angles[part], k, share)))
    return out


def best_rows(
    anchors: DataFrame, rows: DataFrame, centres: np.ndarray, k: int, share: tuple[int, int] | None = None
) -> DataFrame:
    """The ``k`` best rows for each want of each anchor, by score and then by id, with their ``rank``.

    Without ``share`` these are other rows of the anchor's label. With it, they
    have another label and between ``share[0]`` and ``share[1]`` hundredths of the
    want's score.
    """
    groups = -(-anchors.count() // GROUP_ANCHORS) or 1
    slabs = SLABS + rows.count() // SLAB_ROWS
    own = F.xxhash64("id", F.lit(1))
    kinds = {"group": groups, "slab": slabs}
    one = {c: F.pmod(own, F.lit(n)).cast("int").alias(c) for c, n in kinds.items()}
    every = {c: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(c) for c, n in kinds.items()}
    held = anchors.select("*", one["group"], every["slab"]).withColumn("read", F.lit(0))
    read = rows.select("*", every["group"], one["slab"]).withColumn("read", F.lit(1))
    cells = held.unionByName(read, allowMissingColumns=True)
    cells = cells.withColumn("cell", F.col("group").cast("bigint") * slabs + F.col("slab")).drop("group", "slab")

    def search(batches):
        cell, waiting, clusters = None, [], []
        for batch in batches:
            keys = 2 * batch.column("cell").to_numpy() + batch.column("read").to_numpy()
            edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            for begin, end in zip(edges[:-1], edges[1:]):
                part = batch.slice(begin, end - begin)
                if keys[begin] // 2 != cell:
                    yield from (c.found() for _, c in clusters)
                    cell, waiting, clusters = keys[begin] // 2, [], []
                if keys[begin] % 2 == 0:
                    waiting.append(part)
                    continue
                if waiting:
                    clusters, waiting = _clusters(pa.Table.from_batches(waiting), centres, k, share), []
                if not clusters:
                    continue
                vectors = _matrix(part.column("vector"), centres.shape[1])
                unit, lengths = _directions(vectors)
                angles = np.arccos(np.clip(unit @ centres.T, -1, 1))
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                for c, cluster in clusters:
                    cluster.walk(vectors, lengths, angles[:, c], ids, labels)
        yield from (c.found() for _, c in clusters)

    found = cells.repartition("cell").sortWithinPartitions("cell", "read").mapInArrow(
        search, "anchor_id bigint, positive_id bigint, positive_score bigint, found_id bigint, found_score bigint"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("found_score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90)
) -> DataFrame:
    """For anchors and their best rows of the same label, the best rows of another label.

    ``embeddings`` has ``vec_id`` (bigint, unique), ``embedding`` (array of
    numbers) and ``label`` (a whole number); other columns are ignored.
    ``is_anchor`` says of these three which rows are anchors. An anchor's
    positives are the ``positives`` other rows of its label with the highest
    scores. Returned are, for each of them, the ``negatives`` best rows of
    another label that reach between ``share[0]`` and ``share[1]`` hundredths of
    its score: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and
    both scores. All are returned if there are fewer.

    Equal scores are ranked by vec_id. Rows with a null label or vector, or
    with a null or non-finite component, take no part. A shorter vector counts
    as filled up with zeros. A positive with a negative score has no hard
    negatives. Scores are exact up to 2**53 / 100.
    """
    infinite = F.lit(float("inf"))
    unsound = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite))
    rows = embeddings.where(F.col("label").isNotNull() & ~unsound).select(
        F.col("vec_id").alias("id"), F.col("label").cast("bigint").alias("label"), F.col("embedding").alias("vector"), is_anchor.alias("is_anchor")
    )
    rows = stored(rows, "vectors")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    centres = fit_centres(anchors)
    want = F.struct(F.lit(0).cast("bigint").alias("positive"), F.lit(0).cast("bigint").alias("score"))
    nearest = best_rows(anchors.withColumn("wants", F.array(want)), rows, centres, positives)
    want = F.struct(F.col("found_id").alias("positive"), F.col("found_score").alias("score"))
    wants = nearest.where("found_score >= 0").groupBy("anchor_id").agg(F.collect_list(want).alias("wants"))
    wanting = stored(anchors.join(wants, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    return best_rows(wanting, rows, centres, negatives, share).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("found_score").alias("negative_score"),
    )
