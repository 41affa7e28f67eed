"""Passages that repeat across documents, by a sparse suffix array.

A full suffix array of a corpus is many times its size. This one keeps only
the suffixes that start at content-selected positions: in every window of
``passage_words`` words, the run of ANCHOR_WORDS words with the smallest hash.
Two copies of a passage select the same positions, wherever they stand. Only
suffixes whose anchor occurs elsewhere are sorted; each is compared with the
nearest suffixes of earlier documents in the order of what follows and in the
order of what precedes, and with the earliest suffix of its anchor. The match is extended word by word to
the right and to the left. The best match on one side need not be the best on
both together: where more may be found than these neighbours show, all passages
around the anchor are looked up by their hashes. An extension stops where the next selected suffix
takes over, so the spans found from all suffixes of a passage together cover it
whole.

The sorted suffixes are cut into ranges of about RANGE_ROWS rows at sampled
anchors. An anchor found in a large part of all documents would fill whole
ranges. Its suffixes are not sorted: those that share half of the words around
the anchor with another document have the hashes of all their passages looked
up, so no task sees the whole group and no match depends on a range.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassaflow.llm.storage import stored
from kassaflow.llm.words import BASE, mixed, shingled, text_slices, words_of

PASSAGE_WORDS = 50
ANCHOR_WORDS = 20
RANGE_ROWS = 100_000
SAMPLES_PER_RANGE = 32
BLANKS = " \t\n\v\f\r"
WORD = re.compile(f"[^{BLANKS}]+")

_SUFFIX = "anchor bigint, after binary, before binary, id bigint, position bigint"


def selected_positions(hashes: np.ndarray, first: np.ndarray, passage_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of anchors, and their hashes, for the words of a slice of texts.

    A text shorter than a passage has none. Of equal hashes in a window the
    first one is selected.
    """
    window = passage_words - ANCHOR_WORDS + 1
    if len(hashes) < passage_words:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    anchors = shingled(hashes, ANCHOR_WORDS)
    least = np.lib.stride_tricks.sliding_window_view(anchors, window).argmin(axis=1)
    start = np.arange(len(least))
    text = np.searchsorted(first, start, side="right") - 1
    within = start + passage_words <= first[text + 1]
    found = np.unique((start + least)[within])
    return found, anchors[found]


def anchors_of(docs: DataFrame, passage_words: int) -> DataFrame:
    def select(batches):
        for batch in text_slices(batches):
            words = words_of(batch.column("text"))
            found, anchor = selected_positions(words.hashes, words.first, passage_words)
            text = np.searchsorted(words.first, found, side="right") - 1
            ids = batch.column("id").take(pa.array(text))
            yield pa.record_batch({"anchor": anchor.view(np.int64), "id": ids, "position": found - words.first[text]})

    return docs.mapInArrow(select, "anchor bigint, id bigint, position bigint")


def suffixes_at(docs: DataFrame, passage_words: int) -> DataFrame:
    """The suffixes at ``positions`` of each text, as far as an extension can reach to either side.

    Context words are kept as 16 bits of their hash, nearest first, padded with
    zeros past the ends of the text.
    """
    reach = passage_words - ANCHOR_WORDS
    steps = np.arange(reach)

    def cut(batches):
        for batch in text_slices(batches):
            words = words_of(batch.column("text"))
            lists = batch.column("positions")
            counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(len(counts)), counts)
            position = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
            begin, end = words.first[text][:, None], words.first[text + 1][:, None]
            at = begin + position[:, None]
            short = np.append((words.hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1), np.uint16(0))
            after, before = at + ANCHOR_WORDS + steps, at - 1 - steps
            anchor = shingled(words.hashes, ANCHOR_WORDS)[at[:, 0]] if len(at) else np.empty(0, np.uint64)
            wide = pa.binary(2 * reach)
            yield pa.record_batch(
                {
                    "anchor": anchor.view(np.int64),
                    "after": _packed(short[np.where(after < end, after, -1)], wide),
                    "before": _packed(short[np.where(before >= begin, before, -1)], wide),
                    "id": batch.column("id").take(pa.array(text)),
                    "position": position,
                }
            )

    return docs.mapInArrow(cut, _SUFFIX)


def _packed(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    data = np.ascontiguousarray(rows.astype(">u2"))
    return pa.FixedSizeBinaryArray.from_buffers(kind, len(rows), [None, pa.py_buffer(data)]).cast(pa.binary())


def _matching(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Number of leading words that the rows of x and y have in common."""
    differs = np.column_stack([(x != y) | (x == 0), np.ones(len(x), bool)])
    return differs.argmax(axis=1)


def _earlier(order: np.ndarray, anchor: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row the last one before it in ``order`` with its anchor and a smaller id, or else itself.

    No other row before it with a smaller id has more in common with it on the side that ``order`` sorts by.
    """
    found = np.arange(len(order))
    waiting: list[tuple[int, int, int]] = []
    for row, own, age in zip(order.tolist(), anchor[order].tolist(), ids[order].tolist()):
        while waiting and (waiting[-1][2] >= age or waiting[-1][1] != own):
            waiting.pop()
        if waiting:
            found[row] = waiting[-1][0]
        waiting.append((row, own, age))
    return found


def _hashes(side: np.ndarray) -> np.ndarray:
    """In column n, the hash of the first n words of each row."""
    powers = np.cumprod(np.full(side.shape[1], BASE, np.uint64))
    sums = np.zeros((len(side), side.shape[1] + 1), np.uint64)
    np.cumsum(mixed(side.astype(np.uint64)) * powers, axis=1, out=sums[:, 1:])
    return mixed(sums)


def _same_passages(anchor: np.ndarray, ids: np.ndarray, after: np.ndarray, before: np.ndarray):
    """For each number of words before the anchor: the rows whose passage a smaller id has too, and the smallest such id."""
    reach = after.shape[1]
    right, left = _hashes(after), _hashes(before)
    for n in range(reach + 1):
        whole = np.ones(len(ids), bool)
        if n:
            whole &= before[:, n - 1] > 0
        if n < reach:
            whole &= after[:, reach - n - 1] > 0
        rows = np.flatnonzero(whole)
        key = mixed(left[rows, n] + anchor[rows].view(np.uint64)) + right[rows, reach - n]
        order = np.lexsort((ids[rows], key))
        rows, key = rows[order], key[order]
        new = np.append(True, key[1:] != key[:-1])[: len(key)]
        first = ids[rows[new]][np.cumsum(new) - 1]
        later = ids[rows] > first
        yield n, rows[later], first[later]


def repeats_in(range_: pa.Table, passage_words: int) -> pa.RecordBatch:
    """Spans of a sorted range that an earlier document has too."""
    columns = {c: range_.column(c).to_numpy() for c in ("anchor", "id", "position")}
    reach = passage_words - ANCHOR_WORDS
    after, before = (b"".join(range_.column(c).to_pylist()) for c in ("after", "before"))
    sides = [np.frombuffer(side, dtype=">u2").reshape(-1, reach) for side in (after, before)]
    anchor, ids, n = columns["anchor"], columns["id"], len(range_)
    group = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    sizes = np.diff(np.append(group, n))
    earliest = np.lexsort((columns["position"], ids, anchor))[group]
    neighbours = [np.repeat(earliest, sizes)]
    by_left = np.lexsort((np.frombuffer(before, dtype=f"S{2 * reach}"), anchor))
    for order in (np.arange(n), by_left):
        neighbours += [_earlier(order, anchor, ids), _earlier(order[::-1], anchor, ids)]
    begin, end = columns["position"].copy(), columns["position"].copy()
    source = ids.copy()
    most_right, most_left = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for other in neighbours:
        mine = np.flatnonzero((anchor[other] == anchor) & (ids[other] < ids))
        theirs = other[mine]
        right, left = (_matching(side[mine], side[theirs]) for side in sides)
        most_right[mine], most_left[mine] = np.maximum(most_right[mine], right), np.maximum(most_left[mine], left)
        enough = left + ANCHOR_WORDS + right >= passage_words
        mine, theirs, left, right = mine[enough], theirs[enough], left[enough], right[enough]
        begin[mine] = np.minimum(begin[mine], columns["position"][mine] - left)
        end[mine] = np.maximum(end[mine], columns["position"][mine] + ANCHOR_WORDS + right)
        source[mine] = np.minimum(source[mine], ids[theirs])
    wider = (begin > columns["position"] - most_left) | (end < columns["position"] + ANCHOR_WORDS + most_right)
    open_ = np.logical_or.reduceat(wider & (most_left + most_right >= reach), group) if n else np.empty(0, bool)
    rows = np.flatnonzero(np.repeat(open_, sizes))
    if len(rows):
        for before_anchor, same, first in _same_passages(anchor[rows], ids[rows], *(side[rows] for side in sides)):
            same = rows[same]
            start = columns["position"][same] - before_anchor
            begin[same] = np.minimum(begin[same], start)
            end[same] = np.maximum(end[same], start + passage_words)
            source[same] = np.minimum(source[same], first)
    found = np.flatnonzero(end > begin)
    return pa.record_batch({"id": ids[found], "begin": begin[found], "end": end[found], "source": source[found]})


def _range_bounds(suffixes: DataFrame) -> tuple[list[int], list[int]]:
    """Sampled anchors that cut the suffixes into ranges, and the anchors that would fill whole ranges."""
    count = suffixes.count()
    ranges = max(1, round(count / RANGE_ROWS))
    if ranges == 1:
        return [], []
    sample = suffixes.select("anchor").sample(min(1.0, ranges * SAMPLES_PER_RANGE / count), seed=7)
    keys = sorted(r[0] for r in sample.collect())
    bounds = [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []
    return sorted(set(bounds)), sorted({a for a, b in zip(bounds, bounds[1:]) if a == b})


def repeats_of_frequent(suffixes: DataFrame, passage_words: int) -> DataFrame:
    """Spans around frequent anchors that an earlier document has too, by the hashes of whole passages."""
    reach = passage_words - ANCHOR_WORDS
    half = reach // 2

    def words(side: str, n: Column | int) -> Column:
        return F.substring(side, F.lit(1), 2 * (n if isinstance(n, Column) else F.lit(n)))

    # A passage has at least half of its other words before the anchor, or at least half after it.
    sides = {"before": (half, reach), "after": (0, half - 1)}
    found = []
    for side, (low, high) in sides.items():
        if low > high:
            continue
        keyed = suffixes.withColumn("half", F.xxhash64("anchor", words(side, half)))
        shared = keyed.groupBy("half").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
        keyed = keyed.join(stored(shared.select("half"), "halves"), "half")
        n = F.col("n")
        left, right = words("before", n), words("after", reach - n)
        none = F.lit(b"\0\0")
        passages = (
            keyed.withColumn("n", F.explode(F.sequence(F.lit(low), F.lit(high))))
            .where(~left.endswith(none) & ~right.endswith(none))
            .select("id", (F.col("position") - n).alias("begin"), F.xxhash64("anchor", "n", left, right).alias("passage"))
        )
        passages = stored(passages, "passages")
        first = passages.groupBy("passage").agg(F.min("id").alias("source"), F.max("id").alias("last"))
        first = stored(first.where("source < last").select("passage", "source"), "first")
        found.append(passages.join(first, "passage").where("source < id"))
    return reduce(DataFrame.unionByName, found).select("id", "begin", (F.col("begin") + passage_words).alias("end"), "source")


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of at least ``passage_words`` words that a document with a smaller id has as well.

    ``docs`` has ``doc_id`` (bigint, unique) and ``text``; other columns are
    ignored. Returns one row for each passage: ``doc_id``, ``first_word`` (0 is
    the first word of the text), ``n_words`` and ``source_id``, the smallest
    document it was found in. Passages that touch are given as one. A document
    without such a passage has no row, so null, empty and short texts have none.
    Repeats within one document do not count.
    """
    docs = docs.select(F.col("doc_id").alias("id"), "text")
    anchors = stored(anchors_of(docs, passage_words), "anchors")
    # Written first, so that the join can divide the rows of a frequent anchor.
    repeated = stored(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated")
    positions = anchors.join(repeated, "anchor").groupBy("id").agg(F.sort_array(F.collect_list("position")).alias("positions"))
    suffixes = stored(suffixes_at(docs.join(positions, "id"), passage_words), "suffixes")

    def compare(batches):
        rest = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            rest = part if rest is None else pa.concat_tables([rest, part])
            places = rest.column("range").to_numpy()
            ends = np.flatnonzero(places[1:] != places[:-1]) + 1
            begin = 0
            for end in ends:
                yield repeats_in(rest.slice(begin, end - begin), passage_words)
                begin = end
            rest = rest.slice(begin)
        if rest is not None and len(rest):
            yield repeats_in(rest, passage_words)

    bounds, frequent = _range_bounds(suffixes)

    def place(batches):
        for batch in batches:
            places = np.searchsorted(np.array(bounds, np.int64), batch.column("anchor").to_numpy(), side="right")
            yield batch.append_column("range", pa.array(places, pa.int32()))

    often = F.col("anchor").isin(frequent)
    spans = (
        suffixes.where(~often)
        .mapInArrow(place, f"{_SUFFIX}, range int")
        .repartition("range")
        .sortWithinPartitions("range", "anchor", "after", "before", "id", "position")
        .mapInArrow(compare, "id bigint, begin bigint, end bigint, source bigint")
    )
    if frequent:
        spans = spans.unionByName(repeats_of_frequent(suffixes.where(often), passage_words))
    return _merged(spans)


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages cut out of ``text``; all columns and all other texts stay as they are.

    ``passages`` has ``doc_id``, ``first_word`` and ``n_words`` and names no word twice.
    A text that consists of such passages only becomes empty.
    """
    spans = F.sort_array(F.collect_list(F.struct("first_word", "n_words")))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, cuts):
            if own is not None:
                words = [m.span() for m in WORD.finditer(text)]
                for span in reversed(own):
                    last = span["first_word"] + span["n_words"] - 1
                    text = text[: words[span["first_word"]][0]] + text[words[last][1] :].lstrip(BLANKS)
            out.append(text)
        return pd.Series(out, dtype=object)

    held = passages.groupBy("doc_id").agg(spans.alias("cuts"))
    joined = docs.select(F.struct("*").alias("doc")).join(held, F.col("doc.doc_id") == F.col("doc_id"), "left")
    whole = F.col("doc.text")
    text = F.when(F.col("cuts").isNull(), whole).otherwise(cut(F.when(F.col("cuts").isNotNull(), whole), "cuts"))
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns))


def _merged(spans: DataFrame) -> DataFrame:
    """Join the overlapping and touching spans of each document."""
    joined = F.aggregate(
        F.sort_array(F.collect_list(F.struct("begin", "end", "source"))),
        F.array().cast("array<struct<begin:bigint,end:bigint,source:bigint>>"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["begin"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(
                    F.struct(
                        F.element_at(done, -1)["begin"].alias("begin"),
                        F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end"),
                        F.least(F.element_at(done, -1)["source"], x["source"]).alias("source"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(x))),
    )
    return (
        spans.groupBy("id")
        .agg(joined.alias("spans"))
        .select(F.col("id").alias("doc_id"), F.inline("spans"))
        .select(
            "doc_id",
            F.col("begin").alias("first_word"),
            (F.col("end") - F.col("begin")).alias("n_words"),
            F.col("source").alias("source_id"),
        )
    )
