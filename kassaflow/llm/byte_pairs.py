"""Byte-level byte-pair encoding and decoding by a table of merge ranks.

A text is split into pre-tokens by a pattern, and each pre-token is merged on
its own: of all neighbouring parts whose union is in the table, the pair with
the lowest rank, and of equal ones the leftmost, is joined until none is left.

The pairs wait in a queue made for ranks, which are small integers. Every rank
has a bucket of positions; a bitmap marks the ranks with a bucket, and a bitmap
above it the words of the first that are not empty, so the lowest rank is found
with two find-first-set steps. The parts form a doubly linked list over the
bytes. A merge does not search for the pairs it makes void: they are skipped
when their turn comes. A pre-token of n bytes therefore takes about n steps,
however long it is.
"""

from __future__ import annotations

import base64
from array import array
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from kassaflow.llm.words import text_slices

#: How the rank files that this module is made for split a text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ranks that one word of the lower bitmap marks, as a power of two.
WORD_SHIFT = 8
WORD_MASK = (1 << WORD_SHIFT) - 1
BITS = [1 << i for i in range(1 << WORD_SHIFT)]
#: Pre-tokens of up to this many characters are remembered, and so many of them at a time.
REMEMBERED_CHARS = 32
REMEMBERED = 600_000


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """The merge ranks of a file with a base64 token and its rank on each line."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Ids of one pre-token. Every single byte must have a rank."""
    if token in ranks:
        return (ranks[token],)
    size, rank_of = len(token), ranks.get
    # A part is known by its first byte: where the next and the previous one
    # begin, and the rank of its union with the next one, if that has any.
    after, before = list(range(1, size + 2)), list(range(-1, size))
    pair = [rank_of(token[i : i + 2]) for i in range(size - 1)] + [None, None]
    buckets: dict[int, list[int]] = {}
    marked: dict[int, int] = {}
    words = 0
    new = enumerate(pair)
    while True:
        for left, rank in new:
            if rank is None:
                continue
            if rank in buckets:
                heappush(buckets[rank], left)
                continue
            buckets[rank] = [left]
            word = rank >> WORD_SHIFT
            if word in marked:
                marked[word] |= BITS[rank & WORD_MASK]
            else:
                marked[word] = BITS[rank & WORD_MASK]
                words |= 1 << word
        while words:
            word = (words & -words).bit_length() - 1
            bits = marked[word]
            rank = (word << WORD_SHIFT) + (bits & -bits).bit_length() - 1
            left = heappop(buckets[rank])
            if not buckets[rank]:
                del buckets[rank]
                marked[word] = bits = bits & (bits - 1)
                if not bits:
                    del marked[word]
                    words &= words - 1
            if pair[left] == rank:
                break
        else:
            break
        middle, earlier = after[left], before[left]
        end = after[left] = after[middle]
        before[end] = left
        pair[middle] = None
        pair[left] = rank_of(token[left : after[end]]) if end < size else None
        new = [(left, pair[left])]
        if left:
            pair[earlier] = rank_of(token[earlier:end])
            new.append((earlier, pair[earlier]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[token[start : after[start]]])
        start = after[start]
    return tuple(ids)


class Encoder(dict):
    """Ids by pre-token, as the bytes of 32-bit integers, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        super().__init__()
        self.ranks, self.split = ranks, regex.compile(pattern).findall

    def __missing__(self, token: str) -> bytes:
        ids = array("i", merge(token.encode(), self.ranks)).tobytes()
        if len(token) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[token] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text))), np.int32)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text; a null or empty text has none.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Special tokens are not known here, so their names are ordinary text. Each
    row is encoded on its own, repeated rows included.
    """

    def encode(batches):
        encoder = Encoder(ranks, pattern)
        for batch in text_slices(batches):
            ids = [encoder.encode(text) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": lists})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``bytes``, the UTF-8 text behind ``ids``; null ids give null.

    ``encoded`` has ``doc_id`` (bigint) and ``ids``; other columns are dropped.
    An id that is not in the table is an error.
    """

    def decode(batches):
        pieces = {rank: token for token, rank in ranks.items()}
        for batch in batches:
            lists = (ids.values for ids in batch.column("ids"))
            texts = (None if ids is None else b"".join(map(pieces.__getitem__, ids.to_numpy().tolist())) for ids in lists)
            yield batch.append_column("bytes", pa.array(texts, pa.binary()))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, bytes binary")
