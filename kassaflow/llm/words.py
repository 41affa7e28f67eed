"""Words and word shingles of whole Arrow text columns, hashed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All work is on the UTF-8 bytes of many texts at
once, so no Python object is made per word. Hashes are 64 bits wide; equality
of hashes stands for equality of the words behind them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
#: Texts are worked on in slices of about this many bytes, which bounds the
#: scratch memory at some 40 bytes for each; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse modulo 2**64, raised to 0 .. n - 1."""
    global _powers, _inverses
    if n > len(_powers):
        for name, factor in (("_powers", BASE), ("_inverses", pow(BASE, -1, 1 << 64))):
            row = np.full(n, factor, dtype=np.uint64)
            row[0] = 1
            globals()[name] = np.cumprod(row, dtype=np.uint64)
    return _powers, _inverses


@dataclass
class Words:
    """The words of a slice of texts, in order.

    ``first`` has one entry more than there are texts: the words of text i are
    ``first[i]`` up to ``first[i + 1]``. ``start`` and ``end`` are byte offsets
    within ``data``, the bytes of all texts of the slice; ``offset`` says where
    each text begins there.
    """

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    offset: np.ndarray
    data: np.ndarray


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about SLICE_BYTES of text; nulls become empty texts."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        batch = batch.set_column(batch.schema.get_field_index(column), column, texts)
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(texts):
            done = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def words_of(texts: pa.LargeStringArray, fold_case: bool = False) -> Words:
    """Split and hash the words of texts; with ``fold_case``, A-Z count as a-z."""
    _, offsets, data = texts.buffers()
    offset = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offset[0] : offset[-1]] if data is not None else np.empty(0, np.uint8)
    offset = offset - offset[0]
    n = len(data)
    word = ~_SPACE[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offset] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~word[:-1]
    after[:-1] |= ~word[1:]
    start = np.flatnonzero(word & before)
    end = np.flatnonzero(word & after) + 1
    powers, inverses = _powers_to(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold_case else _CODES)[data] * powers[:n], out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * inverses[start] + (end - start).astype(np.uint64))
    return Words(hashes, start, end, np.searchsorted(start, offset), offset, data)


def shingled(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words; of the whole sequence if it is shorter."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    n = len(hashes) - size + 1
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= np.uint64(BASE)
        out += hashes[i : i + n]
    return mixed(out)
