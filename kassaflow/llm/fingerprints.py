"""Fingerprints of documents that do not depend on the order of their paragraphs.

A text is taken as a multiset of its pieces: paragraphs, cut further at the
ends of sentences. Every piece is hashed to a wide vector, and the fingerprint
is the sum of these vectors, each lane modulo 2**48. So equal multisets have
equal fingerprints in any order, and a piece is added to or taken from a
document by adding or subtracting its vector, without reading the rest.

The first WHOLE lanes take a value from every piece and decide equality. The
others are layered: half of the pieces count in the first layer, a quarter in
the second and so on, each in one of CELLS lanes. Texts that share many pieces
agree in many of these lanes, whether they have ten pieces or ten thousand.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = 4
LAYERS = 12
CELLS = 3
LANES = WHOLE + LAYERS * CELLS
MODULUS_BITS = 48
MASK = (1 << MODULUS_BITS) - 1
PIECE_END = r"\n+|(?<=[.!?])\s+"


def _added(x: Column, y: Column) -> Column:
    return (x + y).bitwiseAND(F.lit(MASK))


def fingerprint(text: Column) -> Column:
    """The lanes of a text as ``array<bigint>``; a null or empty text has zeros only."""
    pieces = F.filter(F.split(F.coalesce(text, F.lit("")), PIECE_END), lambda p: p != "")
    hashes = F.transform(pieces, lambda p: F.xxhash64(p))
    zeros = F.array_repeat(F.lit(0).cast("bigint"), LANES)

    def add(sums: Column, piece: Column) -> Column:
        low = piece.bitwiseAND(F.lit(2**LAYERS // 2 - 1)).bitwiseOR(F.lit(2**LAYERS // 2))
        layer = F.bit_count(low.bitwiseAND(-low) - 1)
        cell = F.pmod(F.shiftrightunsigned(piece, 32), F.lit(CELLS))
        own_lane = WHOLE + layer * CELLS + cell
        value = lambda lane: F.xxhash64(piece, lane)
        return F.transform(
            sums, lambda x, lane: F.when((lane < WHOLE) | (lane == own_lane), _added(x, value(lane).bitwiseAND(F.lit(MASK)))).otherwise(x)
        )

    return F.aggregate(hashes, zeros, add)


def with_pieces(lanes: Column, more: Column) -> Column:
    """The fingerprint after the pieces behind ``more`` were inserted."""
    return F.zip_with(lanes, more, _added)


def without_pieces(lanes: Column, fewer: Column) -> Column:
    """The fingerprint after the pieces behind ``fewer`` were deleted."""
    return F.zip_with(lanes, fewer, lambda x, y: (x - y).bitwiseAND(F.lit(MASK)))


def as_text(lanes: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(lanes, lambda x: F.lpad(F.lower(F.hex(x)), MODULUS_BITS // 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, else the part of the layered lanes in use that agree."""
    layered = lambda x: F.slice(x, WHOLE + 1, LANES - WHOLE)
    pairs = F.filter(F.arrays_zip(layered(a).alias("a"), layered(b).alias("b")), lambda p: (p["a"] != 0) | (p["b"] != 0))
    agree = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(a == b, 1.0).otherwise(agree / F.greatest(F.size(pairs), F.lit(1)))
