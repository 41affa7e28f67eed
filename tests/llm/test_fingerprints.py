import random

from pyspark.sql import functions as F

from kassaflow.llm.fingerprints import LANES, as_text, fingerprint, likeness, with_pieces, without_pieces


def lanes(documents, texts):
    rows = documents(texts).select("doc_id", fingerprint(F.col("text")).alias("lanes")).collect()
    return {r["doc_id"]: r["lanes"] for r in rows}


def test_order_does_not_matter_but_number_does(documents):
    out = lanes(documents, ["one.\ntwo\nthree", "three\n\none.\ntwo", "two\none. three", "one.\ntwo\nthree\ntwo", None, ""])
    assert out[0] == out[1] == out[2] != out[3]
    assert out[4] == out[5] == [0] * LANES


def test_pieces_are_inserted_and_deleted_without_the_text(spark, documents):
    docs = documents(["a\nb\nc\nc", "a\nb\nc", "c"]).select(fingerprint(F.col("text")).alias("l"), "doc_id")
    whole, part, piece = (docs.where(f"doc_id = {i}").select(F.col("l").alias(n)) for i, n in enumerate("wpx"))
    row = whole.crossJoin(part).crossJoin(piece).select(
        with_pieces(F.col("p"), F.col("x")) == F.col("w"), without_pieces(F.col("w"), F.col("x")) == F.col("p")
    )
    assert tuple(row.first()) == (True, True)


def test_likeness_follows_the_shared_part(spark, documents):
    rng = random.Random(2)
    pieces = [f"piece {rng.random()}" for _ in range(4000)]
    for n in (20, 200, 2000):
        texts = ["\n".join(pieces[a : a + n]) for a in (0, n // 20, n // 2, n)]
        docs = documents(texts).select("doc_id", fingerprint(F.col("text")).alias("l"))
        first = docs.where("doc_id = 0").select(F.col("l").alias("f"))
        rows = docs.crossJoin(first).orderBy("doc_id").select(likeness(F.col("l"), F.col("f"))).collect()
        same, near, half, none = (r[0] for r in rows)
        assert same == 1 > near > half > none == 0


def test_text_form_and_long_text(documents):
    rows = documents(["x" * 1_000_000, "y. " * 50_000]).select(as_text(fingerprint(F.col("text")))).collect()
    assert all(len(r[0]) == 12 * LANES and int(r[0], 16) for r in rows)
