from collections import Counter, defaultdict

import pytest

from kassaflow.llm.packing import best_fit, pack, packed_texts


def test_tightest_compatible_bin_is_taken():
    #            a    b    c    a again: not with a  copy of c: not with c
    lengths, sources = [70, 60, 50, 30, 30], ["a", "b", "c", "a", "d"]
    assert best_fit(lengths, sources, [1, 2, 3, 4, 3], 100, per_source=1) == [0, 1, 2, 1, 0]
    assert best_fit(lengths, [None] * 5, [None] * 5, 100, per_source=1) == [0, 1, 2, 0, 1]


def test_every_character_is_packed_once(spark):
    rows = [(i, n, f"s{i % 3}", i % 40) for i, n in enumerate([0, 1, 99, 100, 101, 250, 1000] * 30)]
    rows += [(900, None, None, None), (901, 40, "hot", None)] + [(1000 + i, 5, "hot", 7) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, length bigint, source string, cluster bigint")
    pieces = pack(docs, 100, per_source=2).collect()
    parts, bins = defaultdict(list), defaultdict(list)
    for p in pieces:
        parts[p["doc_id"]].append((p["start"], p["length"]))
        bins[p["bin_id"]].append(p)
    for doc_id, length, *_ in rows:
        at = 0
        for start, size in sorted(parts[doc_id]):
            assert start == at
            at += size
        assert at == (length or 0)
    of = {r[0]: r for r in rows}
    for own in bins.values():
        assert sum(p["length"] for p in own) <= 100
        assert sorted(p["offset"] for p in own)[0] == 0
        docs_in = {p["doc_id"] for p in own}
        assert max(Counter(of[d][2] for d in docs_in if of[d][2]).values(), default=0) <= 2
        assert max(Counter(of[d][3] for d in docs_in if of[d][3] is not None).values(), default=0) <= 1


def test_texts_of_the_sequences(spark, documents):
    docs = documents(["abcdefghij", "xyz", None, "é😀"])
    measured = docs.selectExpr("doc_id", "length(text) AS length", "source", "NULL AS cluster")
    rows = packed_texts(pack(measured, 4), docs).collect()
    assert sorted("".join(r["texts"]) for r in rows) == sorted(["abcd", "efgh", "xyz", "ijé😀"])


def test_empty_table_and_wrong_capacity(documents):
    empty = documents([]).selectExpr("doc_id", "length(text) AS length", "source", "NULL AS cluster")
    assert pack(empty, 10).count() == 0
    with pytest.raises(ValueError):
        pack(empty, 0)
