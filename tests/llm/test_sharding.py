import zlib

from kassaflow.llm import sharding as module
from kassaflow.llm.sharding import shard_by_size


def check(docs, texts, shards=8):
    rows = shard_by_size(docs, shards).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    slots, sizes = {}, dict.fromkeys(range(shards), 0)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        slots.setdefault(r["shard"], []).append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    return rows, sizes


def test_shards_are_of_equal_size_with_a_third_of_copies(documents, monkeypatch):
    monkeypatch.setattr(module, "RANGE_ROWS", 100)
    texts = ["the same text " * 5] * 700 + [f"text {i} " * (i % 40) for i in range(1400)] + [None, "", "ü" * 9000]
    rows, sizes = check(documents(texts), texts)
    assert max(sizes.values()) - min(sizes.values()) < 18_002
    of = {}
    for r in rows:
        of.setdefault(texts[r["doc_id"]] or "", set()).add(r["shard"])
    assert len(of["the same text " * 5]) > 1
    assert sum(len(own) > 1 for own in of.values()) <= 8


def test_small_groups_stay_together_beside_a_frequent_text(documents, monkeypatch):
    monkeypatch.setattr(module, "RANGES", 4)
    monkeypatch.setattr(module, "RANGE_ROWS", 100)
    texts = ["the same text " * 5] * 1000 + [f"text {i % 600} " * 5 for i in range(1800)] + [""] * 150
    rows, _ = check(documents(texts), texts)
    of = {}
    for r in rows:
        of.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert [text for text, own in of.items() if len(own) > 1] == ["the same text " * 5]


def test_few_and_no_documents(documents):
    check(documents(["a", None, "a"]), ["a", None, "a"])
    assert check(documents([]), [])[0] == []
