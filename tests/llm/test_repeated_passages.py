import random

import pytest

from kassaflow.llm import repeated_passages as module
from kassaflow.llm.repeated_passages import repeated_passages, without_passages


def covered(texts, size=50):
    """Words that lie in a run of ``size`` words which an earlier text has too."""
    first, out = {}, set()
    for i, text in enumerate(texts):
        words = (text or "").split()
        for j in range(len(words) - size + 1):
            run = tuple(words[j : j + size])
            if first.setdefault(run, i) != i:
                out.update((i, k) for k in range(j, j + size))
    return out


def found(docs):
    rows = repeated_passages(docs).collect()
    assert all(r["n_words"] >= 50 and r["source_id"] < r["doc_id"] for r in rows)
    return {(r["doc_id"], k) for r in rows for k in range(r["first_word"], r["first_word"] + r["n_words"])}


@pytest.mark.parametrize("range_rows", [100_000, 300])
def test_equals_comparison_of_all_runs(documents, monkeypatch, range_rows):
    monkeypatch.setattr(module, "RANGE_ROWS", range_rows)
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(5000)}"
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 60, 80, 200, 1000)]
    texts = []
    for _ in range(120):
        words = []
        for _ in range(rng.randrange(1, 4)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage) // 2)
            words += [word() for _ in range(rng.randrange(40))] + rng.choice([passage, passage[cut:], passage[:-cut or None]])
        texts.append(" ".join(words))
    assert found(documents(texts)) == covered(texts)


def around_a_common_line(rng, texts):
    """Texts with the same line, each between words of a few kinds and words of its own."""
    line = [f"line{i}" for i in range(35)]
    sides = [[[f"{side}{kind}-{i}" for i in range(10)] for kind in range(12)] for side in ("before", "after")]
    out = []
    for i in range(texts):
        left, right = (rng.choice(side) for side in sides)
        few, many = rng.randrange(11), rng.randrange(11)
        own = [[f"own{i}-{side}-{k}" for k in range(30)] for side in range(2)]
        out.append(" ".join(own[0] + left[few:] + line + right[:many] + own[1]))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_best_match_of_both_sides_together(documents, seed):
    texts = around_a_common_line(random.Random(seed), 400)
    assert found(documents(texts)) == covered(texts)


def test_same_words_before_a_very_common_line(documents, monkeypatch):
    monkeypatch.setattr(module, "RANGE_ROWS", 60)
    rng = random.Random(4)
    line = [f"line{i}" for i in range(20)]
    texts = []
    for i in range(300):
        left = [f"left{i % 150}-{k}" for k in range(30)]
        texts.append(" ".join(left + line + [f"own{rng.random()}" for _ in range(40)]))
    assert found(documents(texts)) == covered(texts)
    texts = around_a_common_line(rng, 400)
    assert found(documents(texts)) == covered(texts)


def test_short_null_and_repetitive_texts(documents):
    texts = [None, "", "a b c", "a b c", "x " * 3000, "y " * 3000, None]
    assert found(documents(texts)) == set()
    assert found(documents([])) == set()


def test_cutting_keeps_everything_else(documents):
    shared = " ".join(f"s{i}" for i in range(70))
    texts = [f"one\n{shared} two", f"three  four {shared}\n five", shared, None, " as\tit is "]
    docs = documents(texts)
    out = without_passages(docs, repeated_passages(docs))
    assert out.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {
        0: texts[0],
        1: "three  four five",
        2: "",
        3: None,
        4: " as\tit is ",
    }
