import random
from collections import defaultdict

import pytest

from kassaflow.llm import near_duplicates as module
from kassaflow.llm.near_duplicates import near_duplicates


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts, percent):
    """The smallest linked id of every text, by comparing all pairs that share a shingle."""
    sets = [shingles(t) for t in texts]
    holders, group = defaultdict(list), list(range(len(sets)))
    for i, own in enumerate(sets):
        for j in {j for s in own for j in holders[s]}:
            both = len(own & sets[j])
            if 100 * both >= percent * (len(own) + len(sets[j]) - both):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
        for s in own:
            holders[s].append(i)
    return group


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def found(docs, percent=80):
    return {r["doc_id"]: r for r in near_duplicates(docs, percent).collect()}


@pytest.mark.parametrize("percent", [80, 85])
def test_equals_comparison_of_all_pairs(documents, percent):
    rng = random.Random(percent)
    texts = []
    for size in (3, 8, 40, 300, 2000):
        for _ in range(6):
            words = [f"w{rng.randrange(9999)}" for _ in range(size)]
            texts += [edited(rng, words, k * size // 60) for k in range(4)] + [" ".join(words[: size * 9 // 10])]
    common = " ".join(f"common{i}" for i in range(60))
    texts += [f"{common} {' '.join(f'own{i}-{j}' for j in range(30))}" for i in range(30)]
    rng.shuffle(texts)
    out = found(documents(texts), percent)
    assert [out[i]["component_id"] for i in range(len(texts))] == groups(texts, percent)
    assert [out[i]["n_shingles"] for i in range(len(texts))] == [len(shingles(t)) for t in texts]


def test_texts_without_shingles_stay_alone(documents):
    out = found(documents([None, None, "", " \t\n", "one word", "One  WORD", "One word more"]))
    assert [out[i]["component_id"] for i in range(7)] == [0, 1, 2, 3, 4, 4, 6]
    assert [out[i]["n_shingles"] for i in range(7)] == [0, 0, 0, 0, 1, 1, 1]
    assert [i for i in out if not out[i]["kept"]] == [5]


def test_large_group_of_copies_and_long_text(documents):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words)] * 300 + [edited(rng, words, 3) for _ in range(300)] + ["x" * 10_000 + " y" * 200_000]
    out = found(documents(texts))
    assert [out[i]["component_id"] for i in range(601)] == [0] * 600 + [600]


@pytest.mark.parametrize("block_rows", [1024, 30])
def test_edits_that_resemble_only_their_original(documents, monkeypatch, block_rows):
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [edited(rng, words, 6) for _ in range(100)]
    texts[60] = " ".join(words)
    texts += [edited(rng, texts[7].split(), 1) for _ in range(50)]
    out = found(documents(texts), 85)
    assert groups(texts[:60], 85) == list(range(60))
    assert [out[i]["component_id"] for i in range(150)] == groups(texts, 85) == [0] * 150


def test_letters_that_share_only_a_form_are_never_listed_together(spark):
    rng = random.Random(4)
    form = [f"form{i}" for i in range(300)]
    letters = [(i, " ".join(form + [f"own{rng.random()}" for _ in range(60)])) for i in range(200)]
    listed = module.rare_values(spark.createDataFrame(letters, "id bigint, text string"), 85, 5)
    assert listed.groupBy("value").count().where("count > 1").isEmpty()
    assert listed.select("id").distinct().count() == 200


def test_empty_table(documents):
    assert found(documents([])) == {}
