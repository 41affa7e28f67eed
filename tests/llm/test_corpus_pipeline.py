"""The whole way from documents to training sequences; all texts are made up."""

import random

import corpus_pipeline
from kassaflow.llm.storage import stored

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_documents():
    rng = random.Random(2)
    vocabulary = [f"{a}{b}{c}" for a in "btkmns" for b in ("ar", "il", "on", "ek") for c in ("a", "en", "ing", "or", "it")]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = {i: text(rng.randint(80, 300)) for i in range(40)}
    texts[100] = texts[3]  # an exact copy
    words = texts[7].split()
    texts[101] = " ".join([*words[:40], "edited", *words[41:]])  # a near copy
    passage = text(70)
    texts[20], texts[30] = f"{texts[20]} {passage}", f"{texts[30]} {passage} {text(20)}"
    texts |= {200: None, 201: "", 202: "123 456"}  # no language
    return texts, passage


def test_stages_take_effect(spark, tmp_path):
    texts, passage = made_documents()
    rows = [(i, t, "xx", "a" if i % 2 else None, None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert left["language"] == {i: t for i, t in texts.items() if i < 200}
    assert left["near duplicates"] == {i: t for i, t in texts.items() if i < 100}
    once = left["repeated passages"]
    assert once.keys() == left["near duplicates"].keys()
    assert passage in once[20] and passage.split()[30] + " " + passage.split()[31] not in once[30]
    assert all(once[i] == texts[i] for i in once if i != 30)

    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(t for r in sequences for t in r.texts) == sorted(once.values())


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
