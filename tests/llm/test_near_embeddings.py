import numpy as np
import pytest

from kassaflow.llm import near_embeddings as module
from kassaflow.llm.near_embeddings import near_embeddings


def found(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component_id string")
    return {r["vec_id"]: r for r in near_embeddings(frame, 0.9).collect()}


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 48))
    vectors = np.concatenate([c + 0.25 * rng.standard_normal((n, 48)) for c, n in zip(centres, [1, 2, 3, 80] * 3)])
    vectors = np.concatenate([vectors, vectors[:5], 3 * vectors[:5]]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(near))
    for _ in group:
        group = np.array([group[row].min() for row in near])
    out = found(spark, vectors.tolist())
    links = np.array([out[i]["n_links"] for i in range(len(near))])
    assert (links <= near.sum(axis=1) - 1).all() and links.sum() >= 0.97 * (near.sum() - len(near))
    assert np.mean([out[i]["component_id"] == group[i] for i in range(len(near))]) > 0.99


def test_unusable_vectors_are_linked_with_nothing(spark):
    odd = [None, [], [0, 0], [1, None], [1, float("nan")], [float("inf"), 1], [1, 2], [1, 2], [2, 4], [1, 2, 0]]
    out = found(spark, odd)
    assert [out[i]["n_links"] for i in range(10)] == [0] * 6 + [2, 2, 2, 0]
    assert [out[i]["component_id"] for i in range(10)] == [0, 1, 2, 3, 4, 5, 6, 6, 6, 9]
    assert found(spark, []) == {}
