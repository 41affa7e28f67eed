"""Small tables that the tests build row by row. All texts are made up."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def documents(spark):
    """Make a documents table of texts; doc_ids count from 0, with extra columns whose names clash."""

    def make(texts, **more):
        rows = [(i, t, more.get("lang"), "a", None if t is None else len(t)) for i, t in enumerate(texts)]
        frame = spark.createDataFrame(rows, SCHEMA)
        for name in ("id", "_id", "shard", "score", "component_id", "bytes", "key"):
            frame = frame.selectExpr("*", f"'x' as {name}")
        return frame

    return make
