"""The trie of conversations against a plain dictionary; all turns are made up."""

import hashlib
import random

import pytest

from kassaflow.llm import prefix_trie as module
from kassaflow.llm.prefix_trie import prefix_trie, with_end_digests

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def plainly(talks):
    """``talks`` maps a conversation to its turns; the rows of COLUMNS, sorted."""
    members = {}
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(own), len(node), parent, len(own), len(children), len(leaves), saved, digest))
    return sorted(out, key=lambda r: (r[0], r[1], r[3:]))


@pytest.fixture()
def found(spark):
    def find(talks, **more):
        rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
        turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
        turns = turns.selectExpr("*", "'x' as x", "'y' as depth", "0 as alone")
        every = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
        nodes = with_end_digests(prefix_trie(turns, every, **more)).select(COLUMNS).collect()
        return sorted((tuple(r) for r in nodes), key=lambda r: (r[0], r[1], r[3:]))

    return find


def made_talks(n, seed):
    made = random.Random(seed)
    talks = {}
    for c in range(n):
        length = made.choice([0, 1, 2, 3, 4, 7])
        talks[3 * c - 20] = [(made.choice(["user", "assistant"]), made.choice(["hej", "hallå där", "", "ja"])) for _ in range(length)]
    for c in range(0, n, 4):  # many copies of one conversation, and of another that goes on
        talks[3 * c - 20] = [("user", "samma"), ("assistant", "svar")] + [("user", "mer")] * (c % 8 == 0)
    talks[1000] = [("user", f"tur {i}") for i in range(200)]
    return talks


@pytest.mark.parametrize("sketch_power", [22, 4, 1])
def test_equals_a_dictionary_whatever_the_sketch_proves(found, sketch_power):
    talks = made_talks(150, 7)
    assert found(talks, sketch_power=sketch_power) == plainly(talks)


def test_long_lists_of_ends_are_hashed_in_parts(found, monkeypatch):
    monkeypatch.setattr(module, "LISTED", 8)
    talks = {c: [("user", "samma")] for c in range(-40, 100)}
    assert found(talks) == plainly(talks)


def test_few_conversations(found):
    assert found({}) == []
    assert found({5: []}) == plainly({5: []})
    assert found({5: [("user", "x")]}) == plainly({5: [("user", "x")]})


def test_nulls_and_equal_turn_numbers(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, 0, "user", "a"), (2, None, "", ""), (3, 1, "a", "b"), (3, 1, "c", "d"), (4, 1, "c", "d"), (4, 1, "a", "b")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    nodes = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(turns).nodes.collect()}
    assert nodes == {(1, 0): 4, (1, 1): 2, (1, 2): 2, (3, 1): 2, (3, 2): 2}
