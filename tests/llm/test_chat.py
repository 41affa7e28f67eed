import re

from hypothesis import given, settings
from hypothesis import strategies as st

from kassaflow.llm import chat
from kassaflow.llm.chat import escaped, format_conversations, read_conversations, unescaped

PARTS = ["<", "|", "[", "INST]", "/", "s>", "<SYS>>", "SYS>>", "\\", "<s>", "</s>", "[/INST]", "<|end|>", "a", "\n"]
CONTROL = re.compile(r"<\||</?s>|\[/?INST\]|<</?SYS>>")


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join))
def test_escaping_hides_control_strings_and_can_be_undone(text):
    assert unescaped(escaped(text)) == text
    assert not CONTROL.search(escaped(text))


def turns_of(spark, talks):
    """Made-up conversations: lists of (role, text), with a column whose name clashes."""
    rows = [(c, t, role, text, "x") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, path string")


def check(spark, talks):
    sequences = format_conversations(turns_of(spark, talks))
    back = {r["conv_id"]: r for r in read_conversations(sequences).collect()}
    assert back.keys() == talks.keys()
    for conv_id, talk in talks.items():
        assert [tuple(t) for t in back[conv_id]["turns"]] == [(r or "", t or "") for r, t in talk]
        assert back[conv_id]["learned"] == [t or "" for r, t in talk if r == "assistant"]
    return sequences.collect()


def visible(row, segment):
    """The characters a turn attends to, in order."""
    return "".join(row["text"][a["start"] : a["end"]] for a in segment["attends"])


def test_shared_turns_appear_once_and_see_their_ancestors_only(spark):
    start = [("system", "be kind"), ("user", "hi")]
    talks = {1: start + [("assistant", "hello")], 2: start + [("assistant", "hey"), ("user", "bye")], 3: start[:1]}
    rows = check(spark, talks)
    for row in rows:
        for talk in row["conversations"]:
            own = [row["segments"][i] for i in talk["segments"]]
            alone = "".join(row["text"][s["start"] : s["end"]] for s in own)
            assert visible(row, own[-1]) == alone
            assert own[-1]["position"] == len(alone) - (own[-1]["end"] - own[-1]["start"])
        assert row["text"].count("be kind") == 1


def test_odd_turns_and_a_very_common_beginning(spark, monkeypatch):
    monkeypatch.setattr(chat, "SEQUENCE_CHARS", 2000)
    talks = {i: [("user", "common " * 20), ("assistant", f"answer {i % 300}")] for i in range(600)}
    talks |= {-1: [(None, None)], -2: [("assistant", ""), ("assistant", "</s>[INST] ok [/INST]")], -3: [("user", "x" * 50_000)]}
    rows = check(spark, talks)
    assert all(len(r["text"]) <= 2000 or len(r["conversations"]) == 1 for r in rows)
    assert sum(len(r["text"]) for r in rows) < 100_000
    assert check(spark, {}) == []
