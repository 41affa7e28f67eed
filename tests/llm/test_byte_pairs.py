import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kassaflow.llm.byte_pairs import SPLIT_PATTERN, Encoder, decode_ids, encode_texts, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


PIECES = ["a", "aa", "the", " ", "  ", "\n", "é", "漢", "😀", "12", "!!", "'s", "'", "<|endoftext|>", "Zz"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=60).map("".join) | st.text(max_size=40))
def test_same_ids_as_the_library(ranks, reference, text):
    assert Encoder(ranks, SPLIT_PATTERN).encode(text).tolist() == reference(text)


def test_tables_round_trip(documents, ranks, reference):
    texts = [None, "", "the cat sat", "the cat sat", "a" * 100_000 + " " + "ab" * 50_000, "\x00\t\r\n ü"]
    rows = {r["doc_id"]: r for r in decode_ids(encode_texts(documents(texts), ranks), ranks).collect()}
    for i, text in enumerate(texts):
        assert rows[i]["ids"] == reference(text or "")
        assert bytes(rows[i]["bytes"]) == (text or "").encode()
    assert encode_texts(documents([]), ranks).count() == 0
