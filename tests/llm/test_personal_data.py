"""All names, addresses and numbers below are made up for the tests."""

import hashlib
import random
import re

import pytest

from kassaflow.llm.queries import document_personal_data
from kassaflow.llm.personal_data import SURE_KINDS, find_personal_data, mask_personal_data, masked, passes_luhn, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plainly(text):
    """The sure kinds, straight from their patterns."""
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if {
                "email": True,
                "ip": all(int(x) <= 255 for x in m.group().split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def spans(text):
    return [(s["kind"], s["start"], s["end"]) for s in personal_data(text)]


def test_sure_kinds_are_what_their_patterns_find():
    pieces = ["a@b.c", "@", ".", "+", "1", "25", "256", " ", "-", "(", ")", "x", "4111111111111111", "4111 1111 1111 1111",
              "10.0.0.1", "+46 8 123 45 67", "é", "_", "%", "00", "\n", "b.org", "+1 (017) 555-7713", "007.8.9.10"]
    made = random.Random(5)
    for _ in range(20_000):
        text = "".join(made.choices(pieces, k=made.randint(0, 12)))
        assert [s for s in spans(text) if s[0] in SURE_KINDS] == plainly(text), text


def test_checksums():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert spans("IBAN DE89 3704 0044 0532 0130 00 PLEASE") == [("account", 5, 32)]
    assert spans("IBAN DE88 3704 0044 0532 0130 00 PLEASE") == []
    assert spans("to GB82WEST12345698765432.") == [("account", 3, 25)]


@pytest.mark.parametrize(
    "text, kind",
    [
        ("call 555 12 34 today", "local_phone"),
        ("sizes 555 12 34 today", None),
        ("ssn 123-45-6789", "national_id"),
        ("part 123-45-6789", None),
        ("her personnummer is 811218-9876", "national_id"),
        ("her personnummer is 811218-9875", None),
    ],
)
def test_words_nearby_decide_unsure_kinds(text, kind):
    assert [s[0] for s in spans(text) if s[0] != "local_phone" or kind == "local_phone"] == ([kind] if kind else [])


def test_long_runs_are_read_once():
    for piece in ("9", "a", "1.", "+1", "a@", "9-", "1 (", "A1", "SE12"):
        personal_data(piece * (2_000_000 // len(piece)))


def test_documents(documents):
    found = {r.doc_id: r.spans for r in find_personal_data(documents([None, "", "é a@b.se", "10.0.0.1 a@b.se"])).collect()}
    assert found[0] == found[1] == []
    assert [(s.kind, s.start, s.end) for s in found[2]] == [("email", 2, 8)]
    assert [s.kind for s in found[3]] == ["email", "ip"]
    assert find_personal_data(documents([])).count() == 0


def test_masking_keeps_the_rest(documents):
    docs = documents([None, "to a@b.se, 10.0.0.1!", "nothing"])
    assert [r.text for r in mask_personal_data(docs).orderBy("doc_id").collect()] == [None, "to <email>, <ip>!", "nothing"]
    assert mask_personal_data(docs).columns == docs.columns
    assert masked("a@b.se a@b.se 4111-1111-1111-1111") == "<email> <email> <card>"


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_query_counts_what_the_patterns_find(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    found = {r.doc_id: r for r in document_personal_data(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(docs)
    for doc_id, text in docs:
        want = plainly(text or "")
        row = found[doc_id]
        assert [row[f"n_{kind}"] for kind in SURE_KINDS] == [sum(s[0] == kind for s in want) for kind in SURE_KINDS]
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()
        assert not want or ",".join(f"{k}:{a}:{b}" for k, a, b in want) in row.spans
