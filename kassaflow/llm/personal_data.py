"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

Each kind has a pattern, a test that its matches must pass (number ranges, the
Luhn sum of card numbers, the mod-97 sum of account numbers) and a score for
what passes. Words such as "phone" or "version" near a match raise or lower that
score, and a span counts from LEAST_SCORE on. E-mail addresses, IP addresses,
card numbers and international phone numbers are sure enough to count without
any such word; local phone numbers and national IDs need one.

All patterns made of digits are tried only inside runs of digits and the
characters that group them, so a text is passed over a fixed number of times
however long such a run is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.llm.words import text_slices

#: Kinds that count without a word near them, in the order of a document's spans; the others follow.
SURE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*SURE_KINDS, "account", "local_phone", "national_id")
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.8, "account": 0.8, "local_phone": 0.35, "national_id": 0.35}
LEAST_SCORE = 0.5
#: Characters before and after a match in which words count, and what they add.
NEAR = 40
RAISE, LOWER = 0.3, -0.15

HINTS = {
    "email": "email e-mail mail contact correo courriel kontakt",
    "ip": "ip address host server client login adresse",
    "card": "card visa mastercard amex credit debit karte tarjeta carte kort",
    "phone": "phone tel call mobile fax telefon teléfono téléphone",
    "account": "iban account bank konto cuenta compte",
    "local_phone": "phone tel call mobile fax telefon teléfono téléphone",
    "national_id": "ssn social security personnummer identity passport dni",
}
COUNTER_HINTS = "version order invoice isbn page item serial build"

#: Length of an international bank account number by country.
ACCOUNT_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "ES": 24, "FI": 18,
    "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28,
    "IE": 22, "IL": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LI": 21, "LT": 20,
    "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MT": 31, "NL": 18, "NO": 15, "PK": 24,
    "PL": 28, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27,
    "TN": 24, "TR": 26, "UA": 29, "XK": 20,
}

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_NUMERIC = re.compile(r"[+0-9][ ().0-9+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![0-9.+-])[0-9]{2,4}\)?[ -][0-9]{2,4}(?:[ -][0-9]{2,4}){0,3}(?![0-9.-])")
_NATIONAL_ID = re.compile(r"(?<![0-9.+-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|(?:[0-9]{2})?[0-9]{6}-[0-9]{4})(?![0-9.-])")
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")
_HINTS = {kind: frozenset(words.split()) for kind, words in HINTS.items()}
_COUNTER_HINTS = frozenset(COUNTER_HINTS.split())

SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,score:double>>"

Match = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether a number's last digit fits the others, as that of card numbers does."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether the two check digits of a bank account number fit the rest."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[Match]:
    """E-mail addresses; searched from each ``@``, so that a long run of letters is read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1)
        free = at + 1
        if start < at and domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", free)


def numbers(text: str) -> Iterator[Match]:
    """IP addresses, cards, phones and national IDs that pass their tests."""
    for run in _NUMERIC.finditer(text):
        part, begin = run.group(), run.start()
        if len(part) < 7:
            continue
        for m in _IP.finditer(part):
            if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m.group().split(".")):
                yield "ip", begin + m.start(), begin + m.end()
        for m in _CARD.finditer(part):
            digits = _digits(m.group())
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", begin + m.start(), begin + m.end()
        for m in _PHONE.finditer(part):
            if 8 <= len(_digits(m.group())) <= 15:
                yield "phone", begin + m.start(), begin + m.end()
        for m in _NATIONAL_ID.finditer(part):
            digits = _digits(m.group())
            if len(digits) == 9 or passes_luhn(digits[-10:]):
                yield "national_id", begin + m.start(), begin + m.end()
        for m in _LOCAL_PHONE.finditer(part):
            if 7 <= len(_digits(m.group())) <= 12:
                yield "local_phone", begin + m.start(), begin + m.end()


def accounts(text: str) -> Iterator[Match]:
    """International bank account numbers of the length that their country uses."""
    for m in _ACCOUNT.finditer(text):
        length, end = ACCOUNT_LENGTHS.get(m.group()[:2], 0), m.start()
        for _ in range(length):
            end += 1 + (text[end : end + 1] == " ")
        found = text[m.start() : end]
        compact = found.replace(" ", "")
        if length and end <= m.end() and len(compact) == length and passes_mod97(compact):
            yield "account", m.start(), end


def score(text: str, match: Match) -> float:
    """How sure a match is, from its kind and the words near it."""
    kind, start, end = match
    near = text[max(0, start - NEAR) : start] + " " + text[end : end + NEAR]
    words = {w.lower() for w in _WORD.findall(near)}
    hinted = RAISE * bool(words & _HINTS[kind]) + (LOWER * bool(words & _COUNTER_HINTS))
    return round(min(1.0, max(0.0, SCORES[kind] + hinted)), 2)


def personal_data(text: str) -> list[dict]:
    """All spans of a text that count, by kind and start; what another span holds whole is left out."""
    found = [(m, score(text, m)) for search in (emails, numbers, accounts) for m in search(text)]
    sure = [m for m, _ in found if m[0] in SURE_KINDS]
    spans, covered = [], sure + [m for m, _ in found if m[0] == "account"]
    for (kind, start, end), sureness in found:
        if kind not in SURE_KINDS:
            inside = any(a <= start and end <= b for k, a, b in covered if (k, a, b) != (kind, start, end))
            if sureness < LEAST_SCORE or inside:
                continue
        spans.append({"kind": kind, "start": start, "end": end, "score": sureness})
    return sorted(spans, key=lambda s: (KINDS.index(s["kind"]), s["start"]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored and
    each row is judged by itself. Returns ``doc_id`` and ``spans``, an array of
    kind, start, end (code points, end exclusive) and score, sorted by kind in
    the order of KINDS and by start. A null or empty text has no spans.
    """
    types = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}))

    def find(batches):
        for batch in text_slices(batches):
            spans = [personal_data(t.as_py()) for t in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "spans": pa.array(spans, types)})

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id bigint, spans {SPANS_SCHEMA}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind in angle brackets.

    All columns stay; a null text stays null. Of spans that overlap, the first
    one names the replacement.
    """

    def mask(batches):
        for batch in batches:
            texts = [None if t is None else masked(t) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)


def masked(text: str) -> str:
    parts, done = [], 0
    for span in sorted(personal_data(text), key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            parts += [text[done : span["start"]], f"<{span['kind']}>"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def joined_spans(kinds: tuple[str, ...] | None = None):
    """The ``spans`` column as text: kind:start:end, joined by commas; only those of ``kinds`` if given."""
    spans = F.col("spans") if kinds is None else F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
