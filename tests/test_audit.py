"""Brute-force checks of the delta and audit views on the odd tables
(nulls, repeated rows and repeated keys), in plain Python over collected rows."""

import math
import re
from collections import Counter, defaultdict

import pytest

from kassaflow import catalog, jobs
from kassaflow.functions.text import WHITE_SPACE
from kassaflow.functions.tokens import NULL_TOKENS
from kassaflow.operators.feed import parsed_dates
from kassaflow.operators.normalize import normalize_feed
from kassaflow.operators.stats import amount_outliers_approx, amount_quartiles_approx


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    tables = f"{data_dir}/odd"
    norm = normalize_feed(catalog.feed_rows(spark, tables))
    return {
        "tables": tables,
        "tx": [r.asDict() for r in norm.transactions.collect()],
        "det": [r.asDict() for r in norm.details.collect()],
        "stored_tx": [r.asDict() for r in catalog.loaded_transactions(spark, tables).collect()],
        "stored_det": [r.asDict() for r in catalog.loaded_details(spark, tables).collect()],
    }


VERSION = ("StoreID", "CustomerID", "TransactionDate", "TotalAmount")


def test_new_transactions_and_details(spark, odd):
    stored = {r["TransactionID"] for r in odd["stored_tx"]}
    want = {tuple(r[c] for c in ("TransactionID",) + VERSION) for r in odd["tx"] if r["TransactionID"] not in stored}
    got = [tuple(r) for r in jobs.new_transactions(spark, odd["tables"]).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    new_ids = {t[0] for t in want}
    want_det = Counter(tuple(r.values()) for r in odd["det"] if r["TransactionID"] in new_ids)
    got_det = Counter(tuple(r) for r in jobs.new_details(spark, odd["tables"]).collect())
    assert got_det == want_det


def test_conflicting_versions(spark, odd):
    versions, files = defaultdict(set), defaultdict(set)
    for r in odd["tx"]:
        versions[r["TransactionID"]].add(tuple(r[c] for c in VERSION))
        files[r["TransactionID"]].add(r["FeedFile"])
    stored = {r["TransactionID"] for r in odd["stored_tx"]}
    want = {(t, len(v), len(files[t]), t in stored) for t, v in versions.items() if len(v) >= 2}
    got = {tuple(r) for r in jobs.conflicting_versions(spark, odd["tables"]).collect()}
    assert got == want


def test_detail_key_issues(spark, odd):
    stored = {r["TransactionDetailID"]: r["TransactionID"] for r in odd["stored_det"]}
    rows = defaultdict(list)
    for r in odd["det"]:
        rows[(r["FeedFile"], r["TransactionDetailID"])].append(r["TransactionID"])
    want = set()
    for (f, d), txs in rows.items():
        if len(txs) > 1:
            want.add((f, d, "repeated_in_file", len(txs)))
        elif d in stored and stored[d] != txs[0]:
            want.add((f, d, "stored_elsewhere", 1))
    got = {tuple(r) for r in jobs.check_primary_key(spark, odd["tables"]).collect()}
    assert got == want


def test_dropped_late_details_and_ignored_edits(spark, odd):
    from kassaflow.jobs import loaded_store

    store = loaded_store(spark, odd["tables"])
    final_tx = {r["TransactionID"]: r.asDict() for r in store.transactions().collect()}
    final_keys = {r["TransactionDetailID"] for r in store.details().collect()}
    want = {(r["FeedFile"], r["TransactionDetailID"], r["TransactionID"], r["ProductID"], r["Quantity"],
             r["TotalPrice"]) for r in odd["det"]
            if r["TransactionID"] in final_tx and r["TransactionDetailID"] not in final_keys}
    got = [tuple(r) for r in jobs.dropped_late_details(spark, odd["tables"]).collect()]
    assert len(got) == len(set(got)) and set(got) == want

    edits = set()
    for r in odd["tx"]:
        s = final_tx.get(r["TransactionID"])
        if s is not None and any(r[c] != s[c] for c in VERSION):
            edits.add((r["FeedFile"], r["TransactionID"]) + tuple(r[c] for c in VERSION) + (s["TotalAmount"],))
    got = [tuple(r) for r in jobs.ignored_transaction_edits(spark, odd["tables"]).collect()]
    assert len(got) == len(set(got)) and set(got) == edits


PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
NUMERIC = ["StoreID", "CustomerID", "TotalAmount", "ProductID", "CampaignID", "Quantity", "TotalPrice",
           "PriceAtPurchase"]
BUSINESS = ["TransactionID", "StoreID", "CustomerID", "TransactionDate", "TotalAmount", "TransactionDetailID",
            "TransactionID_1", "ProductID", "CampaignID", "Quantity", "TotalPrice", "PriceAtPurchase"]


def test_feed_quality_by_file(spark, odd):
    feed = catalog.feed_rows(spark, odd["tables"])
    raw = [r.asDict() for r in feed.collect()]
    unreadable_dates = Counter(
        (r["FeedFile"], r["raw"]) for r in parsed_dates(feed).collect() if r["raw"] is not None and r["parsed"] is None
    )
    tokens = set(NULL_TOKENS)
    want = {}
    for f in {r["FeedFile"] for r in raw}:
        rows = [r for r in raw if r["FeedFile"] == f]
        distinct = {tuple(r[c] for c in feed.columns) for r in rows}
        nulled = [{c: (None if r[c] in tokens else r[c]) for c in BUSINESS} for r in rows]
        date_values = [n["TransactionDate"] for n in nulled if n["TransactionDate"] is not None]
        want[f] = (
            len(rows),
            len(rows) - len(distinct),
            sum(1 for r in rows for c in BUSINESS if r[c] in tokens and r[c] != ""),
            sum(1 for v in date_values if v.strip(WHITE_SPACE) != v),
            sum(n for (ff, _), n in unreadable_dates.items() if ff == f),
            sum(1 for n in nulled for c in NUMERIC
                if n[c] is not None and not PLAIN.fullmatch(n[c].strip(WHITE_SPACE))),
        )
    got = {r["FeedFile"]: tuple(r)[1:] for r in jobs.feed_quality_by_file(spark, odd["tables"]).collect()}
    assert got == want


def test_approx_outliers_use_one_set_of_fences(spark, odd):
    tx = catalog.loaded_transactions(spark, odd["tables"])
    q = amount_quartiles_approx(tx).first()
    got = {(r["TransactionID"], r["side"]) for r in amount_outliers_approx(tx).collect()}
    want = set()
    for r in odd["stored_tx"]:
        a = r["TotalAmount"]
        if a is None or (isinstance(a, float) and math.isnan(a)):
            continue
        if a < q["lower_fence"]:
            want.add((r["TransactionID"], "low"))
        elif a > q["upper_fence"]:
            want.add((r["TransactionID"], "high"))
    assert got == want
