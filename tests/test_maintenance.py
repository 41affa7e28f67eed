"""Corrections and compaction of the stored tables, also when they are stopped."""

import datetime as dt

import pytest
from feed_fixtures import DAY1, DAY2_EXTRA, feed_frame

from kassaflow import catalog
from kassaflow.operators.normalize import normalize_feed
from kassaflow.plans import load
from kassaflow.plans.maintenance import apply_corrections, compact, stored_files
from kassaflow.sources.tables import TableStore

D1, D2, D3 = (dt.datetime(2024, 3, d, 3) for d in (5, 8, 9))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def corrected_plainly(transactions, details, sent_tx, sent_details, landed):
    """The rules, one row after the other. ``landed`` orders the files that count."""

    def latest(lines, key):
        files = {}
        for line in lines:
            if line["FeedFile"] in landed:
                files.setdefault(line[key], {}).setdefault(line["FeedFile"], set()).add(tuple(v for k, v in line.items() if k != "FeedFile"))
        return {k: own[max(own, key=lambda f: (landed[f], f))] for k, own in files.items()}

    def merged(old, new):
        return tuple(o if n is None else n for o, n in zip(old, new))

    tx = {r[0]: r for r in transactions}
    for key, versions in latest(sent_tx, "TransactionID").items():
        if len(versions) == 1 and key in tx:
            tx[key] = merged(tx[key], *versions)
    lines = {r[0]: r for r in details}
    owners = {k: {r[1]} for k, r in lines.items()}
    for line in sent_details:
        if line["FeedFile"] in landed:
            owners.setdefault(line["TransactionDetailID"], set()).add(line["TransactionID"])
    for key, versions in latest(sent_details, "TransactionDetailID").items():
        if len(versions) == 1 and len(owners[key]) == 1:
            (new,) = versions
            lines[key] = merged(lines.get(key, new), new)
    return sorted(tx.values(), key=repr), sorted(lines.values(), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_corrections_equal_the_rules(spark, tmp_path, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    feed = catalog.feed_rows(spark, tables)
    store = TableStore(spark, str(tmp_path / "s"))
    store.seed(catalog.loaded_transactions(spark, tables), catalog.loaded_details(spark, tables))
    load.run_load(spark, feed, store)
    landed = {r["FeedFile"]: r["LandedAt"] for r in store.load_log().where("status <> 'rejected'").collect()}
    norm = normalize_feed(feed)
    sent = [[r.asDict() for r in df.collect()] for df in (norm.transactions, norm.details)]
    want = corrected_plainly(rows(store.transactions()), rows(store.details()), *sent, landed)

    changed = apply_corrections(feed, store)
    assert min(changed.values()) > 0
    assert (rows(store.transactions()), rows(store.details())) == want
    assert apply_corrections(feed, store) == {"transactions": 0, "details": 0}
    assert len(store.superseded_folders()) == 2


class Stop(Exception):
    pass


def stopping(at):
    def stop(step):
        if step == at:
            raise Stop()

    return stop


STEPS = ["transactions_written", "details_written", "switched"]


@pytest.fixture
def store(spark, tmp_path):
    """A store of two loads. The second file has an edit, a late line and a null amount."""
    store = TableStore(spark, str(tmp_path / "s"))
    for day in ([("a.csv", D1, DAY1)], [("b.csv", D2, edited() + DAY2_EXTRA)]):
        load.run_load(spark, feed_frame(spark, day), store)
    return store


def edited():
    # Made-up edits: another amount for transaction 2, none for transaction 4.
    return [DAY1[2].replace(",80.00,3,", ",85.00,3,"), DAY1[4].replace(",60.00,5,4", ",,5,4")]


@pytest.mark.parametrize("step", STEPS)
def test_stopped_corrections_change_all_or_nothing(spark, store, step):
    feed = feed_frame(spark, [("a.csv", D1, DAY1), ("b.csv", D2, edited() + DAY2_EXTRA)])
    before = rows(store.transactions()), rows(store.details())
    with pytest.raises(Stop):
        apply_corrections(feed, store, stopping(step))
    again = TableStore(spark, store.root)
    now = rows(again.transactions()), rows(again.details())
    assert (now == before) == (step != "switched")
    apply_corrections(feed, again)
    amounts = {r.TransactionID: r.TotalAmount for r in again.transactions().collect()}
    assert (amounts[2], amounts[4]) == (85.0, 60.0)
    assert sorted(r.TransactionDetailID for r in again.details().collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 9]


@pytest.mark.parametrize("step", [None, *STEPS])
def test_compaction_keeps_all_rows_wherever_it_stops(spark, store, step):
    before = rows(store.transactions()), rows(store.details())
    files = stored_files(store, "details")[0]
    assert files > 1
    if step:
        with pytest.raises(Stop):
            compact(store, stopping(step))
    else:
        assert compact(store) == {"transactions": 1, "details": 1}
    again = TableStore(spark, store.root)
    assert (rows(again.transactions()), rows(again.details())) == before
    assert stored_files(again, "details")[0] == (1 if step in (None, "switched") else files)
    compact(again)
    assert compact(again) == {}
    # Later loads append as before.
    new = "8,10,,2024-03-08,5.00,80,8,501,,1,5.00,5.00"
    load.run_load(spark, feed_frame(spark, [("c.csv", D3, [new])]), again)
    assert again.transactions().count() == len(before[0]) + 1 and again.details().count() == len(before[1]) + 1
