"""Salvage of rejected files, restated days and erased customer numbers."""

import datetime as dt

import pytest
from feed_fixtures import feed_frame

from kassaflow import catalog
from kassaflow.operators.feed import null_tokens_to_null
from kassaflow.operators.normalize import typed_details, typed_transactions
from kassaflow.plans import load
from kassaflow.plans.maintenance import erase_inactive_customers
from kassaflow.plans.restatements import daily_sales_restatements
from kassaflow.plans.salvage import salvage_rejected_files
from kassaflow.sources.tables import TableStore

D1, D2, D3 = (dt.datetime(2024, 3, d, 3) for d in (5, 8, 9))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def salvaged_plainly(transactions, details, files):
    """The rules, one file after the other; ``files`` has lists of (mismatch, typed transaction, typed detail)."""
    tx, lines = {r[0]: r for r in transactions}, {r[0]: r for r in details}
    for file in files:
        named = {i for _, t, d in file for i in (t[0], d[1]) if i is not None and i not in tx}
        new = []
        for i in named:
            own = [line for line in file if i in (line[1][0], line[2][1])]
            keys = {d[0] for _, _, d in own}
            if (
                not any(bad for bad, _, _ in own)
                and None not in keys
                and len({t for _, t, _ in own}) == 1
                and all(len({d for _, _, d in file if d[0] == k}) == 1 for k in keys)
                and all(k not in lines or lines[k][1] == i for k in keys)
            ):
                new.append(own)
        for own in new:
            tx[own[0][1][0]] = own[0][1]
            for _, _, d in own:
                lines.setdefault(d[0], d)
    return sorted(tx.values(), key=repr), sorted(lines.values(), key=repr)


def plain_files(feed, log):
    """Rejected files in load order, as ``salvaged_plainly`` takes them."""
    tokened = null_tokens_to_null(feed.join(log.where("status = 'rejected'").select("FeedFile"), "FeedFile")).coalesce(1).cache()
    parts = [[tuple(r) for r in df.collect()] for df in (tokened.select("TransactionID", "TransactionID_1"), typed_transactions(tokened), typed_details(tokened))]
    files = {}
    for (a, b), t, d in zip(*parts):
        files.setdefault(t[0], []).append((a is None or a != b, t[1:], d[1:]))
    landed = {r.FeedFile: r.LandedAt for r in log.collect()}
    return [files[f] for f in sorted(files, key=lambda f: (landed[f], f))]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_salvage_equals_the_rules(spark, tmp_path, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    feed, store = catalog.feed_rows(spark, tables), TableStore(spark, str(tmp_path / "s"))
    store.seed(catalog.loaded_transactions(spark, tables), catalog.loaded_details(spark, tables))
    load.run_load(spark, feed, store)
    before = rows(store.transactions()), rows(store.details())
    want = salvaged_plainly(*before, plain_files(feed, store.load_log()))
    log = rows(store.load_log())
    salvage_rejected_files(feed, store)
    after = rows(store.transactions()), rows(store.details())
    assert after == want and len(after[0]) > len(before[0])
    salvage_rejected_files(feed, store)
    assert (rows(store.transactions()), rows(store.details()), rows(store.load_log())) == (*after, log)


#: Made-up files. In each, transaction 1 has two different keys on one line, so the load rejects the file.
FAULT = "1,10,100,2024-03-04,5.00,1,2,501,,1,5.00,5.00"
FILES = [
    ("a.csv", D1, [FAULT, *["3,10,,2024-03-04,5.00,3,3,501,,1,5.00,5.00"] * 2, "4,10,,2024-03-04,5.00,,4,501,,1,5.00,5.00"]),
    # Transaction 5 wants a key that 3 has by then; 4 is sound here; 6 comes in two versions.
    ("b.csv", D2, [FAULT, "5,10,,2024-03-04,5.00,3,5,501,,1,5.00,5.00", "4,10,,2024-03-04,5.00,4,4,501,,1,5.00,5.00",
                   "6,10,,2024-03-04,5.00,6,6,501,,1,5.00,5.00", "6,10,,2024-03-04,6.00,7,6,501,,1,5.00,5.00"]),
    # 5 was not stored, so its other key is free for 7; 3 is stored already.
    ("c.csv", D3, [FAULT, "7,10,,2024-03-04,5.00,8,7,501,,1,5.00,5.00", "3,10,,2024-03-04,5.00,9,3,501,,1,5.00,5.00"]),
]


class Stop(Exception):
    pass


@pytest.mark.parametrize("step", [None, "details_written", "transactions_written"])
def test_salvage_wherever_it_stops(spark, tmp_path, step):
    feed, store = feed_frame(spark, FILES), TableStore(spark, str(tmp_path / "s"))
    load.run_load(spark, feed, store)
    assert store.transactions().isEmpty()

    def stop(name):
        if name == step:
            raise Stop()

    if step:
        with pytest.raises(Stop):
            salvage_rejected_files(feed, store, stop)
    salvage_rejected_files(feed, store)
    assert [r[0] for r in rows(store.transactions())] == [3, 4, 7]
    assert [r[:2] for r in rows(store.details())] == [(3, 3), (4, 4), (8, 7)]
    aside = sorted((r.FeedFile[0], r.TransactionID, r.reason) for r in store.read("set_aside").collect())
    assert aside == [
        ("a", "1", "id_mismatch"), ("a", "4", "bad_key"),
        ("b", "1", "id_mismatch"), ("b", "5", "detail_key"), ("b", "6", "conflicting_version"), ("b", "6", "conflicting_version"),
        ("c", "1", "id_mismatch"), ("c", "3", "already_stored"),
    ]


def test_restated_days_add_up(spark, tmp_path, data_dir):
    tables = f"{data_dir}/odd"
    feed, store = catalog.feed_rows(spark, tables), TableStore(spark, str(tmp_path / "s"))
    store.seed(catalog.loaded_transactions(spark, tables), catalog.loaded_details(spark, tables))

    def count(transactions):
        found = {}
        for r in transactions:
            if r.TransactionDate:
                n, cents = found.get(r.TransactionDate.date(), (0, 0))
                found[r.TransactionDate.date()] = n + 1, cents + round(100 * (r.TotalAmount or 0))
        return found

    days = count(store.transactions().collect())
    load.run_load(spark, feed, store)
    got = sorted(daily_sales_restatements(store).collect(), key=lambda r: r.load_order)
    assert len(got) > 5
    for r in got:
        n, cents = days.get(r.day, (0, 0))
        days[r.day] = n + r.transactions_added, cents + round(100 * r.sales_added)
        assert (r.transactions_after, round(100 * r.sales_after)) == days[r.day]
    assert days == count(store.transactions().collect())
    load.run_load(spark, feed, store)
    assert rows(daily_sales_restatements(store)) == rows(spark.createDataFrame(got))


@pytest.mark.parametrize("stopped", [False, True])
def test_inactive_customers_are_erased(spark, tmp_path, data_dir, stopped):
    sales = catalog.loaded_transactions(spark, f"{data_dir}/odd")
    store = TableStore(spark, str(tmp_path / "s"))
    store.seed(sales, catalog.loaded_details(spark, f"{data_dir}/odd"))
    before = sales.collect()
    first = max(r.TransactionDate for r in before if r.TransactionDate).date() - dt.timedelta(days=180)
    active = {r.CustomerID for r in before if r.TransactionDate and r.TransactionDate.date() >= first}
    want = sorted(((r[0], r[1], r[2] if r[2] in active else None, *r[3:]) for r in before), key=repr)
    if stopped:

        def stop(step):
            raise Stop()

        with pytest.raises(Stop):
            erase_inactive_customers(store, on_step=stop)
        assert rows(store.transactions()) == rows(sales)
    assert erase_inactive_customers(store) == len({r.CustomerID for r in before} - active - {None}) > 0
    assert rows(store.transactions()) == want
    assert erase_inactive_customers(store) == 0


def test_nothing_to_do(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    assert erase_inactive_customers(store) == 0
    salvage_rejected_files(feed_frame(spark, []), store)
    assert daily_sales_restatements(store).collect() == []
