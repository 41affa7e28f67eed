import datetime as dt

import pytest

from feed_fixtures import DAY1, DAY2_EXTRA, feed_frame
from kassaflow import catalog
from kassaflow.operators.normalize import normalize_feed
from kassaflow.plans import load
from kassaflow.schemas import DETAIL_SCHEMA, TRANSACTION_SCHEMA
from kassaflow.sources.tables import TableStore
from sequential_load import load_sequentially

D1 = dt.datetime(2024, 3, 5, 3, 0)
D2 = dt.datetime(2024, 3, 8, 3, 0)


def fresh_store(spark, tmp_path, name="store"):
    store = TableStore(spark, str(tmp_path / name))
    store.create_if_absent()
    return store


def tx_rows(store):
    return sorted(tuple(r) for r in store.transactions().collect())


def detail_ids(store):
    return sorted(r["TransactionDetailID"] for r in store.details().collect())


def statuses(store):
    return {r["FeedFile"]: (r["status"], r["reason"]) for r in store.load_log().collect()}


def test_two_days_then_replay(spark, tmp_path, day_files):
    store = fresh_store(spark, tmp_path)
    load.run_load(spark, feed_frame(spark, day_files), store)
    assert tx_rows(store) == [
        (1, 10, 100, dt.datetime(2024, 3, 4, 9, 15), 250.0),
        (2, 20, None, dt.datetime(2024, 3, 4), 80.0),
        (3, 10, 101, None, 40.0),
        (4, 99, 102, dt.datetime(2024, 3, 6, 18, 30, 45), 60.0),
        (5, None, 103, dt.datetime(2024, 3, 6, 18, 5), 30.0),
        (6, 30, 104, dt.datetime(2024, 3, 6, 12), None),
        (7, 40, 100, dt.datetime(2024, 3, 7, 10), 130.0),
    ]
    assert detail_ids(store) == [1, 2, 3, 4, 5, 6, 7, 9]
    log = statuses(store)
    assert log == {
        "till-1/transactions_20240305.csv": ("loaded", None),
        "till-1/transactions_20240308.csv": ("loaded", None),
    }
    before = (tx_rows(store), detail_ids(store))
    load.run_load(spark, feed_frame(spark, day_files), store)
    assert (tx_rows(store), detail_ids(store)) == before


def test_one_day_at_a_time_equals_both_at_once(spark, tmp_path, day_files):
    a = fresh_store(spark, tmp_path, "a")
    load.run_load(spark, feed_frame(spark, day_files), a)
    b = fresh_store(spark, tmp_path, "b")
    for f in day_files:
        load.run_load(spark, feed_frame(spark, [f]), b)
    assert tx_rows(a) == tx_rows(b)
    assert detail_ids(a) == detail_ids(b)
    assert statuses(b)["till-1/transactions_20240308.csv"] == ("loaded", None)


def variant(lines, index, **changes):
    cols = lines[index].split(",")
    names = ["TransactionID", "StoreID", "CustomerID", "TransactionDate", "TotalAmount",
             "TransactionDetailID", "TransactionID_1"]
    for k, v in changes.items():
        cols[names.index(k)] = v
    out = list(lines)
    out[index] = ",".join(cols)
    return out


@pytest.mark.parametrize(
    "lines,reason",
    [
        (variant(DAY1, 2, TransactionID_1="3"), "id_mismatch"),
        (variant(DAY1, 2, TransactionID="02"), "id_mismatch"),
        (variant(DAY1, 2, TransactionID_1=""), "id_mismatch"),
        (variant(DAY1, 2, TransactionID="", TransactionID_1=""), "id_mismatch"),
        (variant(DAY1, 2, TransactionID="abc", TransactionID_1="abc"), "bad_key"),
        (variant(DAY1, 2, TransactionDetailID=""), "bad_key"),
        (variant(DAY1, 1, TotalAmount="251.00"), "conflicting_version"),
        (DAY1 + [DAY1[3]], "detail_key"),
    ],
)
def test_faulty_file_is_rejected_whole(spark, tmp_path, lines, reason):
    store = fresh_store(spark, tmp_path)
    log = load.run_load(spark, feed_frame(spark, [("t/f.csv", D1, lines)]), store).collect()
    assert [(r["status"], r["reason"], r["new_transactions"]) for r in log] == [("rejected", reason, 0)]
    assert tx_rows(store) == [] and detail_ids(store) == []


def test_decimal_key_spelling_loads(spark, tmp_path):
    lines = variant(DAY1, 2, TransactionID="8.0", TransactionID_1="8.0")
    store = fresh_store(spark, tmp_path)
    load.run_load(spark, feed_frame(spark, [("t/f.csv", D1, lines)]), store)
    assert 8 in {r[0] for r in tx_rows(store)}


def test_edit_of_stored_transaction_is_ignored(spark, tmp_path):
    store = fresh_store(spark, tmp_path)
    load.run_load(spark, feed_frame(spark, [("t/a.csv", D1, DAY1)]), store)
    edited = variant(DAY1, 1, TotalAmount="999.00") + [DAY2_EXTRA[1]]
    log = load.run_load(spark, feed_frame(spark, [("t/b.csv", D2, edited)]), store).collect()
    assert [(r["status"], r["new_transactions"], r["new_details"]) for r in log] == [("loaded", 1, 1)]
    assert [r for r in tx_rows(store) if r[0] == 1][0][4] == 250.0


def test_header_only_feed_creates_empty_tables(spark, tmp_path):
    store = fresh_store(spark, tmp_path)
    load.run_load(spark, feed_frame(spark, []), store)
    assert store.transactions().count() == 0 and store.details().count() == 0


def test_leftover_details_are_not_stored_twice(spark, tmp_path):
    # Details of transaction 7 stored by a load that stopped before its transactions.
    store = TableStore(spark, str(tmp_path / "s"))
    store.seed(
        spark.createDataFrame([], TRANSACTION_SCHEMA),
        spark.createDataFrame([(9, 7, 502, None, 1, 130.0, 130.0)], DETAIL_SCHEMA),
    )
    load.run_load(spark, feed_frame(spark, [("t/b.csv", D2, DAY1 + DAY2_EXTRA)]), store)
    assert detail_ids(store) == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert store.details().where("TransactionDetailID = 9").count() == 1


def test_detail_stored_under_another_transaction_rejects(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    store.seed(
        spark.createDataFrame([], TRANSACTION_SCHEMA),
        spark.createDataFrame([(3, 42, 1, None, 1, 1.0, 1.0)], DETAIL_SCHEMA),
    )
    log = load.run_load(spark, feed_frame(spark, [("t/a.csv", D1, DAY1)]), store).collect()
    assert [(r["status"], r["reason"]) for r in log] == [("rejected", "detail_key")]


class Stop(Exception):
    pass


def test_resume_after_stop_between_writes(spark, tmp_path, day_files):
    clean = fresh_store(spark, tmp_path, "clean")
    load.run_load(spark, feed_frame(spark, day_files), clean)

    def stop(step):
        if step == "details_written":
            raise Stop()

    broken = fresh_store(spark, tmp_path, "broken")
    with pytest.raises(Stop):
        load.run_load(spark, feed_frame(spark, day_files), broken, on_step=stop)
    assert broken.transactions().count() == 0 and broken.details().count() == 8
    load.run_load(spark, feed_frame(spark, day_files), broken)
    assert tx_rows(broken) == tx_rows(clean)
    assert detail_ids(broken) == detail_ids(clean)
    assert statuses(broken) == statuses(clean)


def test_detail_key_shared_by_many_transactions(spark, tmp_path):
    """The first file stores the key; every later file that brings it under another transaction is rejected."""
    files = []
    for i in range(20):
        # Made-up sales: 150 transactions a file, all of which claim detail key 1 in turn.
        lines = [f"{n},1,,2024-03-04,5.0,{1 if n % 150 == i else 10_000 + n},{n},7,,1,5.0,5.0" for n in range(i * 150, i * 150 + 150)]
        files.append((f"till/{i:02d}.csv", D1 + dt.timedelta(days=i), lines))
    store = fresh_store(spark, tmp_path)
    load.run_load(spark, feed_frame(spark, files), store)
    log = statuses(store)
    assert log["till/00.csv"] == ("loaded", None)
    assert {log[name] for name, *_ in files[1:]} == {("rejected", "detail_key")}
    assert store.transactions().count() == 150


def _records(df):
    return [tuple(r) for r in df.collect()]


def _canon(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_set_based_load_equals_sequential_rules(spark, tmp_path, data_dir, folder):
    import pandas as pd

    tables = f"{data_dir}/{folder}"
    feed = catalog.feed_rows(spark, tables)
    stx, sdet = catalog.loaded_transactions(spark, tables), catalog.loaded_details(spark, tables)
    store = TableStore(spark, str(tmp_path / "s"))
    store.seed(stx, sdet)
    load.run_load(spark, feed, store)

    def pdf(df):
        return pd.DataFrame.from_records(_records(df), columns=df.columns).astype(object)

    norm = normalize_feed(feed)
    files = pdf(norm.verdicts.select("FeedFile", "LandedAt", "accepted"))
    final_tx, final_det, status = load_sequentially(
        files, pdf(norm.transactions), pdf(norm.details), pdf(stx), pdf(sdet)
    )
    got_status = {r["FeedFile"]: r["status"] for r in store.load_log().collect()}
    assert got_status == status

    def norm_rows(df):
        out = []
        for r in df.itertuples(index=False, name=None):
            out.append(tuple(None if (v is None or v is pd.NaT or (isinstance(v, float) and v != v)) else
                             (int(v) if isinstance(v, float) and v.is_integer() else v) for v in r))
        return _canon(out)

    assert norm_rows(pdf(store.transactions())) == norm_rows(final_tx[list(TRANSACTION_SCHEMA.names)])
    assert norm_rows(pdf(store.details())) == norm_rows(final_det[list(DETAIL_SCHEMA.names)])


def test_landing_delay_counts_days_from_sale(spark, day_files):
    from kassaflow.plans import audit

    norm = normalize_feed(feed_frame(spark, day_files))
    got = [tuple(r) for r in audit.landing_delay(norm.transactions, norm.verdicts).collect()]
    # The first file lands on 03-05: two sales of 03-04 (1 day) and three of
    # 03-06 (-1). The second lands on 03-08 with the same five (4 and 2 days)
    # and the sale of 03-07 (1 day). Transaction 3 has no readable date.
    assert got == [("till-1", -1, 3), ("till-1", 1, 3), ("till-1", 2, 3), ("till-1", 4, 2)]
