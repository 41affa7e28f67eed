"""Brute-force, one-file-at-a-time application of the load rules in pandas.

Used only by tests, on small inputs, as an independent statement of the
rules that the set-based Spark load must reproduce exactly.
"""

from __future__ import annotations

import pandas as pd


def load_sequentially(files: pd.DataFrame, tx: pd.DataFrame, det: pd.DataFrame,
                      stored_tx: pd.DataFrame, stored_det: pd.DataFrame):
    """files: FeedFile, LandedAt, accepted; tx: typed distinct transaction rows
    with FeedFile; det: typed detail rows with FeedFile (one per line).
    Returns (final transactions, final details, {FeedFile: status})."""
    stored_ids = set(stored_tx["TransactionID"].dropna().astype("int64"))
    stored_keys = {}
    for d, t in zip(stored_det["TransactionDetailID"], stored_det["TransactionID"]):
        stored_keys[int(d)] = None if pd.isna(t) else int(t)
    new_tx_rows, new_det_rows, status = [], [], {}
    tx_by_file = dict(tuple(tx.groupby("FeedFile")))
    det_by_file = dict(tuple(det.groupby("FeedFile")))
    for _, f in files.sort_values(["LandedAt", "FeedFile"]).iterrows():
        name = f["FeedFile"]
        if not f["accepted"]:
            status[name] = "rejected"
            continue
        ftx = tx_by_file.get(name, tx.iloc[0:0])
        fdet = det_by_file.get(name, det.iloc[0:0])
        new_ids = set(int(t) for t in ftx["TransactionID"]) - stored_ids
        ntx = ftx[ftx["TransactionID"].isin(new_ids)]
        ndet = fdet[fdet["TransactionID"].isin(new_ids)]
        bad = ntx["TransactionID"].duplicated().any() or ndet["TransactionDetailID"].duplicated().any()
        keep = []
        for _, r in ndet.iterrows():
            d, t = int(r["TransactionDetailID"]), int(r["TransactionID"])
            if d in stored_keys:
                if stored_keys[d] != t:
                    bad = True
                keep.append(False)
            else:
                keep.append(True)
        if bad:
            status[name] = "rejected"
            continue
        if not new_ids:
            status[name] = "nothing_new"
            continue
        status[name] = "loaded"
        stored_ids |= new_ids
        new_tx_rows.append(ntx)
        kept = ndet[keep] if len(ndet) else ndet
        for d, t in zip(kept["TransactionDetailID"], kept["TransactionID"]):
            stored_keys[int(d)] = int(t)
        new_det_rows.append(kept)
    cols_t = list(stored_tx.columns)
    cols_d = list(stored_det.columns)
    final_tx = pd.concat([stored_tx] + [r[cols_t] for r in new_tx_rows], ignore_index=True)
    final_det = pd.concat([stored_det] + [r[cols_d] for r in new_det_rows], ignore_index=True)
    return final_tx, final_det, status
