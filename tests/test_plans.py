import contextlib
import io

import pytest

from kassaflow import jobs
from kassaflow.plans.load import stored_among

REPORTS = [
    "sales_by_store", "sales_by_store_id", "sales_by_store_name", "mean_store_total_by_name",
    "store_sales_share", "transactions_with_store", "transactions_per_day", "daily_store_sales",
    "activity_heatmap", "activity_by_date_hour", "items_vs_amount", "items_amount_correlation",
    "amount_reconciliation", "transactions_missing_details", "check_foreign_key", "check_store_names",
    "normalize_feed", "normalize_feed_details", "validate_feed_files", "feed_quality_by_file",
    "new_transactions", "new_details", "conflicting_versions", "check_primary_key", "cast_keys",
    "parse_iso_timestamp", "parse_mixed_timestamp",
]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_nested_loops(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in text


def test_flagship_prunes_and_aggregates_before_joining(spark, data_dir):
    text = plan_text(jobs.sales_by_store(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<StoreID:bigint,TotalAmount:double>" in text
    assert "PushedFilters: [IsNotNull(StoreID)]" in text
    head = text.split("\n\n")[0]
    assert head.index("HashJoin") < head.rindex("HashAggregate")


def test_key_check_scans_only_key_columns(spark, data_dir):
    text = plan_text(jobs.transactions_missing_details(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<TransactionID:bigint>" in text


def test_stored_rows_are_looked_up_without_a_shuffle(spark, tmp_path):
    for name, rows in (("stored", 200_000), ("keys", 500)):
        spark.range(rows).withColumnRenamed("id", "TransactionID").write.parquet(f"{tmp_path}/{name}")
    found = stored_among(*(spark.read.parquet(f"{tmp_path}/{name}") for name in ("stored", "keys")))
    text = plan_text(found)
    assert "BroadcastHashJoin" in text and "Exchange" not in text.replace("BroadcastExchange", "")
    assert found.count() == 500
