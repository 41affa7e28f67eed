import duckdb
import pytest

from kassaflow import jobs
from kassaflow.operators.baskets import PRODUCTS_BOUGHT_TOGETHER_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pairs_equal_the_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = sorted(tuple(r) for r in jobs.products_bought_together(spark, tables).collect())
    db = duckdb.connect()
    db.execute(f"CREATE VIEW loaded_details AS SELECT * FROM '{tables}/loaded_details.parquet'")
    want = sorted(db.execute(PRODUCTS_BOUGHT_TOGETHER_SQL).fetchall())
    assert len(got) > 0 and [r[:5] for r in got] == [r[:5] for r in want]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in want])
