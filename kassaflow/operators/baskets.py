"""Which products customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(details: DataFrame) -> DataFrame:
    """Every pair of products that share a basket, with how far that exceeds chance.

    A basket is the set of products of one transaction; lines without a
    transaction or a product are left out. ``lift`` is the number of shared
    baskets over the number expected if both products were bought
    independently. Pairs are counted before the shuffle, so a product on a
    large part of all receipts does not gather in one task.
    """
    items = (
        details.where(F.col("TransactionID").isNotNull() & F.col("ProductID").isNotNull())
        .select("TransactionID", "ProductID")
        .distinct()
    )
    baskets = items.agg(F.count_distinct("TransactionID")).first()[0]
    held = items.groupBy("ProductID").agg(F.count(F.lit(1)).alias("baskets"))
    a = items.select("TransactionID", F.col("ProductID").alias("product_a"))
    b = items.select("TransactionID", F.col("ProductID").alias("product_b"))
    return (
        a.join(b, "TransactionID")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets_both"))
        .join(held.select(F.col("ProductID").alias("product_a"), F.col("baskets").alias("baskets_a")), "product_a")
        .join(held.select(F.col("ProductID").alias("product_b"), F.col("baskets").alias("baskets_b")), "product_b")
        .withColumn("lift", F.col("baskets_both") * F.lit(float(baskets)) / (F.col("baskets_a").cast("double") * F.col("baskets_b")))
        .select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", "lift")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
  SELECT DISTINCT TransactionID, ProductID FROM loaded_details
  WHERE TransactionID IS NOT NULL AND ProductID IS NOT NULL
), held AS (SELECT ProductID, COUNT(*) AS baskets FROM items GROUP BY ProductID),
pairs AS (
  SELECT a.ProductID AS product_a, b.ProductID AS product_b, COUNT(*) AS baskets_both
  FROM items a JOIN items b ON a.TransactionID = b.TransactionID AND a.ProductID < b.ProductID
  GROUP BY a.ProductID, b.ProductID
)
SELECT product_a, product_b, baskets_both, x.baskets AS baskets_a, y.baskets AS baskets_b,
       CAST(baskets_both AS DOUBLE) * (SELECT COUNT(DISTINCT TransactionID) FROM items)
         / (CAST(x.baskets AS DOUBLE) * y.baskets) AS lift
FROM pairs JOIN held x ON x.ProductID = product_a JOIN held y ON y.ProductID = product_b
"""
