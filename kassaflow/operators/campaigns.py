"""What campaigns sold, and what they cost against the regular price of the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassaflow.operators.reports import exact_part, money_total
from kassaflow.session import materialized


def _product_day() -> list[Column]:
    return [F.col("ProductID"), F.to_date("sold").alias("day")]


def with_regular_price(lines: DataFrame) -> DataFrame:
    """Campaign lines with ``regular``, the price of the latest regular line at or before their time.

    ``lines`` has ``ProductID``, ``sold`` (time of sale), ``CampaignID`` and
    ``PriceAtPurchase``. Of equally late regular lines the highest price counts;
    lines without a price are passed over. ``regular`` is null where the product
    or the time is, or where nothing came before.

    Both kinds of line are put in one order for each product and day, so a
    product on a large part of all receipts is many small groups. What a day
    starts with comes from one row for each earlier day of the product.
    """
    regular = F.col("CampaignID").isNull()
    timed = lines.where("ProductID IS NOT NULL AND sold IS NOT NULL")
    timed = timed.where(~regular | F.col("PriceAtPurchase").isNotNull())

    last = F.max(F.when(regular, F.struct("sold", F.col("PriceAtPurchase").alias("price"))))["price"]
    days = timed.groupBy(*_product_day()).agg(last.alias("last"))
    before = Window.partitionBy("ProductID").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select("ProductID", "day", F.last("last", ignorenulls=True).over(before).alias("opening"))

    # At equal times regular lines come first, the highest price last of them.
    so_far = Window.partitionBy("ProductID", "day").orderBy("sold", F.col("CampaignID").isNotNull(), "PriceAtPurchase")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    today = F.last(F.when(regular, F.col("PriceAtPurchase")), ignorenulls=True).over(so_far)
    priced = (
        timed.withColumn("day", F.to_date("sold"))
        .withColumn("today", today)
        .where(~regular)
        .join(opening, ["ProductID", "day"])
        .withColumn("regular", F.coalesce("today", "opening"))
        .select(*lines.columns, "regular")
    )
    untimed = lines.where(~regular & (F.col("ProductID").isNull() | F.col("sold").isNull()))
    return priced.unionByName(untimed.withColumn("regular", F.lit(None).cast("double")))


def campaign_discounts(transactions: DataFrame, details: DataFrame) -> DataFrame:
    """Lines, units, sales and discount of each campaign.

    The discount of a line is its quantity times the difference between the
    product's latest regular price and the price paid; it may be negative.
    ``unpriced_lines`` counts the lines for which one of the three is unknown.
    """
    times = transactions.select("TransactionID", F.col("TransactionDate").alias("sold"))
    lines = details.select("TransactionID", "ProductID", "CampaignID", "Quantity", "TotalPrice", "PriceAtPurchase")
    lines = materialized(lines.join(times, "TransactionID", "left").drop("TransactionID"), "priced-lines")
    saved = F.col("Quantity") * (exact_part(F.col("regular")) - exact_part(F.col("PriceAtPurchase")))
    return (
        with_regular_price(lines)
        .withColumn("saved", saved)
        .groupBy("CampaignID")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("Quantity"), F.lit(0)).alias("units"),
            money_total(F.col("TotalPrice")).alias("sales"),
            F.coalesce(F.sum("saved").cast("double"), F.lit(0.0)).alias("discount"),
            F.count_if(F.col("saved").isNull()).alias("unpriced_lines"),
        )
    )


CAMPAIGN_DISCOUNTS_SQL = """
WITH lines AS (
  SELECT d.*, t.TransactionDate AS sold
  FROM loaded_details d LEFT JOIN loaded_transactions t ON d.TransactionID = t.TransactionID
), regular AS (
  SELECT ProductID, sold, MAX(PriceAtPurchase) AS price FROM lines
  WHERE CampaignID IS NULL AND ProductID IS NOT NULL AND sold IS NOT NULL AND PriceAtPurchase IS NOT NULL
  GROUP BY ProductID, sold
), priced AS (
  SELECT c.*, c.Quantity * (CAST(r.price AS DECIMAL(18,2)) - CAST(c.PriceAtPurchase AS DECIMAL(18,2))) AS saved
  FROM (SELECT * FROM lines WHERE CampaignID IS NOT NULL) c
  ASOF LEFT JOIN regular r ON c.ProductID = r.ProductID AND c.sold >= r.sold
)
SELECT CampaignID, COUNT(*) AS lines, CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CAST(TotalPrice AS DECIMAL(18,2))), 0) AS DOUBLE) AS sales,
       CAST(COALESCE(SUM(saved), 0) AS DOUBLE) AS discount, COUNT(*) FILTER (WHERE saved IS NULL) AS unpriced_lines
FROM priced GROUP BY CampaignID
"""
