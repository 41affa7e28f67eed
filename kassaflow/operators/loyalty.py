"""Whether loyalty customers stay: retention by month of the first sale, and the chance of another sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassaflow.operators.reports import exact_part, large_part, money_value
from kassaflow.session import materialized

#: Days of a period; a forecast is for the next one.
PERIOD_DAYS = 28
#: Periods whose sales describe a customer, and later ones that show who came back.
HISTORY, LEARNED = 6, 4
#: Groups of customers by number of sales: 0, 1, 2, up to 4, 8 and 16, and more.
LEVELS = 7
#: Customers that a group is thought to have had already, with the returns of the wider group.
PRIOR = 5.0


def _known(transactions: DataFrame) -> DataFrame:
    return transactions.where("CustomerID IS NOT NULL AND TransactionDate IS NOT NULL")


def customer_retention(transactions: DataFrame) -> DataFrame:
    """How many customers of each month's new ones buy again in later months, and for how much.

    A customer belongs to the cohort of the month of the first sale. Months in
    which nobody of a cohort bought are absent. Sales without a customer or a
    date are left out. Sales are summed by customer and month before they are
    shuffled, so a customer with very many of them costs no more than others.
    """
    amount, date = F.col("TotalAmount"), F.to_date("TransactionDate")
    months = _known(transactions).groupBy("CustomerID", F.trunc(date, "month").alias("month")).agg(
        F.sum(exact_part(amount)).alias("exact"), F.sum(large_part(amount)).alias("large")
    )
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("CustomerID")))
    later = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    active = months.groupBy("cohort", later.cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("active"), money_value(F.sum("exact"), F.sum("large")).alias("spend")
    )
    # All customers of a cohort buy in its own month.
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "months_later", everyone.alias("customers"), "active", "spend")


CUSTOMER_RETENTION_SQL = """
WITH sales AS (
  SELECT CustomerID, CAST(date_trunc('month', TransactionDate) AS DATE) AS month,
         CAST(TotalAmount AS DECIMAL(18,2)) AS amount
  FROM loaded_transactions WHERE CustomerID IS NOT NULL AND TransactionDate IS NOT NULL
), firsts AS (SELECT CustomerID, MIN(month) AS cohort FROM sales GROUP BY CustomerID),
sizes AS (SELECT cohort, COUNT(*) AS customers FROM firsts GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, customers,
       COUNT(DISTINCT CustomerID) AS active, CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS spend
FROM sales JOIN firsts USING (CustomerID) JOIN sizes USING (cohort)
GROUP BY cohort, month, customers
"""


def _sales_by_period(transactions: DataFrame) -> DataFrame:
    """Per customer: the number of sales in each of the latest periods, latest first, and the period of the first sale."""
    known = _known(transactions)
    day = F.to_date("TransactionDate")
    last = known.agg(F.max(day)).first()[0]
    period = F.floor(F.date_diff(F.lit(last).cast("date"), day) / PERIOD_DAYS)
    counts = [F.count_if(F.col("period") == p) for p in range(1 + LEARNED + HISTORY)]
    return known.select("CustomerID", period.alias("period")).groupBy("CustomerID").agg(
        F.array(*counts).alias("sales"), F.max("period").alias("first")
    )


def _group(period: int) -> Column:
    """The group of a customer by the sales up to ``period``: how many there were, and how long ago the last one was."""
    past = [F.col("sales")[p] for p in range(period, period + HISTORY)]
    number = sum(past[1:], past[0])
    level = F.when(number == 0, 0).otherwise(F.least(1 + F.ceil(F.log2(number)), F.lit(LEVELS - 1)))
    age = F.coalesce(*(F.when(n > 0, i) for i, n in enumerate(past)), F.lit(HISTORY))
    return (level * (HISTORY + 1) + age).cast("int")


def _chances(customers: DataFrame, period: int) -> list[float]:
    """For each group, the share that came back in the next period, learned from sales up to ``period``.

    A small group is drawn towards customers with as many sales, and those towards all.
    """
    seen = F.explode(
        F.array(
            *(
                F.struct(_group(p).alias("group"), (F.col("sales")[p - 1] > 0).alias("back"), (F.col("first") >= p).alias("known"))
                for p in range(period + 1, period + 1 + LEARNED)
            )
        )
    )
    # One row for each group, whatever the number of customers.
    counted = customers.select(seen.alias("s")).where("s.known").groupBy("s.group").agg(F.count_if("s.back"), F.count(F.lit(1)))
    groups = {group: (back, number) for group, back, number in counted.collect()}

    def share(members: range, otherwise: float, prior: float = PRIOR) -> float:
        back, number = (sum(groups.get(g, (0, 0))[i] for g in members) for i in (0, 1))
        return (back + prior * otherwise) / (number + prior)

    width = HISTORY + 1
    overall = share(range(LEVELS * width), 0.5, 1.0)
    levels = [share(range(n * width, (n + 1) * width), overall) for n in range(LEVELS)]
    return [share(range(g, g + 1), levels[g // width]) for g in range(LEVELS * width)]


def customer_return_forecast(transactions: DataFrame) -> DataFrame:
    """How likely each customer is to buy within the four weeks after the last sale of all.

    Customers with about as many sales, the last of them about as long ago, came
    back in a certain share in the weeks before; that share is the probability.
    ``past_probability`` is the same forecast made four weeks earlier from what was
    known then, to be held against ``returned``. Both are null for customers whose
    first sale came later. Sales without a customer or a date are left out.
    """
    customers = materialized(_sales_by_period(transactions), "sales-by-period")

    def probability(period: int) -> Column:
        return F.array(*map(F.lit, _chances(customers, period)))[_group(period)]

    old = F.col("first") >= 1
    return customers.select(
        "CustomerID",
        probability(0).alias("probability"),
        F.when(old, probability(1)).alias("past_probability"),
        F.when(old, F.col("sales")[0] > 0).alias("returned"),
    )
