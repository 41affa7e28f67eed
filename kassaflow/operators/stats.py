"""Amount distribution, outliers and basket-size statistics.

Quantiles are exact without gathering the values anywhere: a selection by
bucket counts narrows, level by level, the value range that holds each
wanted rank. Each level is one distributed aggregate whose result is at most
``buckets`` rows per open range, so the driver only ever sees bounded
summaries, whatever the table size. An approximate variant uses Spark's
``percentile_approx`` sketch for a single pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Wide enough for any amount a feed can hold in practice.
MONEY = "decimal(38,2)"
QUARTILES = (0.25, 0.5, 0.75)
SELECTION_BUCKETS = 1024


def _value_stats(values: DataFrame) -> tuple[int, float | None, float | None]:
    row = values.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    return int(row["n"]), row["lo"], row["hi"]


def values_at_ranks(values: DataFrame, ranks: list[int], n: int, lo: float, hi: float,
                    buckets: int = SELECTION_BUCKETS) -> dict[int, float]:
    """Exact values at the given 0-based ranks of the sorted column ``v``.

    Open ranges start as [lo, hi]. Each round splits every open range into
    ``buckets`` equal-width buckets and counts, per bucket, the values and
    their min and max in one aggregate. Bucketing is monotone in the value, so
    a bucket's values are exactly those between its min and max; a rank whose
    bucket has a single distinct value is resolved, otherwise that bucket is
    the rank's next open range.
    """
    found: dict[int, float] = {}
    # open ranges: (low, high, number of values below low) -> wanted ranks
    open_ranges: dict[tuple[float, float, int], set[int]] = {(lo, hi, 0): set(ranks)}
    while open_ranges:
        specs = list(open_ranges.items())
        range_id = None
        bucket = None
        in_any = None
        for i, ((a, b, _), _) in enumerate(specs):
            width = (b - a) / buckets
            inside = (F.col("v") >= F.lit(a)) & (F.col("v") <= F.lit(b))
            k = F.least(F.floor((F.col("v") - F.lit(a)) / F.lit(width)), F.lit(buckets - 1)).cast("int")
            range_id = F.when(inside, F.lit(i)) if range_id is None else range_id.when(inside, F.lit(i))
            bucket = F.when(inside, k) if bucket is None else bucket.when(inside, k)
            in_any = inside if in_any is None else (in_any | inside)
        summary = (
            values.where(in_any)
            .groupBy(range_id.alias("r"), bucket.alias("k"))
            .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("mn"), F.max("v").alias("mx"))
            .collect()
        )
        per_range: dict[int, list] = {}
        for row in summary:
            per_range.setdefault(row["r"], []).append(row)
        next_ranges: dict[tuple[float, float, int], set[int]] = {}
        for i, ((a, b, below), wanted) in enumerate(specs):
            cum = below
            for row in sorted(per_range.get(i, []), key=lambda r: r["k"]):
                hit = {r for r in wanted if cum <= r < cum + row["c"]}
                if hit:
                    if row["mn"] == row["mx"]:
                        for r in hit:
                            found[r] = row["mn"]
                    else:
                        next_ranges.setdefault((row["mn"], row["mx"], cum), set()).update(hit)
                cum += row["c"]
        open_ranges = next_ranges
    return found


def exact_quantiles(values: DataFrame, probs=QUARTILES) -> tuple[int, list[float | None]]:
    """(n, quantiles) of the non-null doubles in column ``v``; the q-quantile is
    the value at position q*(n-1), linearly interpolated."""
    values = values.where(F.col("v").isNotNull())
    n, lo, hi = _value_stats(values)
    if n == 0:
        return 0, [None for _ in probs]
    positions = [q * (n - 1) for q in probs]
    ranks = sorted({math.floor(p) for p in positions} | {math.ceil(p) for p in positions})
    if lo == hi:
        at = {r: lo for r in ranks}
    else:
        at = values_at_ranks(values, ranks, n, lo, hi)
    out = []
    for p in positions:
        below, above = at[math.floor(p)], at[math.ceil(p)]
        out.append(below + (above - below) * (p - math.floor(p)))
    return n, out


QUARTILE_SCHEMA = T.StructType(
    [T.StructField("n", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in ["q1", "median", "q3", "iqr", "lower_fence", "upper_fence"]]
)


def _quartile_row(n, q1, med, q3, k=1.5):
    if n == 0 or q1 is None:
        return (n, None, None, None, None, None, None)
    iqr = q3 - q1
    return (n, q1, med, q3, iqr, q1 - k * iqr, q3 + k * iqr)


def amount_quartiles(spark: SparkSession, transactions: DataFrame, k: float = 1.5) -> DataFrame:
    """Exact quartiles, spread and outlier fences of the non-null amounts (one row)."""
    n, (q1, med, q3) = exact_quantiles(transactions.select(F.col("TotalAmount").alias("v")))
    return spark.createDataFrame([_quartile_row(n, q1, med, q3, k)], QUARTILE_SCHEMA)


AMOUNT_QUARTILES_SQL = """
WITH q AS (
  SELECT COUNT(TotalAmount) AS n,
         quantile_cont(TotalAmount, 0.25) AS q1, quantile_cont(TotalAmount, 0.5) AS median,
         quantile_cont(TotalAmount, 0.75) AS q3
  FROM loaded_transactions
)
SELECT n, q1, median, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM q
"""


def _outliers(transactions: DataFrame, lower: float | None, upper: float | None) -> DataFrame:
    if lower is None:
        return transactions.where(F.lit(False)).select(
            "TransactionID", "TotalAmount", F.lit(None).cast("string").alias("side")
        )
    side = F.when(F.col("TotalAmount") < F.lit(lower), "low").when(F.col("TotalAmount") > F.lit(upper), "high")
    return (
        transactions.where((F.col("TotalAmount") < F.lit(lower)) | (F.col("TotalAmount") > F.lit(upper)))
        .select("TransactionID", "TotalAmount", side.alias("side"))
    )


def amount_outliers(transactions: DataFrame, k: float = 1.5) -> DataFrame:
    """Transactions whose amount lies more than k IQRs outside the exact quartiles."""
    n, (q1, _, q3) = exact_quantiles(transactions.select(F.col("TotalAmount").alias("v")))
    row = _quartile_row(n, q1, None, q3, k)
    return _outliers(transactions, row[5], row[6])


AMOUNT_OUTLIERS_SQL = """
WITH q AS (
  SELECT quantile_cont(TotalAmount, 0.25) AS q1, quantile_cont(TotalAmount, 0.75) AS q3 FROM loaded_transactions
), f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT t.TransactionID, t.TotalAmount, CASE WHEN t.TotalAmount < f.lo THEN 'low' ELSE 'high' END AS side
FROM loaded_transactions t, f
WHERE t.TotalAmount < f.lo OR t.TotalAmount > f.hi
"""

# Relative rank error of the sketch is 1 / accuracy.
APPROX_ACCURACY = 10000


def amount_quartiles_approx(transactions: DataFrame, k: float = 1.5, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Quartiles and fences from one sketch pass; each quartile is an actual
    amount whose rank is within n/accuracy of the exact position."""
    v = F.col("TotalAmount")
    q = (
        transactions.agg(
            F.count(v).alias("n"),
            F.percentile_approx(v, list(QUARTILES), accuracy).alias("qs"),
        )
    )
    q1, med, q3 = (F.col("qs").getItem(i) for i in range(3))
    iqr = q3 - q1
    return q.select(
        "n",
        q1.alias("q1"),
        med.alias("median"),
        q3.alias("q3"),
        iqr.alias("iqr"),
        (q1 - F.lit(k) * iqr).alias("lower_fence"),
        (q3 + F.lit(k) * iqr).alias("upper_fence"),
    )


def amount_outliers_approx(transactions: DataFrame, k: float = 1.5, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Outliers by the approximate fences; one set of fences is fixed for all rows."""
    row = amount_quartiles_approx(transactions, k, accuracy).first()
    return _outliers(transactions, row["lower_fence"], row["upper_fence"])


HISTOGRAM_SCHEMA = "bin int, lower double, upper double, transactions bigint"


def amount_histogram(spark: SparkSession, transactions: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of non-null amounts in ``bins`` equal-width bins between min and max.

    The last bin is closed; empty bins are kept with 0; if all amounts are
    equal every value falls in bin 1. The bin of each row is computed with
    the scalar min and max as literals, so the count is one partial aggregate.
    """
    values = transactions.select(F.col("TotalAmount").alias("v")).where(F.col("v").isNotNull())
    n, lo, hi = _value_stats(values)
    if n == 0:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(1)
    else:
        raw = (F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1).cast("int")
        b = F.when(F.col("v") == F.lit(hi), F.lit(bins)).otherwise(F.least(raw, F.lit(bins)))
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("transactions"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
            F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        )
        .orderBy("bin")
    )


AMOUNT_HISTOGRAM_SQL = """
WITH s AS (
  SELECT MIN(TotalAmount) AS lo, MAX(TotalAmount) AS hi, (MAX(TotalAmount) - MIN(TotalAmount)) / 20.0 AS w
  FROM loaded_transactions WHERE TotalAmount IS NOT NULL
), b AS (
  SELECT CASE WHEN s.w = 0 THEN 1 WHEN t.TotalAmount = s.hi THEN 20
              ELSE LEAST(CAST(FLOOR((t.TotalAmount - s.lo) / s.w) AS INTEGER) + 1, 20) END AS bin
  FROM loaded_transactions t, s WHERE t.TotalAmount IS NOT NULL
), g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT g.bin, s.lo + (g.bin - 1) * s.w AS lower, s.lo + g.bin * s.w AS upper,
       (SELECT COUNT(*) FROM b WHERE b.bin = g.bin) AS transactions
FROM g, s WHERE s.lo IS NOT NULL
"""


def items_vs_amount(transactions: DataFrame, details: DataFrame) -> DataFrame:
    """Per transaction with details: summed quantity (items), line count and amount.

    Details are reduced to one row per TransactionID before the join.
    """
    per_tx = details.groupBy("TransactionID").agg(
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("bigint").alias("items"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_tx.join(transactions.select("TransactionID", "TotalAmount"), "TransactionID", "inner").select(
        "TransactionID", "items", "lines", "TotalAmount"
    )


ITEMS_VS_AMOUNT_SQL = """
SELECT t.TransactionID, CAST(COALESCE(SUM(d.Quantity), 0) AS BIGINT) AS items, COUNT(*) AS lines, t.TotalAmount
FROM loaded_transactions t JOIN loaded_details d ON d.TransactionID = t.TransactionID
GROUP BY t.TransactionID, t.TotalAmount
"""


def items_amount_correlation(transactions: DataFrame, details: DataFrame) -> DataFrame:
    """Pearson correlation of items and amount over transactions with details.

    Population covariance over the product of population standard deviations;
    null when fewer than two rows or a constant column.
    """
    pairs = items_vs_amount(transactions, details).where(F.col("TotalAmount").isNotNull())
    x = F.col("items").cast("double")
    y = F.col("TotalAmount")
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("cov"),
        F.stddev_pop(x).alias("sx"),
        F.stddev_pop(y).alias("sy"),
    )
    r = F.when((F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
               F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))
    return agg.select(F.col("n").cast("bigint").alias("n"), r.alias("r"))


ITEMS_AMOUNT_CORRELATION_SQL = """
WITH p AS (
  SELECT CAST(COALESCE(SUM(d.Quantity), 0) AS DOUBLE) AS items, t.TotalAmount AS amount
  FROM loaded_transactions t JOIN loaded_details d ON d.TransactionID = t.TransactionID
  WHERE t.TotalAmount IS NOT NULL
  GROUP BY t.TransactionID, t.TotalAmount
)
SELECT COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND stddev_pop(items) > 0 AND stddev_pop(amount) > 0
            THEN covar_pop(items, amount) / (stddev_pop(items) * stddev_pop(amount)) END AS r
FROM p
"""


def amount_reconciliation(transactions: DataFrame, details: DataFrame) -> DataFrame:
    """Transactions whose amount differs from the exact sum of their lines by
    more than half an öre, or that have a line without a price."""
    lines = details.groupBy("TransactionID").agg(
        F.coalesce(F.sum(F.col("TotalPrice").cast(MONEY)), F.lit(0).cast(MONEY)).alias("_lines"),
        F.max(F.col("TotalPrice").isNull()).alias("incomplete"),
    )
    tx = transactions.where(F.col("TotalAmount").isNotNull()).select("TransactionID", "TotalAmount")
    diff = F.col("TotalAmount").cast(MONEY) - F.col("_lines")
    return (
        tx.join(lines, "TransactionID", "inner")
        .select(
            "TransactionID",
            "TotalAmount",
            F.col("_lines").cast("double").alias("lines_total"),
            diff.cast("double").alias("difference"),
            "incomplete",
        )
        .where((F.abs(F.col("difference")) > 0.005) | F.col("incomplete"))
    )


AMOUNT_RECONCILIATION_SQL = """
WITH l AS (
  SELECT TransactionID, COALESCE(SUM(CAST(TotalPrice AS DECIMAL(18,2))), 0) AS lines_total,
         BOOL_OR(TotalPrice IS NULL) AS incomplete
  FROM loaded_details GROUP BY TransactionID
)
SELECT t.TransactionID, t.TotalAmount, CAST(l.lines_total AS DOUBLE) AS lines_total,
       CAST(CAST(t.TotalAmount AS DECIMAL(18,2)) - l.lines_total AS DOUBLE) AS difference, l.incomplete
FROM loaded_transactions t JOIN l ON l.TransactionID = t.TransactionID
WHERE t.TotalAmount IS NOT NULL
  AND (ABS(CAST(t.TotalAmount AS DECIMAL(18,2)) - l.lines_total) > 0.005 OR l.incomplete)
"""
