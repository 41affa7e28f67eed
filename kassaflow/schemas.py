"""Schemas of the feed and of the stored tables."""

from pyspark.sql import types as T

# The twelve business columns of a feed line, in header order. The header
# repeats TransactionID; the second copy is kept as TransactionID_1.
TRANSACTION_FEED_COLUMNS = ["TransactionID", "StoreID", "CustomerID", "TransactionDate", "TotalAmount"]
DETAIL_FEED_COLUMNS = [
    "TransactionDetailID",
    "TransactionID_1",
    "ProductID",
    "CampaignID",
    "Quantity",
    "TotalPrice",
    "PriceAtPurchase",
]
BUSINESS_COLUMNS = TRANSACTION_FEED_COLUMNS + DETAIL_FEED_COLUMNS

FEED_SCHEMA = T.StructType(
    [
        T.StructField("FeedFile", T.StringType(), False),
        T.StructField("LandedAt", T.TimestampNTZType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in BUSINESS_COLUMNS]
)

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("TransactionID", T.LongType(), True),
        T.StructField("StoreID", T.LongType(), True),
        T.StructField("CustomerID", T.LongType(), True),
        T.StructField("TransactionDate", T.TimestampNTZType(), True),
        T.StructField("TotalAmount", T.DoubleType(), True),
    ]
)
TRANSACTION_COLUMNS = TRANSACTION_SCHEMA.names

DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("TransactionDetailID", T.LongType(), True),
        T.StructField("TransactionID", T.LongType(), True),
        T.StructField("ProductID", T.LongType(), True),
        T.StructField("CampaignID", T.LongType(), True),
        T.StructField("Quantity", T.LongType(), True),
        T.StructField("TotalPrice", T.DoubleType(), True),
        T.StructField("PriceAtPurchase", T.DoubleType(), True),
    ]
)
DETAIL_COLUMNS = DETAIL_SCHEMA.names

STORE_SCHEMA = T.StructType(
    [
        T.StructField("StoreID", T.LongType(), True),
        T.StructField("StoreName", T.StringType(), True),
    ]
)

# One row per processed feed file, written after the file's rows are stored.
LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("FeedFile", T.StringType(), False),
        T.StructField("LandedAt", T.TimestampNTZType(), True),
        T.StructField("load_order", T.LongType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("reason", T.StringType(), True),
        T.StructField("new_transactions", T.LongType(), False),
        T.StructField("new_details", T.LongType(), False),
        T.StructField("batch_id", T.StringType(), True),
    ]
)

# Joined form of the two stored tables: one row per detail plus one per
# transaction without details.
STORED_JOINED_COLUMNS = TRANSACTION_COLUMNS + [c for c in DETAIL_COLUMNS if c != "TransactionID"]
