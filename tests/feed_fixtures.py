"""Hand-made feed lines and store rows shared by the tests."""

from kassaflow.schemas import FEED_SCHEMA

HEADER = [
    "TransactionID", "StoreID", "CustomerID", "TransactionDate", "TotalAmount",
    "TransactionDetailID", "TransactionID_1", "ProductID", "CampaignID", "Quantity",
    "TotalPrice", "PriceAtPurchase",
]

# A made-up day of till lines: repeated transaction fields on each line, a
# padded date-only value, an unreadable date, a fraction of a second, an
# unknown store, a missing store and a missing amount.
DAY1 = [
    "1,10,100,2024-03-04 09:15:00,250.00,1,1,501,,2,100.00,50.00",
    "1,10,100,2024-03-04T09:15:00,250.00,2,1,502,7,1,150.00,150.00",
    "2,20,, 2024-03-04 ,80.00,3,2,501,NA,1,80.00,80.00",
    "3,10,101,not-a-date,40.00,4,3,503,,4,40.00,10.00",
    "4,99,102,2024-03-06 18:30:45.750,60.00,5,4,503,,6,60.00,10.00",
    "5,,103,2024-03-06 18:05:00,30.00,6,5,504,,1,30.00,30.00",
    "6,30,104,2024-03-06 12:00:00,,7,6,504,,1,30.00,30.00",
]
# The next day's file repeats day 1 and adds a late line for transaction 3
# and one new transaction.
DAY2_EXTRA = [
    "3,10,101,not-a-date,40.00,8,3,505,,1,5.00,5.00",
    "7,40,100,2024-03-07 10:00:00,130.00,9,7,502,,1,130.00,130.00",
]
STORES = [(10, "North"), (20, "South"), (30, "East"), (40, "South"), (50, "West")]


def split_line(line):
    return [None if v == "" else v for v in line.split(",")]


def feed_frame(spark, files):
    """files: list of (FeedFile, LandedAt, [csv lines]) -> feed_rows DataFrame."""
    rows = []
    for name, landed, lines in files:
        for line in lines:
            rows.append(tuple([name, landed] + split_line(line)))
    return spark.createDataFrame(rows, FEED_SCHEMA)
