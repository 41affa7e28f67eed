"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node.

    ``links`` has columns ``a`` and ``b`` (bigint). Returns ``id`` and
    ``component_id`` for each node with a link to another node; links of a node
    to itself and repeated links change nothing.

    Links are rewired until every node hangs on the smallest node of its
    component: a node first hands its larger neighbours, then its smaller ones,
    to the smallest node next to it. The number of links never grows and about
    the logarithm of the number of nodes of rounds suffices. Minimums are taken
    before the shuffle, so a node with very many links costs no single task.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.where("a <> b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = stored(small.where("a <> b").distinct(), "links")
        found = links.agg(
            F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("a", "b"))
        ).first()
        if found == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        state = found
