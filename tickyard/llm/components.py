"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyard.tables import cut_lineage


def _hooked(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step.  Every node points its larger neighbours (``larger``), or
    itself and its smaller neighbours, at the smallest node it can see."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = both.join(least, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return out.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``edges`` has two long columns ``a`` and ``b``.  Returns ``node, root``
    with one row per node that has a link to another node and is not itself
    the root.  The number of passes grows with the logarithm of the longest
    chain; every pass is a grouping and a join whose row count never exceeds
    the number of links, and each is written to the checkpoint folder.
    """
    current = cut_lineage(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    )
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        current = cut_lineage(_hooked(_hooked(current, True), False))
