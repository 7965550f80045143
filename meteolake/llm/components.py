"""Connected components of a graph that is given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.staging import staged


def components(edges: DataFrame, low: str = "low", high: str = "high") -> DataFrame:
    """Each node of an edge with the smallest node it is connected to: (node, root).

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour to its larger ones, then to its smaller ones.  That ends after a
    number of rounds that grows with the logarithm of the number of nodes, never
    makes more edges than there were, and needs only a minimum for each node, so
    a node with many edges is no bottleneck.
    """
    pairs = staged(edges.select(F.col(low).alias("low"), F.col(high).alias("high")).where("low < high").distinct(), "edges")
    state = None
    while True:
        both = pairs.union(pairs.select("high", "low")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = both.where("other > node").join(least, "node").select(F.col("least").alias("low"), F.col("other").alias("high"))
        larger = larger.where("low < high").distinct()
        least = larger.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        smaller = larger.withColumnRenamed("high", "node").join(least, "node")
        pairs = staged(
            smaller.select(F.col("least").alias("low"), F.explode(F.array("node", "low")).alias("high"))
            .where("low < high").distinct(),
            "edges",
        )
        before, state = state, pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        pairs.select("low", "low").distinct()
    )
