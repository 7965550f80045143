"""Neighbours and runs in ordered rows, across the edges of partitions.

A window by city would sort all rows of a city in one task.  Here the rows are dealt by
range over all groups together, so that tasks get equal shares whatever a group's size.
Each partition then only needs one row from each of its neighbours, and for runs the
number of runs before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.tables import scratch_root


def with_neighbours(df: DataFrame, group: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Adds ``previous`` and ``next``: structs of ``values`` of the rows around, null at a group's ends.

    Rows are ordered by ``order`` within their group; it should end in a unique column.
    ``_part`` numbers the ranges in order.
    """
    scratch_root(df.sparkSession)
    # Kept as dealt: computed again, a sampled range could end elsewhere.
    dealt = df.repartitionByRange(group, *order).checkpoint(eager=True).withColumn("_part", F.spark_partition_id())
    row, key = F.struct(group, *values), F.struct(group, *order)
    edges = dealt.groupBy("_part").agg(F.min_by(row, key).alias("first"), F.max_by(row, key).alias("last"))
    parts = Window.orderBy("_part")  # one row for each partition
    edges = edges.select("_part", F.lag("last").over(parts).alias("_before"), F.lead("first").over(parts).alias("_after"))
    inside = Window.partitionBy("_part").orderBy(group, *order)

    def within_group(neighbour: Column, name: str) -> Column:
        return F.when(neighbour.isNotNull() & neighbour[group].eqNullSafe(F.col(group)), F.struct(*[neighbour[v].alias(v) for v in values])).alias(name)

    return (
        dealt.join(F.broadcast(edges), "_part")
        .select("*", F.coalesce(F.lag(row).over(inside), "_before").alias("_p"), F.coalesce(F.lead(row).over(inside), "_after").alias("_n"))
        .select(*df.columns, "_part", within_group(F.col("_p"), "previous"), within_group(F.col("_n"), "next"))
    )


def numbered_runs(df: DataFrame, group: str, order: Sequence[str], starts: Column) -> DataFrame:
    """Adds ``run`` to rows from :func:`with_neighbours`: how many rows up to this one start a run."""
    inside = Window.partitionBy("_part").orderBy(group, *order).rowsBetween(Window.unboundedPreceding, 0)
    marked = df.withColumn("_start", starts.cast("long"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = marked.groupBy("_part").agg(F.sum("_start").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_runs_before")
    )
    run = (F.col("_runs_before") + F.sum("_start").over(inside)).alias("run")
    return marked.join(F.broadcast(before), "_part").select(*df.columns, run).drop("_part")
