"""Dense 1..n numbering in a global order, computed in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.tables import scratch_root

_SHIFT = 1 << 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    start: "int | Column" = 1,
) -> DataFrame:
    """Adds ``name``: the row's place in ``order``, counting from ``start``, with no gaps.

    A window without PARTITION BY would pull every row into one task.  Here the
    rows are range-partitioned on the order (sampled bounds keep partitions even
    when one key is hot), sorted within partitions, and numbered locally; the
    per-partition counts (one row per partition) give each partition's offset.
    The ordered rows are checkpointed once (into the session's checkpoint
    directory), so the counts and the numbering read the very same partitions
    even if a sampled range bound would differ on recomputation, and a lost
    executor only costs a re-read.  ``order`` should end in a unique key so
    positions are reproducible.
    """
    scratch_root(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.spark_partition_id().cast("bigint") * F.lit(_SHIFT)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    first = start if isinstance(start, Column) else F.lit(int(start))
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, first + F.col("_off") + F.col("_local"))
        .drop("_pid", "_local", "_off")
    )
