"""Winners per group and global top-k without single-task bottlenecks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_by(
    df: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    ranking: Sequence[Column],
    name: str = "_best",
) -> DataFrame:
    """One row per group: the payload of the row whose ``ranking`` struct is greatest.

    ``ranking`` lists sort-key columns compared left to right, greatest wins;
    callers encode "descending, NULL last" as ``(c IS NOT NULL, c)`` and
    "ascending" of a number as its negation.  This is a ``max_by`` aggregate,
    so Spark combines partial winners map-side: a group holding a third of all
    rows costs no more than any other.
    """
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*ranking)).alias(name)
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"{name}.{c}").alias(c) for c in payload])


def numbered_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rn") -> DataFrame:
    """``row_number`` per group; for already-aggregated, bounded inputs only."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def take_top(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """Global top-k: each partition keeps its k best before one small merge."""
    return df.orderBy(*order).limit(k)
