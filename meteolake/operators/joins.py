"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_equal(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Column-wise ``<=>`` of two aliased frames (NULL equals NULL)."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def anti_join_null_safe(incoming: DataFrame, stored: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``incoming`` whose tuple over ``cols`` is absent from ``stored``, NULL-safely.

    A ``left_anti`` join, so Spark plans it as a set difference (broadcast or
    shuffled hash) instead of an outer join followed by an ``IS NULL`` filter.
    """
    inc, sto = incoming.alias("_inc"), stored.select(*cols).alias("_sto")
    cond = reduce(lambda a, b: a & b, [F.col(f"_inc.{c}").eqNullSafe(F.col(f"_sto.{c}")) for c in cols])
    return inc.join(sto, cond, "left_anti")
