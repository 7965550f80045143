"""Rounding rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: "str | Column") -> Column:
    """DECIMAL(10,2), halves away from zero on the value as written (1.005 gives 1.01)."""
    c = F.col(x) if isinstance(x, str) else x
    return c.cast("decimal(10,2)")


def hundredths(x: "str | Column") -> Column:
    """A value with at most two decimals as an exact whole number of hundredths."""
    c = F.col(x) if isinstance(x, str) else x
    return F.round(c * 100).cast("bigint")


def exact_mean_2dp(total_hundredths: str, n: str) -> Column:
    """Exact mean, rounded half away from zero to DECIMAL(10,2).

    ``total_hundredths`` names a column holding the sum of the values in
    hundredths and ``n`` one holding their count.  Whole-number arithmetic
    avoids float error and the double rounding of a fixed-scale decimal
    division, and the result does not depend on how rows were partitioned.
    NULL when the count is 0.
    """
    s, c = total_hundredths, n
    magnitude = f"((2 * abs({s}) + {c}) div (2 * {c}))"
    return F.expr(
        f"CASE WHEN {c} > 0 THEN CAST(CAST(CASE WHEN {s} < 0 THEN -{magnitude} ELSE {magnitude} END"
        f" AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) END"
    )
