"""Report periods: closed intervals of UTC wall-clock time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default report period, both ends inclusive.
DEFAULT_START = "2024-03-18 10:10:10"
DEFAULT_END = "2024-03-26 10:10:10"


def ntz(value: "str | _dt.datetime | Column") -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone.

    Literals of the column's own type keep the comparison a plain range
    predicate, which Spark pushes into the Parquet scan.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.to_timestamp_ntz(F.lit(str(value)))


def in_period(ts: "str | Column", start, end) -> Column:
    """``start <= ts <= end``; NULL timestamps are never in the period."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.between(ntz(start), ntz(end))


def restrict_to_period(facts: DataFrame, start, end, ts: str = "dt") -> DataFrame:
    """Filters facts to the period.

    When the table is stored partitioned by ``dt_date`` the same bounds are
    applied to the partition column, so only the folders of the period's days
    are listed and read.
    """
    cond = in_period(ts, start, end)
    if "dt_date" in facts.columns:
        cond = cond & F.col("dt_date").between(F.to_date(ntz(start)), F.to_date(ntz(end)))
    return facts.where(cond)
