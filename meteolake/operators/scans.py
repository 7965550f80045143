"""Ordered scans per group, split into blocks so no group lands in one task.

A window ``PARTITION BY city ORDER BY ...`` sorts every row of a city in a
single task; with one city holding a third of all rows that task would hold a
third of the table.  Blocked scans split each group into blocks (an id range
or a time range), scan each block in its own task, and carry what a block
needs from the blocks before it through a small per-block summary table whose
size is the number of blocks, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def blocked_prefix(
    summary: DataFrame,
    group: Sequence[str],
    block: str,
    earlier: dict[str, Column] | None = None,
    previous: dict[str, str] | None = None,
) -> DataFrame:
    """Adds to a per-(group, block) summary what each block inherits from earlier blocks.

    ``earlier`` maps an output name to an aggregate evaluated over all earlier
    blocks of the group (``F.max("block_max")`` is the maximum before this
    block).  ``previous`` maps an output name to a summary column whose value
    is taken from the previous block of the group.  The windows run over the
    summary, one row per block.
    """
    w = Window.partitionBy(*group).orderBy(block)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    out = summary
    for name, expr in (earlier or {}).items():
        out = out.withColumn(name, expr.over(before))
    for name, col in (previous or {}).items():
        out = out.withColumn(name, F.lag(col).over(w))
    return out
