"""High-water marks: how far a job has read a table that grows, so that it needn't read all of it again."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.tables import LOAD_MARKS, SCHEMAS, Tables


class Unread(NamedTuple):
    """Rows that a step hasn't handled, the key they start after (None: all rows), and the mark to leave.

    None of them has a key below ``first``, if that is known.
    """

    rows: DataFrame
    after: int | None
    mark: tuple | None
    first: int | None = None

    def beyond(self, df: DataFrame, key: str) -> DataFrame:
        """The part of another table that can hold the same keys; old files are skipped by their statistics."""
        return df if self.after is None else df.where(F.col(key) > self.after)


def unread(t: Tables, table: str, key: str, step: str) -> Unread:
    """What ``step`` has yet to read of a table whose new rows have larger keys, as a rule.

    A mark says up to which key the step has read and how many rows there were.  If that
    many are still there, only later ones are read.  A row that came late, with a smaller
    key, changes the number: then all rows are returned, and the step must leave out what
    it has handled before, which it does anyway.
    """
    rows = t.read(table)
    if table in t.frames:
        return Unread(rows, None, None)
    last = t.read(LOAD_MARKS).where(F.col("step") == step).agg(F.max(F.struct("number", "up_to", "n_rows")).alias("m")).first()["m"]
    number, up_to, known = last or (0, None, 0)
    within = F.count(F.when(F.col(key) <= F.lit(up_to), 1)) if last else F.lit(0)
    found, oldest, newest, total = rows.agg(within, F.min(key), F.max(key), F.count(key)).first()
    mark = (step, number + 1, newest, total) if newest is not None and (newest, total) != (up_to, known) else None
    if not last or found != known:
        return Unread(rows, None, mark, oldest)
    return Unread(rows.where((F.col(key) > up_to) | F.col(key).isNull()), up_to, mark, up_to + 1)


def leave_mark(t: Tables, done: Unread) -> None:
    """Records that the step has handled these rows; a run that stops before reads them again."""
    if done.mark:
        t.spark.createDataFrame([done.mark], SCHEMAS[LOAD_MARKS]).coalesce(1).write.mode("append").parquet(t.path(LOAD_MARKS))
