"""Appending computed rows to a table, counting exactly what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.clock import utc_date
from meteolake.tables import Tables, has_data_files, scratch_root


def stage(df: DataFrame) -> DataFrame:
    """Materialises rows once in the checkpoint directory.

    The rows to append are defined against the table they are appended to;
    evaluated again after the write they would be empty.  Checkpointing fixes
    them, so the count, the checks and the write all see the same rows, and a
    lost executor re-reads them instead of recomputing the plan.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def append(t: Tables, name: str, rows: DataFrame) -> int:
    """Appends already-staged rows to table ``name`` under ``t.root``; returns the row count.

    A folder that is laid out by date (with a ``dt_date`` column) keeps that layout.  What
    counts is the folder written to: the merged rows of a layered table don't show it.
    """
    n = rows.count()
    if n == 0:
        return 0
    writer_rows = rows
    partition = None
    folder = t.path(name)
    stored = t.spark.read.parquet(folder).columns if has_data_files(t.spark, folder) else []
    if "dt_date" in stored and "dt_date" not in rows.columns:
        writer_rows = rows.withColumn("dt_date", utc_date(F.col("dt")))
        partition = "dt_date"
    writer = writer_rows.write.mode("append")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(folder)
    return n
