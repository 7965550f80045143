"""Lossless CSV snapshots of tables.

Spark's CSV defaults cut timestamps to milliseconds, trim spaces and read
empty strings back as NULL.  These options keep every value: microsecond
timestamps, NULL written as ``\\N`` and distinct from the empty string
(written as ``""``), spaces kept, and quoted fields that may span lines.
A text that begins with a backslash gets one more, so that ``\\N`` itself isn't NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options for both writing and reading a snapshot.  ``emptyValue`` stays at its defaults,
# which differ between the two so that an empty string comes back as one.
CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}

# A file whose fields may span lines is read by one task, so none may grow with the table.
ROWS_PER_FILE = 250_000


def _texts(df: DataFrame, changed) -> DataFrame:
    """Applies ``changed`` to the text columns."""
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: changed(F.col(c)) for c in texts})


def write_snapshot(df: DataFrame, path: str) -> int:
    """Writes ``df`` as CSV with a header into ``path``, replacing an earlier snapshot; returns the rows written."""
    written = Observation()
    marked = _texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    counted = marked.observe(written, F.count(F.lit(1)).alias("n"))
    counted.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    return written.get["n"]


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Reads a snapshot written by :func:`write_snapshot` back with its schema.

    If ``strict``, a row or header that doesn't fit the schema is an error when rows are
    read; otherwise such values become NULL.
    """
    options = CSV_OPTIONS | ({"mode": "FAILFAST", "enforceSchema": "false"} if strict else {})
    rows = spark.read.schema(schema).options(**options).csv(path)
    return _texts(rows, lambda c: F.when(c.startswith("\\\\"), F.substr(c, F.lit(2))).otherwise(c))
