"""Declaring tables, exporting snapshots and rewriting the fact table's layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.functions.clock import utc_date
from meteolake.sources.csv import read_snapshot, write_snapshot
from meteolake.tables import (
    CITIES,
    CONDITIONS,
    KEYS,
    MEASUREMENTS,
    MEASUREMENTS_SCHEMA,
    RAW_READINGS,
    SCHEMAS,
    Tables,
    fresh_scratch_folder,
    has_data_files,
    target_tables,
)

STAR_TABLES = [RAW_READINGS, CITIES, CONDITIONS, MEASUREMENTS]


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString().upper()


def create_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """Declares the reading log and the star-schema tables under ``warehouse``.

    A table that is absent is created empty with its schema; one that exists
    keeps its schema and rows.  Returns the declared columns of the four
    tables as stored: table_name, position, column_name, data_type.
    """
    t = Tables(spark, root=warehouse)
    listing = []
    for name in STAR_TABLES:
        if not t.exists(name):
            spark.createDataFrame([], SCHEMAS[name]).write.mode("ignore").parquet(t.path(name))
        schema = spark.read.parquet(t.path(name)).schema
        listing += [(name, i + 1, f.name, _type_name(f.dataType)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(listing, "table_name string, position int, column_name string, data_type string")


def register_views(spark: SparkSession, source) -> DataFrame:
    """Makes the four tables available to SQL text under their own names, in this session.

    Views show base and appended rows of layered tables together and replace earlier
    ones.  Returns each view's name and its numbers of columns and rows.
    """
    t = Tables.of(spark, source)
    listing = []
    for name in STAR_TABLES:
        t.read(name).createOrReplaceTempView(name)
        view = spark.table(name)
        listing.append((name, len(view.columns), view.count()))
    return spark.createDataFrame(listing, "view_name string, column_count int, row_count bigint")


def export_tables(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Snapshots the four tables to ``<target>/<table>`` CSV folders, replacing earlier ones.

    Returns the rows written per table.  Without a target, a new folder of the
    session's checkpoint directory is used.
    """
    t = Tables.of(spark, source)
    out = (target or fresh_scratch_folder(spark, "export")).rstrip("/")
    written = [(name, write_snapshot(t.read(name), f"{out}/{name}")) for name in STAR_TABLES]
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


def restore_tables(spark: SparkSession, source, target: str | None = None, snapshots: str | None = None) -> DataFrame:
    """Rebuilds the four tables from the CSV folders in ``snapshots``; returns the rows restored per table.

    Without ``snapshots``, the tables of ``source`` are exported first.  Values must have the
    declared types.  A missing folder or a row that doesn't fit stops the job before any
    table of ``target`` is replaced.
    """
    t = target_tables(spark, source, target, "restore")
    if snapshots is None:
        snapshots = fresh_scratch_folder(spark, "export")
        export_tables(spark, source, snapshots)
    found = {name: read_snapshot(spark, f"{snapshots.rstrip('/')}/{name}", SCHEMAS[name], strict=True) for name in STAR_TABLES}
    counts = replace_tables(t, found)
    return spark.createDataFrame(list(counts.items()), "table_name string, rows_restored bigint")


PARTITIONED_MEASUREMENTS_SCHEMA = T.StructType(
    list(MEASUREMENTS_SCHEMA.fields) + [T.StructField("dt_date", T.DateType(), True)]
)


def partition_measurements(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Rewrites the fact table partitioned by the UTC date of ``dt``; returns the rewritten rows.

    The new layout replaces the table in the warehouse ``target`` in one step, once its row
    count is right; until then readers find the old one.  Without a target the table goes
    to a new folder of the checkpoint directory, and the source stays as it is.
    """
    t = target_tables(spark, source, target, "layout")
    facts = t.read(MEASUREMENTS).select(*[f.name for f in MEASUREMENTS_SCHEMA.fields])
    # Range-partition on (day, id): each task writes one or two day folders,
    # and a day holding a large share of the rows is split over several tasks.
    by_day = facts.withColumn("dt_date", utc_date(F.col("dt"))).repartitionByRange("dt_date", "measurement_id")
    replace_tables(t, {MEASUREMENTS: by_day}, {MEASUREMENTS: facts.count()}, {MEASUREMENTS: "dt_date"})
    return spark.read.schema(PARTITIONED_MEASUREMENTS_SCHEMA).parquet(t.path(MEASUREMENTS))


def _place(path: str) -> Column:
    """The sub-folders that a file lies in by its partition's values, such as ``day=1/``."""
    return F.regexp_extract(path, r"((?:[^/=]+=[^/]*/)*)[^/]*$", 1).alias("place")


def _stored_files(spark: SparkSession, folder: str, file_mb: float) -> DataFrame:
    """For each place of a table: its data files, and how many files of ``file_mb`` megabytes its bytes fill, rounded up."""
    listed = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        .load(folder).select(_place("path"), "length")  # so the files' contents aren't read
    )
    full = F.greatest(F.ceil(F.sum("length") / F.lit(file_mb * 1024 * 1024)), F.lit(1))
    return listed.groupBy("place").agg(F.count(F.lit(1)).alias("files"), full.alias("allowed"))


def _over_all_places(files: DataFrame) -> Row:
    """The files that a table has and may have, how many of its places have too many, and one of the places."""
    total = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("files", "allowed")]
    return files.agg(*total, F.count_if(F.col("files") > F.col("allowed")).alias("crowded"), F.max("place").alias("place")).first()


def _dealt(rows: DataFrame, files: DataFrame, found: Row, key: str) -> tuple[DataFrame, list[str]]:
    """Rows dealt so that each place gets at most as many files as it may have; and the partition columns."""
    folders = [part.split("=")[0] for part in found["place"].split("/") if part]
    n_files = found["allowed"]
    if not folders:  # in order of the key, so that filters on it skip files
        return (rows.repartitionByRange(n_files, key) if n_files > 1 else rows.coalesce(1)), []
    share = F.pmod(F.xxhash64(key), F.coalesce("allowed", F.lit(1))).alias("_share")
    placed = rows.select("*", _place("_metadata.file_path")).join(files.select("place", "allowed"), "place", "left")
    return placed.select(*rows.columns, "place", share).repartition(n_files, "place", "_share").select(*rows.columns), folders


def compact_tables(spark: SparkSession, warehouse: str, file_mb: float = 64) -> DataFrame:
    """Rewrites the stored tables, which many appends left in small files, into files of about ``file_mb`` megabytes.

    Returns for each table its rows, and its data files before and after.  Rows, types and
    partitions stay.  A table, or each partition of one, gets at most one file for every
    ``file_mb`` megabytes, rounded up; tables that have no more are left alone.  All new
    files are written and their rows counted before readers find any of them, so a run that
    stops changes nothing and can be repeated.  Nothing may be appended meanwhile.
    """
    t = Tables(spark, root=warehouse)
    listing, ready = [], {}
    for name in STAR_TABLES:
        folder = t.path(name)
        if not has_data_files(spark, folder):
            listing.append((name, 0, 0, 0))
            continue
        rows = spark.read.parquet(folder)
        n_rows, files = rows.count(), _stored_files(spark, folder, file_mb)
        before = found = _over_all_places(files)
        # Fewer files take less space, so new ones can still be too many for what they hold: then once more.
        while found["crowded"]:
            ready[name] = t.prepare(name, *_dealt(rows, files, found, KEYS[name]))
            if t.prepared(name, ready[name]).count() != n_rows:
                raise RuntimeError(f"the new files of {name} don't hold all its rows; no table was replaced")
            files = _stored_files(spark, f"{t.root}/{name}.versions/{ready[name]}", file_mb)
            found = _over_all_places(files)
        listing.append((name, n_rows, before["files"], found["files"]))
    for name, number in ready.items():
        t.publish(name, number)
    return spark.createDataFrame(listing, "table_name string, row_count bigint, files_before bigint, files_after bigint")


def replace_tables(
    t: Tables, rows: dict[str, DataFrame], expected: dict[str, int] | None = None, partition_by: dict[str, str] | None = None
) -> dict[str, int]:
    """Replaces whole tables; returns their row counts.

    All are written and counted before the first one is switched, so a failure until then
    changes nothing.  With ``expected`` counts, a difference is such a failure.
    """
    numbers = {name: t.prepare(name, df, (partition_by or {}).get(name)) for name, df in rows.items()}
    counts = {}
    for name, number in numbers.items():
        folder = f"{t.root}/{name}.versions/{number}"
        counts[name] = t.prepared(name, number).count() if has_data_files(t.spark, folder) else 0
        if expected is not None and counts[name] != expected[name]:
            raise RuntimeError(f"{counts[name]} rows of {name} were written, not {expected[name]}; no table was replaced")
    for name, number in numbers.items():
        t.publish(name, number)
    return counts
