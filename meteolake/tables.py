"""Table schemas and a small catalog that resolves table names to DataFrames.

A warehouse is a folder holding one Parquet table per name, stored as
``<root>/<name>.parquet`` (a single file or a folder of part files).  A
:class:`Tables` object can also stack a writable root over a read-only base,
so that jobs can append to tables whose original files may not be changed:
reads see base rows plus appended rows, writes only touch the root.

A table can be replaced as a whole.  Its new rows are written to a numbered folder
under ``<root>/<name>.versions``, and creating one empty file, ``<number>.current``,
makes them the table.  Until then readers find the old rows, whatever goes wrong.  Older
versions stay until someone removes them, so queries that already run can finish.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_READINGS = "raw_readings"
MEASUREMENTS = "measurements"
CITIES = "cities"
CONDITIONS = "conditions"
POLL_TARGETS = "poll_targets"
API_RESPONSES = "api_responses"
REJECTED_RESPONSES = "rejected_responses"
INGESTED_RESPONSES = "ingested_responses"
LOAD_MARKS = "load_marks"
PERIOD_REPORTS = "period_reports"

_B, _I, _D, _S, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# The reading log: one row per accepted poll, the payload flattened.
RAW_READINGS_SCHEMA = _schema(
    ("measurement_id", _B), ("city_id", _B), ("city_name", _S), ("longitude", _S), ("latitude", _S),
    ("weather_id", _B), ("weather_main", _S), ("weather_description", _S), ("weather_icon", _S),
    ("base", _S), ("temperature", _D), ("feels_like", _D), ("temp_min", _D), ("temp_max", _D),
    ("pressure", _I), ("humidity", _I), ("visibility", _I), ("wind_speed", _D), ("wind_deg", _I),
    ("clouds_all", _I), ("dt", _TS), ("sys_type", _I), ("sys_id", _I), ("sys_country", _S),
    ("sys_sunrise", _TS), ("sys_sunset", _TS), ("timezone", _I), ("cod", _S),
)

# The fact table: twelve columns of each loaded reading.
MEASUREMENTS_SCHEMA = _schema(
    ("measurement_id", _B), ("city_id", _B), ("weather_id", _B), ("temperature", _D),
    ("temp_min", _D), ("temp_max", _D), ("wind_speed", _D), ("dt", _TS), ("sys_country", _S),
    ("sys_sunrise", _TS), ("sys_sunset", _TS), ("timezone", _I),
)

CITIES_SCHEMA = _schema(("city_id", _B), ("city_name", _S), ("longitude", _S), ("latitude", _S))

CONDITIONS_SCHEMA = _schema(("weather_id", _B), ("weather_main", _S), ("weather_description", _S))

POLL_TARGETS_SCHEMA = _schema(
    ("target_id", _B), ("city_query", _S), ("units", _S), ("enabled", T.BooleanType()),
    ("created_at", _TS),
)

API_RESPONSES_SCHEMA = _schema(
    ("response_id", _B), ("target_id", _B), ("city_query", _S), ("fetched_at", _TS),
    ("status_code", _I), ("body", _S),
)

# Responses that could not become readings, each with the first reason that applies.
REJECTED_RESPONSES_SCHEMA = _schema(
    ("response_id", _B), ("target_id", _B), ("city_query", _S), ("fetched_at", _TS),
    ("status_code", _I), ("reason", _S),
)

# Ledger of accepted responses: the reading each became, keyed by response_id.
INGESTED_RESPONSES_SCHEMA = T.StructType(
    [T.StructField("response_id", _B, True)] + list(RAW_READINGS_SCHEMA.fields)
)

# How far each step of the loads has read its table: the largest key, and the rows up to it.
LOAD_MARKS_SCHEMA = _schema(("step", _S), ("number", _B), ("up_to", _B), ("n_rows", _B))

SCHEMAS: dict[str, T.StructType] = {
    RAW_READINGS: RAW_READINGS_SCHEMA,
    MEASUREMENTS: MEASUREMENTS_SCHEMA,
    CITIES: CITIES_SCHEMA,
    CONDITIONS: CONDITIONS_SCHEMA,
    POLL_TARGETS: POLL_TARGETS_SCHEMA,
    API_RESPONSES: API_RESPONSES_SCHEMA,
    REJECTED_RESPONSES: REJECTED_RESPONSES_SCHEMA,
    INGESTED_RESPONSES: INGESTED_RESPONSES_SCHEMA,
    LOAD_MARKS: LOAD_MARKS_SCHEMA,
}

# Primary keys of the tables that declare one.
KEYS: dict[str, str] = {
    RAW_READINGS: "measurement_id",
    MEASUREMENTS: "measurement_id",
    CITIES: "city_id",
    CONDITIONS: "weather_id",
    API_RESPONSES: "response_id",
    POLL_TARGETS: "target_id",
}


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that serves it (local, HDFS, object store)."""
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file, or a folder holding at least one visible Parquet part."""
    p, fs = hadoop_path(spark, path)
    if not fs.exists(p):
        return False
    if fs.isFile(p):
        return True
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def _published(spark: SparkSession, root: str, name: str) -> list[int]:
    """The numbers of a table's published versions."""
    folder, fs = hadoop_path(spark, f"{root}/{name}.versions")
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return [int(n.removesuffix(".current")) for n in names if n.endswith(".current")]


def table_folder(spark: SparkSession, root: str, name: str) -> str:
    """Where a table's rows are: its newest published version, or ``<name>.parquet`` if it was never replaced."""
    published = _published(spark, root, name)
    return f"{root}/{name}.versions/{max(published)}" if published else f"{root}/{name}.parquet"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint directory.

    On a cluster this must be set (``spark.checkpoint.dir``) to a shared file
    system.  Only a local-mode session without one gets a fresh local folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that stage data")
    import tempfile

    local = tempfile.mkdtemp(prefix="meteolake-checkpoints-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def fresh_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the scratch root (not created until written)."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


class Tables:
    """Resolves table names to DataFrames.

    ``root`` is where tables live and where appends go.  ``base``, if given, is a
    read-only warehouse whose rows are read beneath those of ``root``.
    ``frames`` lets callers substitute in-memory DataFrames by name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        base: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.base = base.rstrip("/") if base else None
        self.frames = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Tables") -> "Tables":
        """Accepts a warehouse folder or an existing :class:`Tables`."""
        if isinstance(source, Tables):
            return source
        return cls(spark, root=source)

    def path(self, name: str) -> str:
        """The folder that appends to the table go to."""
        if not self.root:
            raise ValueError("these tables have no writable root")
        return table_folder(self.spark, self.root, name)

    def parts(self, name: str) -> list[str]:
        """The files or folders that hold the table: below the layer only if the layer didn't replace it."""
        found = [self.path(name)] if self.root else []
        if self.base and not (self.root and _published(self.spark, self.root, name)):
            found.insert(0, table_folder(self.spark, self.base, name))
        return [p for p in found if has_data_files(self.spark, p)]

    def exists(self, name: str) -> bool:
        return name in self.frames or bool(self.parts(name))

    def prepare(self, name: str, rows: DataFrame, partition_by: str | list[str] | None = None) -> int:
        """Writes ``rows`` as a version of the table that nobody reads yet; returns its number."""
        if not self.root:
            raise ValueError("these tables have no writable root")
        folder, fs = hadoop_path(self.spark, f"{self.root}/{name}.versions")
        taken = [status.getPath().getName().split(".")[0] for status in fs.listStatus(folder)] if fs.exists(folder) else []
        number = 1 + max(map(int, taken), default=0)
        writer = rows.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{self.root}/{name}.versions/{number}")
        return number

    def prepared(self, name: str, number: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.versions/{number}")

    def publish(self, name: str, number: int) -> None:
        """Makes a prepared version the table, in one step."""
        marker, fs = hadoop_path(self.spark, f"{self.root}/{name}.versions/{number}.current")
        fs.create(marker, False).close()

    def read(self, name: str) -> DataFrame:
        """The table's rows: an in-memory frame, or base rows plus root rows."""
        if name in self.frames:
            return self.frames[name]
        paths = self.parts(name)
        schema = SCHEMAS.get(name)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name} not found")
            return self.spark.createDataFrame([], schema)
        if len(paths) == 1:
            return self.spark.read.parquet(paths[0])
        # One by one, as the base and the layer may be laid out differently (by date or not).
        parts = [self.spark.read.parquet(p) for p in paths]
        if schema is not None:
            parts = [p.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) for p in parts]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)


def tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """Shorthand for :meth:`Tables.of`."""
    return Tables.of(spark, source)


def layered_over(spark: SparkSession, base: str, purpose: str) -> Tables:
    """Tables that read ``base`` and append into a fresh folder of the scratch root.

    Lets a job run against tables whose files are read-only: the base stays
    untouched and every append lands in the new layer.
    """
    return Tables(spark, root=fresh_scratch_folder(spark, purpose), base=base)


def target_tables(spark: SparkSession, source, target: str | None, purpose: str) -> Tables:
    """The tables that a job reads from ``source`` and writes to ``target``.

    The same folder for both updates it in place; without a target the source stays as it
    is, and writes go to a layer in a fresh folder of the scratch root.
    """
    if isinstance(source, Tables):
        return source
    if target is None:
        return layered_over(spark, source, purpose)
    if target.rstrip("/") == str(source).rstrip("/"):
        return Tables(spark, root=target)
    return Tables(spark, root=target, base=source)
