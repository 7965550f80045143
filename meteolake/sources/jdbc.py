"""Relational databases over JDBC: importing the reading log and publishing the star schema.

Reads are split into parallel range queries on a numeric key; writes append
only the rows the database lacks, found with an anti-join against the keys it
already holds, so a re-run publishes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.jobs.appends import append, stage
from meteolake.tables import CITIES, CONDITIONS, KEYS, MEASUREMENTS, RAW_READINGS, SCHEMAS, Tables


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    key: str | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Reads a table; with ``key`` and ``partitions > 1`` the read is split into key ranges.

    The bounds come from one ``MIN``/``MAX`` query pushed to the database.
    """
    if not key or partitions <= 1:
        return spark.read.jdbc(url, table, properties=properties)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=properties).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=key, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
        numPartitions=partitions, properties=properties,
    )


def read_query(spark: SparkSession, url: str, sql: str, properties: dict) -> DataFrame:
    """Rows of a query the database evaluates."""
    return spark.read.format("jdbc").options(url=url, query=sql, **properties).load()


def import_raw(spark: SparkSession, url: str, table: str, properties: dict, warehouse: str, partitions: int = 8) -> int:
    """Copies reading-log rows the warehouse lacks from a database table; returns rows appended."""
    t = Tables(spark, root=warehouse)
    schema = SCHEMAS[RAW_READINGS]
    remote = read_table(spark, url, table, properties, key="measurement_id", partitions=partitions)
    remote = remote.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    new = remote.join(t.read(RAW_READINGS).select("measurement_id"), "measurement_id", "left_anti")
    return append(t, RAW_READINGS, stage(new))


def publish_star(spark: SparkSession, source, url: str, properties: dict, tables: dict[str, str] | None = None) -> dict[str, int]:
    """Appends to the database the star-schema rows it lacks, dimensions first; returns rows written."""
    t = Tables.of(spark, source)
    names = tables or {CITIES: "city", CONDITIONS: "weather", MEASUREMENTS: "measurement"}
    written = {}
    for name in (CITIES, CONDITIONS, MEASUREMENTS):
        key = KEYS[name]
        local = t.read(name).select(*[f.name for f in SCHEMAS[name].fields])
        present = read_query(spark, url, f"SELECT {key} FROM {names[name]}", properties)
        missing = stage(local.join(present.select(F.col(key).cast("bigint").alias(key)), key, "left_anti"))
        written[name] = missing.count()
        if written[name]:
            missing.write.jdbc(url, names[name], mode="append", properties=properties)
    return written
