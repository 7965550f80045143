"""Key, reference and content checks on the stored tables.

The Parquet tables enforce no constraints, so each rule of the schema is a
query that lists its violations.  All are aggregations or anti-joins, which
Spark combines map-side; none gathers a table into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.functions.clock import seconds_between
from meteolake.operators.scans import blocked_prefix
from meteolake.tables import CITIES, CONDITIONS, KEYS, MEASUREMENTS, MEASUREMENTS_SCHEMA, RAW_READINGS, Tables

STRING_LIMIT = 255


def primary_key_violations(spark: SparkSession, source, keys: dict[str, str] | None = None) -> DataFrame:
    """Key values that are NULL or occur more than once, per table that declares a key."""
    t = Tables.of(spark, source)
    parts = []
    for table, key in (keys or KEYS).items():
        counted = t.read(table).groupBy(F.col(key).cast("bigint").alias("key_value")).agg(
            F.count(F.lit(1)).alias("occurrences")
        )
        bad = counted.where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
        parts.append(bad.select(F.lit(table).alias("table_name"), "key_value", "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(spark: SparkSession, source) -> DataFrame:
    """Facts whose non-NULL city or condition id has no dimension row; a fact can give two rows."""
    t = Tables.of(spark, source)
    facts = t.read(MEASUREMENTS)
    parts = []
    for column, dim, key in (("city_id", CITIES, "city_id"), ("weather_id", CONDITIONS, "weather_id")):
        ids = t.read(dim).select(F.col(key).alias(column))
        missing = facts.where(F.col(column).isNotNull()).join(ids, column, "left_anti")
        parts.append(
            missing.select("measurement_id", F.lit(column).alias("column_name"), F.col(column).alias("missing_id"))
        )
    return reduce(DataFrame.unionByName, parts)


def overlong_strings(spark: SparkSession, source, limit: int = STRING_LIMIT) -> DataFrame:
    """Text values longer than ``limit`` code points in the reading log and the dimensions.

    Each table is scanned once: the lengths of all its string columns are
    gathered into one array per row and only the offending entries exploded.
    """
    t = Tables.of(spark, source)
    parts = []
    for table, key in ((RAW_READINGS, "measurement_id"), (CITIES, "city_id"), (CONDITIONS, "weather_id")):
        df = t.read(table)
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        entries = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.char_length(c).alias("length")) for c in text_cols]
        )
        long_ones = F.filter(entries, lambda e: e["length"] > limit)
        exploded = df.select(F.col(key).alias("row_key"), F.explode(long_ones).alias("e"))
        parts.append(
            exploded.select(
                F.lit(table).alias("table_name"), "row_key", "e.column_name", F.col("e.length").cast("int").alias("length")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def null_profile(spark: SparkSession, source, table: str = RAW_READINGS) -> DataFrame:
    """NULL count of every column of the table (one aggregation pass, then unpivoted)."""
    df = Tables.of(spark, source).read(table)
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    stacked = counts.select(
        "_total",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(df.columns)])
        ).alias("e"),
    )
    return stacked.select("e.column_name", "e.null_count", F.col("_total").alias("total_rows"))


def repeat_polls(spark: SparkSession, source) -> DataFrame:
    """(city, observation time) pairs held by more than one reading."""
    raw = Tables.of(spark, source).read(RAW_READINGS)
    grouped = (
        raw.where(F.col("city_id").isNotNull() & F.col("dt").isNotNull())
        .groupBy("city_id", "dt")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("measurement_id").alias("first_measurement_id"),
            F.max("measurement_id").alias("last_measurement_id"),
        )
    )
    return grouped.where(F.col("readings") > 1)


def late_readings(spark: SparkSession, source, block_ids: int = 1 << 20) -> DataFrame:
    """Readings that arrived after a newer observation of the same city.

    Arrival order is ``measurement_id``.  A reading is late when an earlier-arrived
    reading of its city has a later ``dt``; ``behind_seconds`` is the gap to the
    latest such ``dt``.  The running maximum of ``dt`` is a blocked scan: ids are
    cut into ranges of ``block_ids``, each (city, range) is scanned in its own
    task, and each range starts from the maximum of the city's earlier ranges.
    """
    raw = Tables.of(spark, source).read(RAW_READINGS)
    rows = raw.where(F.col("city_id").isNotNull() & F.col("dt").isNotNull()).select(
        "measurement_id", "city_id", "dt", F.floor(F.col("measurement_id") / block_ids).alias("_blk")
    )
    summary = rows.groupBy("city_id", "_blk").agg(F.max("dt").alias("_blk_max"))
    carried = blocked_prefix(summary, ["city_id"], "_blk", earlier={"_before": F.max("_blk_max")})
    joined = rows.join(carried.select("city_id", "_blk", "_before"), ["city_id", "_blk"])
    w = Window.partitionBy("city_id", "_blk").orderBy("measurement_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.max("dt").over(w), F.col("_before"))
    scored = joined.withColumn("_prior", prior)
    late = scored.where(F.col("_prior") > F.col("dt"))
    return late.select(
        "measurement_id",
        "city_id",
        "dt",
        seconds_between(F.col("dt"), F.col("_prior")).alias("behind_seconds"),
    )


def load_backlog(spark: SparkSession, source) -> DataFrame:
    """Per city, readings not yet in the fact table and the oldest and newest of their ``dt``."""
    t = Tables.of(spark, source)
    pending = t.read(RAW_READINGS).join(t.read(MEASUREMENTS).select("measurement_id"), "measurement_id", "left_anti")
    return pending.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("backlog"), F.min("dt").alias("oldest_dt"), F.max("dt").alias("newest_dt")
    )


def _label_conflicts(raw: DataFrame, stored: DataFrame, key: str, labels: list[str]) -> DataFrame:
    tuples = (
        raw.where(F.col(key).isNotNull())
        .groupBy(key, *labels)
        .agg(F.count(F.lit(1)).alias("readings"), F.min("measurement_id").alias("first_measurement_id"))
    )
    first = tuples.groupBy(key).agg(
        F.min_by(F.struct(*labels), F.col("first_measurement_id")).alias("_first")
    )
    kept_stored = stored.select(key, F.struct(*labels).alias("_stored"))
    kept = first.join(kept_stored, key, "left").select(
        key, F.when(F.col("_stored").isNull(), F.col("_first")).otherwise(F.col("_stored")).alias("_kept")
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_kept.{c}")) for c in labels])
    return tuples.join(kept, key).where(~same).select(key, *labels, "readings", "first_measurement_id")


def city_conflicts(spark: SparkSession, source) -> DataFrame:
    """City tuples of the reading log that differ from the tuple kept for that id.

    The kept tuple is the stored row, else the tuple of the lowest-id reading.
    Comparison is exact and NULL-safe.
    """
    t = Tables.of(spark, source)
    return _label_conflicts(t.read(RAW_READINGS), t.read(CITIES), "city_id", ["city_name", "longitude", "latitude"])


def condition_conflicts(spark: SparkSession, source) -> DataFrame:
    """Condition label pairs of the reading log that differ from the pair kept for that id."""
    t = Tables.of(spark, source)
    return _label_conflicts(
        t.read(RAW_READINGS), t.read(CONDITIONS), "weather_id", ["weather_main", "weather_description"]
    )


def city_reporting_status(spark: SparkSession, source, silent_after_days: int = 7) -> DataFrame:
    """Per city, whether it reports: first and last observation, readings, and a status.

    Covers every city of the dimension and of the reading log.  ``status`` is
    'never_reported' (in the dimension, no reading), 'silent' (last reading more
    than ``silent_after_days`` before the log's latest observation) or 'active'.
    ``unlisted`` marks cities that report but have no dimension row yet.
    """
    t = Tables.of(spark, source)
    per_city = (
        t.read(RAW_READINGS)
        .where(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )
    listed = t.read(CITIES).select("city_id", F.lit(True).alias("_listed"))
    both = per_city.join(listed, "city_id", "full")
    latest = per_city.agg(F.max("last_dt")).scalar()
    silent = F.timestamp_add("DAY", F.lit(silent_after_days), F.col("last_dt")) < latest
    return both.select(
        "city_id",
        F.coalesce("readings", F.lit(0).cast("bigint")).alias("readings"),
        "first_dt",
        "last_dt",
        F.when(F.col("last_dt").isNull(), "never_reported").when(silent, "silent").otherwise("active").alias("status"),
        F.col("_listed").isNull().alias("unlisted"),
    )


def _most_reported(readings: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """How often each city reports each value without NULLs, and each city's most frequent one (of equals the first)."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    counted = readings.where(complete).groupBy("city_id", *columns).agg(
        F.count(F.lit(1)).alias("n"), (-F.min("measurement_id")).alias("order")
    )
    return counted, counted.groupBy("city_id").agg(F.max(F.struct("n", "order", *columns)).alias("top"))


def corrected_cities(spark: SparkSession, source) -> DataFrame:
    """The city dimension with the name, and the coordinates, that most readings of each city report.

    Stored values stay if no other is reported more often, or none at all.  ``changed``
    tells whether a row differs from the stored one.
    """
    t = Tables.of(spark, source)
    readings, cities = t.read(RAW_READINGS), t.read(CITIES)
    rows, stays = cities.select("city_id", "city_name", "longitude", "latitude"), []
    for i, columns in enumerate((["city_name"], ["longitude", "latitude"])):
        counted, top = _most_reported(readings, columns)
        own = counted.select("city_id", *columns, F.col("n").alias(f"_own{i}"))
        rows = rows.join(top.withColumnRenamed("top", f"_top{i}"), "city_id", "left").join(own, ["city_id", *columns], "left")
        stays.append(F.col(f"_top{i}").isNull() | F.coalesce(F.col(f"_own{i}") == F.col(f"_top{i}.n"), F.lit(False)))
    return rows.select(
        "city_id", F.when(stays[0], F.col("city_name")).otherwise(F.col("_top0.city_name")).alias("city_name"),
        *[F.when(stays[1], F.col(c)).otherwise(F.col(f"_top1.{c}")).alias(c) for c in ("longitude", "latitude")],
        (~stays[0] | ~stays[1]).alias("changed"),
    )


def reconcile_measurements(spark: SparkSession, source) -> DataFrame:
    """Per day, how many readings have an equal fact, an altered one or none, and how many facts have no reading."""
    t = Tables.of(spark, source)
    columns = MEASUREMENTS_SCHEMA.names
    readings, facts = (t.read(name).select(F.struct(*columns).alias(side)) for name, side in ((RAW_READINGS, "r"), (MEASUREMENTS, "m")))
    both = readings.join(facts, F.col("r.measurement_id") == F.col("m.measurement_id"), "full")
    reading, fact, same = F.col("r").isNotNull(), F.col("m").isNotNull(), F.col("r").eqNullSafe(F.col("m"))
    return both.groupBy(F.to_date(F.when(reading, F.col("r.dt")).otherwise(F.col("m.dt"))).alias("day")).agg(
        F.count_if(reading).alias("readings"), F.count_if(reading & same).alias("equal_facts"),
        F.count_if(reading & fact & ~same).alias("altered_facts"), F.count_if(reading & ~fact).alias("missing_facts"),
        F.count_if(~reading).alias("stray_facts"),
    )
