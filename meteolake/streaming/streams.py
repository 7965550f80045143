"""Streaming jobs over tables that grow by appended files.

The streams keep no state in Spark's state store.  Each micro-batch either

* appends to the warehouse through the same idempotent jobs as batch runs
  (ingest, star-schema loads), or
* writes mergeable partial aggregates of its own rows into a folder named by
  its batch id (overwritten if the batch is replayed after a failure); the
  current result merges the partials with an ordinary aggregation.

No watermark is needed, so late readings are always counted, and a restart
from the checkpoint neither loses nor repeats a batch.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.clock import utc_hour
from meteolake.jobs.ingest import ingest
from meteolake.jobs.star import load_star
from meteolake.operators.sequences import numbered_runs, with_neighbours
from meteolake.tables import (
    API_RESPONSES,
    API_RESPONSES_SCHEMA,
    MEASUREMENTS,
    RAW_READINGS,
    RAW_READINGS_SCHEMA,
    Tables,
    hadoop_path,
    fresh_scratch_folder,
    has_data_files,
)
from meteolake.plans.timeseries import CURRENT_COLUMNS


def read_table_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of a Parquet table as its files arrive.

    ``path`` may be a folder of part files or a single file; for a single file
    the stream watches its folder for that file name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    p, fs = hadoop_path(spark, path)
    if fs.exists(p) and fs.isFile(p):
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return reader.parquet(path)


def _source_paths(t: Tables, name: str) -> list[str]:
    """Where the table's files are: in the base, in the layer above it, or both."""
    return t.parts(name)


def _run_all(t: Tables, name: str, schema, files_per_batch: int | None, handler_of, checkpoint: str) -> None:
    """Streams every part of a layered table; each keeps a checkpoint of its own."""
    for path in _source_paths(t, name):
        part = "layer" if path == t.path(name) and t.base else "base"
        _run(read_table_stream(t.spark, path, schema, files_per_batch), handler_of(part), f"{checkpoint}/{part}")


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Runs ``handler(batch, batch_id)`` over everything available now, then stops."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _write_partials(folder: str):
    def handler(partials_of, batch: DataFrame, batch_id: int) -> None:
        partials_of(batch).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return handler


def _stream_partials(spark, source, table, schema, partials_of, purpose, files_per_batch) -> str:
    """Streams ``table`` and writes ``partials_of(batch)`` per micro-batch; returns the partials folder."""
    t = Tables.of(spark, source)
    work = fresh_scratch_folder(spark, purpose)
    folder = f"{work}/partials"

    def handler_of(part: str):
        write = _write_partials(f"{folder}/part={part}")
        return lambda b, i: write(partials_of, b, i)

    _run_all(t, table, schema, files_per_batch, handler_of, f"{work}/checkpoint")
    return folder


def _read_partials(spark: SparkSession, folder: str, schema_ddl: str) -> DataFrame:
    if not has_data_files(spark, folder):
        return spark.createDataFrame([], schema_ddl)
    return spark.read.parquet(folder)


def stream_hourly_city_stats(spark: SparkSession, source, files_per_batch: int | None = None) -> DataFrame:
    """Readings, mean temperature and strongest wind per city and UTC hour, from the streamed log."""

    def partials(batch: DataFrame) -> DataFrame:
        return (
            batch.where(F.col("city_id").isNotNull() & F.col("dt").isNotNull())
            .groupBy("city_id", utc_hour("dt").alias("window_start"))
            .agg(
                F.count(F.lit(1)).alias("readings"),
                F.sum("temperature").alias("t_sum"),
                F.count("temperature").alias("t_n"),
                F.max("wind_speed").alias("max_wind"),
            )
        )

    folder = _stream_partials(spark, source, RAW_READINGS, RAW_READINGS_SCHEMA, partials, "hourly-stats", files_per_batch)
    p = _read_partials(spark, folder, "city_id bigint, window_start timestamp_ntz, readings bigint, t_sum double, t_n bigint, max_wind double")
    merged = p.groupBy("city_id", "window_start").agg(
        F.sum("readings").alias("readings"),
        F.sum("t_sum").alias("t_sum"),
        F.sum("t_n").alias("t_n"),
        F.max("max_wind").alias("max_wind"),
    )
    return merged.select(
        "city_id",
        "window_start",
        "readings",
        F.when(F.col("t_n") > 0, F.col("t_sum") / F.col("t_n")).alias("avg_temperature"),
        "max_wind",
    )


def stream_condition_counts(spark: SparkSession, source, files_per_batch: int | None = None) -> DataFrame:
    """Running count of readings per city and reported condition group."""

    def partials(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("city_id").isNotNull()).groupBy("city_id", "weather_main").agg(
            F.count(F.lit(1)).alias("readings")
        )

    folder = _stream_partials(spark, source, RAW_READINGS, RAW_READINGS_SCHEMA, partials, "condition-counts", files_per_batch)
    p = _read_partials(spark, folder, "city_id bigint, weather_main string, readings bigint")
    return p.groupBy("city_id", "weather_main").agg(F.sum("readings").alias("readings"))


def stream_current_conditions(spark: SparkSession, source, files_per_batch: int | None = None) -> DataFrame:
    """Each city's latest reading; a late reading never replaces one with a later ``dt``."""
    order = F.struct("dt", "measurement_id")

    def partials(batch: DataFrame) -> DataFrame:
        rows = batch.where(F.col("city_id").isNotNull() & F.col("dt").isNotNull())
        return rows.groupBy("city_id").agg(F.max_by(F.struct(*CURRENT_COLUMNS), order).alias("latest"))

    folder = _stream_partials(spark, source, RAW_READINGS, RAW_READINGS_SCHEMA, partials, "current", files_per_batch)
    p = _read_partials(spark, folder, "city_id bigint, latest struct<measurement_id: bigint, dt: timestamp_ntz, city_name: string, weather_main: string, temperature: double, wind_speed: double, humidity: int>")
    best = p.groupBy("city_id").agg(
        F.max_by("latest", F.struct("latest.dt", "latest.measurement_id")).alias("latest")
    )
    return best.select("city_id", *[F.col(f"latest.{c}").alias(c) for c in CURRENT_COLUMNS])


STORMY = ["Thunderstorm", "Squall", "Tornado"]


def stream_storm_episodes(
    spark: SparkSession, source, wind: float = 17.2, gap: str = "3 hours", files_per_batch: int | None = None
) -> DataFrame:
    """Each city's storms, from their first to their last stormy reading, from the streamed log.

    A reading is stormy if its wind reaches ``wind`` m/s or its condition group says so.  A
    storm lasts as long as each stormy reading follows the one before by less than ``gap``.
    Batches keep one row for each city and time with a stormy reading, so late ones find their
    place and can join two storms.  Storms are then found in ranges of equal size.
    """

    def partials(batch: DataFrame) -> DataFrame:
        stormy = (F.col("wind_speed") >= wind) | F.col("weather_main").isin(STORMY)
        return (
            batch.where(F.col("city_id").isNotNull() & F.col("dt").isNotNull() & stormy)
            .groupBy("city_id", "dt").agg(F.count(F.lit(1)).alias("readings"), F.max("wind_speed").alias("max_wind"))
        )

    folder = _stream_partials(spark, source, RAW_READINGS, RAW_READINGS_SCHEMA, partials, "storms", files_per_batch)
    p = _read_partials(spark, folder, "city_id bigint, dt timestamp_ntz, readings bigint, max_wind double")
    merged = p.groupBy("city_id", "dt").agg(F.sum("readings").alias("readings"), F.max("max_wind").alias("max_wind"))
    placed = with_neighbours(merged, "city_id", ["dt"], ["dt"])
    starts = F.col("previous").isNull() | (F.col("dt") - F.col("previous.dt") >= F.expr(f"INTERVAL {gap}"))
    return numbered_runs(placed, "city_id", ["dt"], starts).groupBy("city_id", "run").agg(
        F.min("dt").alias("started_at"), F.max("dt").alias("ended_at"), F.sum("readings").alias("readings"), F.max("max_wind").alias("max_wind")
    ).drop("run")


def stream_poll_failures(spark: SparkSession, source, files_per_batch: int | None = None) -> DataFrame:
    """Polls and failed polls per request target and UTC hour; a response counts once."""

    def partials(batch: DataFrame) -> DataFrame:
        # Keyed by response_id, so copies within and across batches merge.
        return batch.dropDuplicates(["response_id"]).select(
            "response_id",
            "target_id",
            utc_hour("fetched_at").alias("hour_start"),
            (F.col("status_code").isNull() | (F.col("status_code") != 200)).alias("failed"),
        )

    folder = _stream_partials(spark, source, API_RESPONSES, API_RESPONSES_SCHEMA, partials, "poll-failures", files_per_batch)
    p = _read_partials(spark, folder, "response_id bigint, target_id bigint, hour_start timestamp_ntz, failed boolean")
    return (
        p.dropDuplicates(["response_id"])
        .groupBy("target_id", "hour_start")
        .agg(F.count(F.lit(1)).alias("polls"), F.count_if("failed").alias("failures"))
    )


def _writable(spark: SparkSession, source, target: str | None, purpose: str) -> Tables:
    if isinstance(source, Tables):
        return source
    root = target or fresh_scratch_folder(spark, purpose)
    base = None if target and target.rstrip("/") == str(source).rstrip("/") else source
    return Tables(spark, root=root, base=base)


def stream_ingest_responses(spark: SparkSession, source, target: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Ingests staged responses as they arrive; returns the reading-log rows appended.

    Each micro-batch runs the batch ingest job over its rows (rejects with
    reasons, the response ledger, then the reading log), so a response seen
    again in any later batch adds nothing.
    """
    t = _writable(spark, source, target, "stream-ingest")
    before = t.read(RAW_READINGS).agg(F.max("measurement_id")).first()[0] or 0

    def handler(batch: DataFrame, batch_id: int) -> None:
        ingest(Tables(spark, root=t.root, base=t.base, frames={API_RESPONSES: batch}))

    _run_all(t, API_RESPONSES, API_RESPONSES_SCHEMA, files_per_batch, lambda part: handler, f"{t.root}/_stream_checkpoints/ingest")
    appended = t.read(RAW_READINGS).where(F.col("measurement_id") > F.lit(before))
    return appended.select(
        "measurement_id", "city_id", "city_name", "weather_id", "weather_main",
        "temperature", "temp_min", "temp_max", "wind_speed", "dt",
    )


def stream_load_measurement(spark: SparkSession, source, target: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keeps the star schema current as reading-log rows arrive; returns the facts appended.

    Each micro-batch appends its new cities and conditions before its facts.
    """
    t = _writable(spark, source, target, "stream-load")
    stored_before = t.read(MEASUREMENTS).select("measurement_id")

    def handler(batch: DataFrame, batch_id: int) -> None:
        load_star(t, batch)

    stored_ids = stored_before.checkpoint(eager=True)
    _run_all(t, RAW_READINGS, RAW_READINGS_SCHEMA, files_per_batch, lambda part: handler, f"{t.root}/_stream_checkpoints/load")
    appended = t.read(MEASUREMENTS).join(stored_ids, "measurement_id", "left_anti")
    return appended.select("measurement_id", "city_id", "weather_id", "temperature", "dt")
