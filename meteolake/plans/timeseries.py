"""Per-city time-series views: latest reading, daily and monthly rollups, spells, hourly series.

Ordered work per city is either an aggregate (``max_by``) or a scan over ranges
(see :mod:`meteolake.operators.sequences`), never one window over all of a
city's rows, because a single city may hold a large share of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.functions.clock import utc_date, utc_hour
from meteolake.operators.ranking import best_by
from meteolake.operators.sequences import numbered_runs, with_neighbours
from meteolake.tables import CONDITIONS, MEASUREMENTS, RAW_READINGS, Tables

CURRENT_COLUMNS = ["measurement_id", "dt", "city_name", "weather_main", "temperature", "wind_speed", "humidity"]


def latest_per_city(readings: DataFrame) -> DataFrame:
    """Each city's reading with the latest ``dt``, ties to the largest ``measurement_id``."""
    rows = readings.where(F.col("city_id").isNotNull() & F.col("dt").isNotNull())
    best = best_by(rows, ["city_id"], CURRENT_COLUMNS, [F.col("dt"), F.col("measurement_id")])
    return best.select("city_id", *CURRENT_COLUMNS)


def current_conditions(spark: SparkSession, source) -> DataFrame:
    """Latest reading of every city in the reading log, copied unchanged."""
    return latest_per_city(Tables.of(spark, source).read(RAW_READINGS))


def daily_city_summary(spark: SparkSession, source) -> DataFrame:
    """Per city and UTC day over all facts: readings, temperature extremes and mean, strongest wind."""
    facts = Tables.of(spark, source).read(MEASUREMENTS)
    return (
        facts.where(F.col("city_id").isNotNull() & F.col("dt").isNotNull())
        .groupBy("city_id", utc_date("dt").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("temp_min").alias("min_temp"),
            F.max("temp_max").alias("max_temp"),
            F.avg("temperature").alias("avg_temperature"),
            F.max("wind_speed").alias("max_wind"),
        )
    )


def monthly_condition_mix(spark: SparkSession, source) -> DataFrame:
    """Share of each condition group per city and calendar month over all facts."""
    t = Tables.of(spark, source)
    per_id = (
        t.read(MEASUREMENTS)
        .where(F.col("city_id").isNotNull() & F.col("dt").isNotNull() & F.col("weather_id").isNotNull())
        .groupBy("city_id", F.trunc(F.to_date("dt"), "month").alias("month"), "weather_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_label = (
        per_id.join(t.read(CONDITIONS).select("weather_id", "weather_main"), "weather_id")
        .groupBy("city_id", "month", "weather_main")
        .agg(F.sum("n").alias("readings"))
    )
    total = F.sum("readings").over(Window.partitionBy("city_id", "month"))
    return per_label.select("city_id", "month", "weather_main", "readings", (F.col("readings") / total).alias("share"))


def condition_spells(spark: SparkSession, source) -> DataFrame:
    """Maximal runs of consecutive facts with the same condition group, per city.

    Facts are ordered per city by ``(dt, measurement_id)``.  The order is cut into ranges
    of equal size, which exchange one row at each edge, so a city with very many facts is
    shared out like all others.
    """
    t = Tables.of(spark, source)
    order = ["dt", "measurement_id"]
    facts = (
        t.read(MEASUREMENTS)
        .where(F.col("city_id").isNotNull() & F.col("dt").isNotNull())
        .join(t.read(CONDITIONS).select("weather_id", "weather_main"), "weather_id")
        .select("city_id", *order, "weather_main")
    )
    placed = with_neighbours(facts, "city_id", order, ["weather_main"])
    starts = F.col("previous").isNull() | ~F.col("weather_main").eqNullSafe(F.col("previous.weather_main"))
    spells = numbered_runs(placed, "city_id", order, starts).groupBy("city_id", "run").agg(
        F.min(F.struct(*order, "weather_main")).alias("first"), F.max("dt").alias("spell_end"), F.count(F.lit(1)).alias("readings")
    )
    return spells.select(
        "city_id", F.col("first.measurement_id").alias("first_measurement_id"), "first.weather_main",
        F.col("first.dt").alias("spell_start"), "spell_end", "readings",
    )


def temperature_spikes(spark: SparkSession, source, limit: float = 8.0, gap: str = "3 hours") -> DataFrame:
    """Single readings that lie over ``limit`` degrees above, or below, both the one before and the one after.

    Readings of one city and time are one observation, the one with the lowest id.  Both
    neighbours must be at most ``gap`` away, so a city's first and last are never spikes.
    """
    readings = Tables.of(spark, source).read(RAW_READINGS).where("city_id IS NOT NULL AND dt IS NOT NULL AND temperature IS NOT NULL")
    first = F.min(F.struct("measurement_id", "temperature")).alias("first")
    observed = readings.groupBy("city_id", "dt").agg(first).select("city_id", "dt", "first.*")
    placed = with_neighbours(observed, "city_id", ["dt"], ["dt", "temperature"])
    before, after = (F.round(F.col("temperature") - F.col(f"{side}.temperature"), 2) for side in ("previous", "next"))
    near = (F.col("dt") - F.col("previous.dt") <= F.expr(f"INTERVAL {gap}")) & (F.col("next.dt") - F.col("dt") <= F.expr(f"INTERVAL {gap}"))
    return placed.where(near & ((F.least(before, after) > limit) | (F.greatest(before, after) < -limit))).select(
        "measurement_id", "city_id", "dt", "temperature",
        F.col("previous.temperature").alias("previous_temperature"), F.col("next.temperature").alias("next_temperature"),
    )


def hourly_temperature_series(spark: SparkSession, source) -> DataFrame:
    """A regular hourly temperature series per city, carrying the last reading forward.

    Facts are first reduced to the last reading of each (city, hour) with an
    aggregate.  The hour grid of a city runs from its first to its last
    observed hour; its size grows with the time span, not with the number of
    readings, and the carry-forward window runs over that grid.
    """
    facts = (
        Tables.of(spark, source)
        .read(MEASUREMENTS)
        .where(F.col("city_id").isNotNull() & F.col("dt").isNotNull() & F.col("temperature").isNotNull())
        .withColumn("hour_start", utc_hour("dt"))
    )
    hourly = facts.groupBy("city_id", "hour_start").agg(
        F.max_by("temperature", F.struct("dt", "measurement_id")).alias("_last_temp")
    )
    span = hourly.groupBy("city_id").agg(F.min("hour_start").alias("_first"), F.max("hour_start").alias("_last"))
    grid = span.select(
        "city_id",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"),
    )
    filled = grid.join(hourly, ["city_id", "hour_start"], "left")
    w = Window.partitionBy("city_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "city_id",
        "hour_start",
        F.last("_last_temp", ignorenulls=True).over(w).alias("temperature"),
        F.col("_last_temp").isNotNull().alias("observed"),
    )
