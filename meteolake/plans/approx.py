"""Approximate answers: quantiles, distinct counts and sample-based shares.

These trade exactness for one pass and mergeable, fixed-size state: a
quantile summary or an HLL sketch per group instead of every value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.functions.clock import utc_date
from meteolake.functions.sampling import uniform_unit
from meteolake.tables import RAW_READINGS, Tables

# Rank error of percentile_approx is 1/accuracy of the group's size.
QUANTILE_ACCURACY = 10_000
# log2 of the HLL sketch's bucket count: 2^14 buckets, about 0.8 % standard
# error.  Below a few hundred distinct values the sketch keeps exact coupons.
HLL_LG_K = 14


def approx_temperature_quantiles(spark: SparkSession, source, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of temperature per city, with the exact count."""
    raw = Tables.of(spark, source).read(RAW_READINGS)
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    per_city = (
        raw.where(F.col("city_id").isNotNull() & F.col("temperature").isNotNull())
        .groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    )
    return per_city.select(
        "city_id",
        "readings",
        F.col("_q")[0].alias("median_temperature"),
        F.col("_q")[1].alias("p95_temperature"),
    )


def _hll_estimate(column: str, lg_k: int) -> "F.Column":
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_distinct_stations(spark: SparkSession, source, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct stations (``sys_id``) per country, from one HLL sketch per country."""
    raw = Tables.of(spark, source).read(RAW_READINGS)
    return (
        raw.where(F.col("sys_country").isNotNull() & F.col("sys_id").isNotNull())
        .groupBy("sys_country")
        .agg(_hll_estimate("sys_id", lg_k).alias("stations"))
    )


def approx_cities_per_day(spark: SparkSession, source, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct reporting cities per UTC day, with the exact reading count."""
    raw = Tables.of(spark, source).read(RAW_READINGS)
    return (
        raw.where(F.col("city_id").isNotNull() & F.col("dt").isNotNull())
        .groupBy(utc_date("dt").alias("day"))
        .agg(_hll_estimate("city_id", lg_k).alias("cities"), F.count(F.lit(1)).alias("readings"))
    )


def sample_readings(raw: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keeps each reading independently with probability ``fraction``.

    The draw is a hash of the reading's key and the seed, so the same seed and
    input keep the same rows however the input is partitioned or retried.
    """
    return raw.where(uniform_unit("measurement_id", seed) < F.lit(float(fraction)))


def sampled_condition_shares(spark: SparkSession, source, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each condition group's share of readings, estimated from a uniform sample."""
    raw = Tables.of(spark, source).read(RAW_READINGS)
    sampled = sample_readings(raw, fraction, seed).groupBy("weather_main").agg(F.count(F.lit(1)).alias("sampled"))
    # The window sees one row per condition group, a handful of rows.
    total = F.sum("sampled").over(Window.partitionBy())
    return sampled.select("weather_main", "sampled", (F.col("sampled") / total).alias("share"))
