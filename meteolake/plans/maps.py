"""Weather between the cities: values estimated on a regular grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.period import DEFAULT_END, DEFAULT_START, restrict_to_period
from meteolake.tables import CITIES, MEASUREMENTS, Tables

EARTH_RADIUS_KM = 6371.0
_DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _degrees(text: str) -> Column:
    """A coordinate stored as text; NULL if it is no decimal number."""
    return F.when(F.col(text).rlike(_DECIMAL_NUMBER), F.col(text).try_cast("double"))


def great_circle_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance on a sphere, by the haversine formula; exactly 0 for equal places."""
    across = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), F.lit(2.0))
    along = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), F.lit(2.0))
    h = F.least(across + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along, F.lit(1.0))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(h))


def temperature_map(spark: SparkSession, source, start=DEFAULT_START, end=DEFAULT_END, step: float = 5.0) -> DataFrame:
    """The mean temperature of a period in each cell of ``step`` by ``step`` degrees, estimated from the cities around.

    Each city's mean counts by the inverse square of its distance from the cell's centre;
    cities exactly there decide alone.  ``nearest_km`` tells how far off the closest one is.
    Cities without a reading in the period or without numeric coordinates don't count.

    Facts are reduced to one mean per city first.  Each city then adds its share to every
    cell, and shares are summed before they are shuffled, so what moves is bounded by the grid.
    """
    rows = round(180 / step) if step > 0 else 0
    if rows < 1 or abs(rows * step - 180) > 1e-6:
        raise ValueError("step must divide 180 degrees")
    t = Tables.of(spark, source)
    means = restrict_to_period(t.read(MEASUREMENTS), start, end).groupBy("city_id").agg(F.avg("temperature").alias("value"))
    places = t.read(CITIES).select("city_id", _degrees("longitude").alias("_lon"), _degrees("latitude").alias("_lat"))
    known = places.join(means, "city_id").where("value IS NOT NULL AND _lon IS NOT NULL AND _lat IS NOT NULL")

    def centre(number: str, first: int) -> Column:
        return F.lit(float(first)) + (F.col(number) + 0.5) * F.lit(float(step))

    # One generator after the other: a fine grid never lies in one array.
    cells = (
        known.select("*", F.explode(F.sequence(F.lit(0), F.lit(2 * rows - 1))).alias("_x"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("_y"))
        .select("_x", "_y", "value", great_circle_km(F.col("_lon"), F.col("_lat"), centre("_x", -180), centre("_y", -90)).alias("km"))
    )
    weight = F.when(F.col("km") > 0, 1 / (F.col("km") * F.col("km")))
    shares = cells.groupBy("_x", "_y").agg(
        F.avg(F.when(F.col("km") == 0, F.col("value"))).alias("_here"),
        (F.sum(weight * F.col("value")) / F.sum(weight)).alias("_around"),
        F.min("km").alias("nearest_km"),
    )
    return shares.select(
        centre("_x", -180).alias("longitude"), centre("_y", -90).alias("latitude"),
        F.coalesce("_here", "_around").alias("temperature"), "nearest_km",
    )
