"""What each incremental load appends to the star schema.

Dimensions are insert-only: an id already stored is never changed, and a new
id takes the labels of its lowest-id reading (other labels are conflicts, see
:mod:`meteolake.plans.quality`).  Facts are the readings whose
``measurement_id`` is not yet stored.  These functions only compute rows; the
jobs in :mod:`meteolake.jobs.star` append them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.tables import CITIES, CONDITIONS, MEASUREMENTS, MEASUREMENTS_SCHEMA, RAW_READINGS, Tables

FACT_COLUMNS = [f.name for f in MEASUREMENTS_SCHEMA.fields]
CITY_LABELS = ["city_name", "longitude", "latitude"]
CONDITION_LABELS = ["weather_main", "weather_description"]


def first_labels(raw: DataFrame, key: str, labels: list[str]) -> DataFrame:
    """Per non-NULL ``key``, the labels of its reading with the lowest ``measurement_id``.

    A ``min_by`` aggregate: partial winners are combined map-side, so a city
    with a third of all readings costs one small row per partition.
    """
    first = raw.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min_by(F.struct(*labels), F.col("measurement_id")).alias("_first")
    )
    return first.select(key, *[F.col(f"_first.{c}").alias(c) for c in labels])


def new_dimension_rows(raw: DataFrame, stored: DataFrame, key: str, labels: list[str]) -> DataFrame:
    """Ids reported in ``raw`` that ``stored`` lacks, with their first-seen labels.

    Readings of known ids leave before the aggregate, which then has few rows to sort.
    """
    return first_labels(raw.join(stored.select(key), key, "left_anti"), key, labels)


def new_city_rows(raw: DataFrame, cities: DataFrame) -> DataFrame:
    return new_dimension_rows(raw, cities, "city_id", CITY_LABELS)


def new_condition_rows(raw: DataFrame, conditions: DataFrame) -> DataFrame:
    return new_dimension_rows(raw, conditions, "weather_id", CONDITION_LABELS)


def new_fact_rows(raw: DataFrame, measurements: DataFrame) -> DataFrame:
    """Readings whose id the fact table lacks, projected to the twelve fact columns."""
    return raw.join(measurements.select("measurement_id"), "measurement_id", "left_anti").select(*FACT_COLUMNS)


def load_city(spark: SparkSession, source) -> DataFrame:
    """City rows to append: ids in the reading log that the stored dimension lacks."""
    t = Tables.of(spark, source)
    return new_city_rows(t.read(RAW_READINGS), t.read(CITIES))


def load_weather(spark: SparkSession, source) -> DataFrame:
    """Condition rows to append: ids in the reading log that the stored dimension lacks."""
    t = Tables.of(spark, source)
    return new_condition_rows(t.read(RAW_READINGS), t.read(CONDITIONS))


def load_measurement(spark: SparkSession, source) -> DataFrame:
    """Fact rows to append: readings whose ``measurement_id`` is not yet stored."""
    t = Tables.of(spark, source)
    return new_fact_rows(t.read(RAW_READINGS), t.read(MEASUREMENTS))


def fact_key_violations(new_facts: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Problems with the keys of facts about to be appended.

    ``problem`` is ``null_key``, ``repeated_key`` (twice in the batch) or
    ``stored_key`` (already in the fact table).  Facts that were just chosen for
    not being stored need no ``stored``, which would be read whole.
    """
    ids = new_facts.select("measurement_id")
    nulls = ids.where(F.col("measurement_id").isNull()).select(
        "measurement_id", F.lit("null_key").alias("problem")
    )
    repeated = (
        ids.where(F.col("measurement_id").isNotNull())
        .groupBy("measurement_id")
        .count()
        .where(F.col("count") > 1)
        .select("measurement_id", F.lit("repeated_key").alias("problem"))
    )
    found = nulls.unionByName(repeated)
    if stored is None:
        return found
    already = ids.join(stored.select("measurement_id"), "measurement_id", "left_semi").select(
        "measurement_id", F.lit("stored_key").alias("problem")
    )
    return found.unionByName(already)


def fact_reference_violations(new_facts: DataFrame, cities: DataFrame, conditions: DataFrame) -> DataFrame:
    """Facts about to be appended whose non-NULL city or condition id has no dimension row."""
    parts = []
    for column, dim in (("city_id", cities), ("weather_id", conditions)):
        missing = new_facts.where(F.col(column).isNotNull()).join(
            dim.select(column), column, "left_anti"
        )
        parts.append(
            missing.select("measurement_id", F.lit(column).alias("column_name"), F.col(column).alias("missing_id"))
        )
    return parts[0].unionByName(parts[1])
