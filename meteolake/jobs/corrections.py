"""Correcting stored dimensions from what the readings report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.jobs.appends import stage
from meteolake.jobs.storage import replace_tables
from meteolake.plans.quality import corrected_cities
from meteolake.tables import CITIES, CITIES_SCHEMA, target_tables


def correct_cities(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Replaces the city dimension by its corrected rows, whole or not at all; returns them with ``changed``.

    Names and coordinates become what most readings of a city report.  Running again on
    the result changes nothing.  Where nothing is to correct, nothing is written.
    """
    t = target_tables(spark, source, target, "correct-cities")
    rows = stage(corrected_cities(spark, t))
    if not rows.where("changed").isEmpty():
        replace_tables(t, {CITIES: rows.select(*CITIES_SCHEMA.names)}, {CITIES: t.read(CITIES).count()})
    return rows
