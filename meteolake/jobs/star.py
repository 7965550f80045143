"""Bringing the star schema up to date with the reading log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.jobs.appends import append, stage
from meteolake.jobs.marks import leave_mark, unread
from meteolake.operators.sequence import with_global_position
from meteolake.plans.loads import (
    fact_key_violations,
    fact_reference_violations,
    new_city_rows,
    new_condition_rows,
    new_fact_rows,
)
from meteolake.tables import CITIES, CONDITIONS, MEASUREMENTS, RAW_READINGS, Tables, target_tables


class LoadRejected(RuntimeError):
    """Raised when facts about to be loaded break a key rule; nothing was written.

    ``violations`` holds the offending rows.
    """

    def __init__(self, violations: DataFrame, message: str):
        super().__init__(message)
        self.violations = violations


def append_cities(t: Tables, raw: DataFrame) -> tuple[DataFrame, int]:
    """Appends the cities that the dimension lacks; returns these rows and their number."""
    rows = stage(new_city_rows(raw, t.read(CITIES)))
    return rows, append(t, CITIES, rows)


def append_conditions(t: Tables, raw: DataFrame) -> tuple[DataFrame, int]:
    """Appends the conditions that the dimension lacks; returns these rows and their number."""
    rows = stage(new_condition_rows(raw, t.read(CONDITIONS)))
    return rows, append(t, CONDITIONS, rows)


def append_facts(t: Tables, raw: DataFrame, stored: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Appends the readings that the fact table lacks; returns these rows and their number.

    They are checked before anything is written: no NULL or repeated
    ``measurement_id``, and every non-NULL city or condition id must have a
    dimension row.  ``stored`` are the facts that may be among them, by default all.
    """
    facts = stage(new_fact_rows(raw, t.read(MEASUREMENTS) if stored is None else stored))
    refs = fact_reference_violations(facts, t.read(CITIES), t.read(CONDITIONS))
    problems = fact_key_violations(facts).unionByName(
        refs.select("measurement_id", F.concat(F.lit("unknown_"), F.col("column_name")).alias("problem"))
    )
    if not problems.isEmpty():
        raise LoadRejected(stage(problems), "facts break key rules; nothing was appended")
    return facts, append(t, MEASUREMENTS, facts)


def load_star(t: Tables, raw: DataFrame | None = None) -> dict[str, int]:
    """Appends new cities, then new conditions, then new facts; returns rows appended per table.

    Each step reads the tables as the previous step left them.  A re-run after a
    stop appends only what is still missing.  Without ``raw``, the log is read from where
    the last load ended, unless readings have come late.
    """
    new = None
    if raw is None:
        new = unread(t, RAW_READINGS, "measurement_id", "load")
        raw = new.rows
    counts = {CITIES: append_cities(t, raw)[1], CONDITIONS: append_conditions(t, raw)[1]}
    stored = t.read(MEASUREMENTS)
    counts[MEASUREMENTS] = append_facts(t, raw, new.beyond(stored, "measurement_id") if new else stored)[1]
    if new:
        leave_mark(t, new)
    return counts


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, rows_appended bigint")


def load_city(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Appends the cities that the dimension lacks and returns them; ``target`` as in :func:`refresh_star_schema`."""
    t = target_tables(spark, source, target, "load-city")
    return append_cities(t, t.read(RAW_READINGS))[0]


def load_weather(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Appends the conditions that the dimension lacks and returns them."""
    t = target_tables(spark, source, target, "load-weather")
    return append_conditions(t, t.read(RAW_READINGS))[0]


def load_measurement(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Appends the readings that the fact table lacks and returns them.

    Cities and conditions that they are the first to report are appended before them.
    """
    t = target_tables(spark, source, target, "load-measurement")
    raw = t.read(RAW_READINGS)
    append_cities(t, raw)
    append_conditions(t, raw)
    return append_facts(t, raw)[0]


def refresh_star_schema(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Loads cities, conditions and facts from the reading log; returns rows appended per table.

    ``source`` is the warehouse to read.  Appends go to ``target``: pass the
    same folder to update a warehouse in place.  Without a target the source
    is left untouched and the appends land in a new folder of the session's
    checkpoint directory, layered over it.
    """
    t = target_tables(spark, source, target, "refresh")
    return counts_frame(spark, load_star(t))


def replay_loads_in_batches(spark: SparkSession, source, batches: int = 10, target: str | None = None) -> DataFrame:
    """Loads the reading log in ``batches`` id-ordered slices, each against the previous slices' result.

    Row of rank r (by ``measurement_id``, 1..n) belongs to batch ceil(r * B / n).
    Returns the rows each load appended per batch; the sums equal one
    refresh over the whole log.
    """
    t = target_tables(spark, source, target, "replay")
    raw = t.read(RAW_READINGS)
    n = raw.count()
    ranked = with_global_position(raw, [F.col("measurement_id").asc()], name="_rank")
    ranked = stage(ranked.withColumn("_batch", F.ceil(F.col("_rank") * batches / F.lit(max(n, 1))).cast("int")))
    out = []
    for b in range(1, batches + 1):
        part = ranked.where(F.col("_batch") == b).drop("_rank", "_batch")
        c = load_star(t, part)
        out.append((b, c[CITIES], c[CONDITIONS], c[MEASUREMENTS]))
    return spark.createDataFrame(
        out, "batch int, cities_appended bigint, conditions_appended bigint, measurements_appended bigint"
    )
