"""Period reports over the star schema.

Each report restricts the fact table to a closed UTC period (pushed into the
Parquet scan, and into partition pruning when the table is stored by date),
aggregates the facts first and joins the small dimension tables last, so the
joins see one row per city or city-day rather than one per reading.  Spark
chooses broadcast or shuffled joins from the dimension sizes it measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.clock import in_daylight_local, in_daylight_utc, local_date, utc_date
from meteolake.functions.numeric import exact_mean_2dp, hundredths, round2
from meteolake.functions.period import DEFAULT_END, DEFAULT_START, restrict_to_period
from meteolake.operators.ranking import best_by, numbered_within, take_top
from meteolake.operators.sequence import with_global_position
from meteolake.tables import CITIES, CONDITIONS, MEASUREMENTS, Tables, scratch_root

FREQUENCY_COLUMNS = ["city_id", "city_name", "weather_main", "frequency"]

# The name of a frame with the period's facts, summed up once for several reports.
PERIOD_SUMS = "period_sums"


def _period_facts(t: Tables, start, end) -> DataFrame:
    return restrict_to_period(t.read(MEASUREMENTS), start, end)


def _summands(t: Tables, start, end) -> DataFrame:
    """What reports add up per city and condition: a row for each fact, or for those already summed up."""
    if PERIOD_SUMS in t.frames:
        return t.frames[PERIOD_SUMS]
    return _period_facts(t, start, end).select(
        "city_id", "weather_id", F.lit(1).cast("bigint").alias("readings"), hundredths("temperature").alias("_t_sum"),
        F.col("temperature").isNotNull().cast("bigint").alias("_t_n"), "temp_max",
    )


def _sum_up(summands: DataFrame) -> DataFrame:
    """One row per city and condition, which reports can add up further."""
    sums = [F.sum(c).alias(c) for c in ("readings", "_t_sum", "_t_n")]
    return summands.groupBy("city_id", "weather_id").agg(*sums, F.max("temp_max").alias("temp_max"))


def _cities(t: Tables) -> DataFrame:
    return t.read(CITIES).select("city_id", "city_name")


def _frequencies(t: Tables, start, end) -> DataFrame:
    """Facts per (city, weather_main) in the period, inner-joined to both dimensions."""
    per_id = (
        _summands(t, start, end)
        .where(F.col("city_id").isNotNull() & F.col("weather_id").isNotNull())
        .groupBy("city_id", "weather_id")
        .agg(F.sum("readings").alias("n"))
    )
    labelled = per_id.join(t.read(CONDITIONS).select("weather_id", "weather_main"), "weather_id")
    per_label = labelled.groupBy("city_id", "weather_main").agg(F.sum("n").alias("frequency"))
    return per_label.join(_cities(t), "city_id").select(*FREQUENCY_COLUMNS)


def _frequency_order():
    return [F.col("frequency").desc(), F.col("city_id").asc(), F.col("weather_main").asc_nulls_last()]


def distinct_conditions(spark: SparkSession, source, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Condition groups (``weather_main``) seen in any city during the period."""
    t = Tables.of(spark, source)
    ids = _summands(t, start, end).where(F.col("weather_id").isNotNull()).select("weather_id").distinct()
    return ids.join(t.read(CONDITIONS), "weather_id").select("weather_main").distinct()


def condition_frequencies(spark: SparkSession, source, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """How often each condition group occurred per city, most frequent first."""
    return _frequencies(Tables.of(spark, source), start, end).orderBy(*_frequency_order())


def top_condition_per_city(spark: SparkSession, source, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Each city's most frequent condition group; ties go to the smallest label, NULL last."""
    freq = _frequencies(Tables.of(spark, source), start, end)
    ranked = numbered_within(
        freq, ["city_id"], [F.col("frequency").desc(), F.col("weather_main").asc_nulls_last()]
    )
    return ranked.where(F.col("rn") == 1).select(*FREQUENCY_COLUMNS).orderBy(F.col("city_id").desc())


def top_condition_overall(spark: SparkSession, source, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The single most frequent (city, condition group) pair: the first row of the frequencies."""
    return take_top(_frequencies(Tables.of(spark, source), start, end), _frequency_order(), 1)


def _temperature_parts(facts: DataFrame) -> list:
    return [
        F.sum(hundredths("temperature")).alias("_t_sum"),
        F.count("temperature").alias("_t_n"),
    ]


def avg_temperature_per_city(spark: SparkSession, source, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Mean temperature per city, the exact mean rounded to DECIMAL(10,2)."""
    t = Tables.of(spark, source)
    facts = _summands(t, start, end).where(F.col("city_id").isNotNull())
    per_city = facts.groupBy("city_id").agg(F.sum("_t_sum").alias("_t_sum"), F.sum("_t_n").alias("_t_n"))
    return per_city.join(_cities(t), "city_id").select(
        "city_id", "city_name", exact_mean_2dp("_t_sum", "_t_n").alias("avg_temperature")
    )


def _max_temperature_per_city(t: Tables, start, end) -> DataFrame:
    per_city = (
        _summands(t, start, end)
        .where(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(round2(F.max("temp_max")).alias("max_temperature"))
    )
    return per_city.join(_cities(t), "city_id").select("city_id", "city_name", "max_temperature")


def _hottest_order():
    return [F.col("max_temperature").desc_nulls_last(), F.col("city_id").asc()]


def hottest_city(spark: SparkSession, source, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The city with the greatest rounded ``temp_max``; NULL last, ties to the smallest id."""
    return take_top(_max_temperature_per_city(Tables.of(spark, source), start, end), _hottest_order(), 1)


def hottest_city_ranking(spark: SparkSession, source, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every city ranked by its rounded highest ``temp_max``; position 1 is the hottest city."""
    ranked = with_global_position(_max_temperature_per_city(Tables.of(spark, source), start, end), _hottest_order())
    return ranked.select("city_id", "city_name", "max_temperature", F.col("position").cast("int"))


def _daily_variation(t: Tables, start, end, clock: str = "utc") -> DataFrame:
    facts = _period_facts(t, start, end).where(F.col("city_id").isNotNull())
    if clock == "utc":
        facts = facts.where(in_daylight_utc()).withColumn("day", utc_date("dt"))
    elif clock == "local":
        facts = facts.where(in_daylight_local()).withColumn("day", local_date())
    else:
        raise ValueError("clock must be 'utc' or 'local'")
    per_day = facts.groupBy("city_id", "day").agg(
        (F.max("temp_max") - F.min("temp_min")).alias("daily_variation")
    )
    return per_day.join(_cities(t), "city_id").select("city_id", "city_name", "day", "daily_variation")


def _variation_order():
    return [F.col("daily_variation").desc_nulls_last(), F.col("city_id").asc(), F.col("day").asc()]


def widest_daily_variation(spark: SparkSession, source, start=DEFAULT_START, end=DEFAULT_END, clock: str = "utc") -> DataFrame:
    """City-day with the widest daylight range ``max(temp_max) - min(temp_min)``, not rounded.

    ``clock="utc"`` compares UTC times of day and groups by UTC date;
    ``clock="local"`` compares full timestamps and groups by the city's local date.
    """
    top = take_top(_daily_variation(Tables.of(spark, source), start, end, clock), _variation_order(), 1)
    return top.select("city_id", "city_name", "daily_variation")


def widest_daily_variation_local(spark: SparkSession, source, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """As :func:`widest_daily_variation` on each city's local clock."""
    return widest_daily_variation(spark, source, start, end, clock="local")


def daily_variation_ranking(spark: SparkSession, source, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every city and UTC day ranked by daylight temperature range."""
    ranked = with_global_position(_daily_variation(Tables.of(spark, source), start, end), _variation_order())
    return ranked.select("city_id", "city_name", "day", "daily_variation", F.col("position").cast("int"))


def _wind_facts(t: Tables, start, end) -> DataFrame:
    facts = _period_facts(t, start, end).where(F.col("city_id").isNotNull())
    facts = facts.join(_cities(t), "city_id")
    return facts.select("measurement_id", "city_id", "city_name", round2("wind_speed").alias("max_wind_speed"))


def strongest_wind(spark: SparkSession, source, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The reading with the greatest rounded wind speed; NULL last, ties to the smallest id."""
    order = [F.col("max_wind_speed").desc_nulls_last(), F.col("measurement_id").asc()]
    return take_top(_wind_facts(Tables.of(spark, source), start, end), order, 1)


def _wind_rank_key():
    w = F.col("max_wind_speed")
    return [w.isNotNull(), F.coalesce(w, F.lit(0).cast("decimal(10,2)")), -F.col("measurement_id")]


def strongest_wind_per_city(spark: SparkSession, source, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """For each city, its reading with the strongest rounded wind (a ``max_by`` aggregate)."""
    t = Tables.of(spark, source)
    facts = (
        _period_facts(t, start, end)
        .where(F.col("city_id").isNotNull())
        .select("city_id", "measurement_id", round2("wind_speed").alias("max_wind_speed"))
    )
    best = best_by(facts, ["city_id"], ["measurement_id", "max_wind_speed"], _wind_rank_key())
    return best.join(_cities(t), "city_id").select("city_id", "city_name", "measurement_id", "max_wind_speed")


def city_period_summary(spark: SparkSession, source, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per city: readings, mean and highest temperature, strongest wind, top condition."""
    t = Tables.of(spark, source)
    facts = _period_facts(t, start, end).where(F.col("city_id").isNotNull())
    stats = facts.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("readings"),
        *_temperature_parts(facts),
        round2(F.max("temp_max")).alias("max_temperature"),
        round2(F.max("wind_speed")).alias("max_wind_speed"),
    )
    top = top_condition_per_city(spark, t, start, end).select(
        "city_id", F.col("weather_main").alias("top_condition"), F.col("frequency").alias("top_frequency")
    )
    return (
        stats.join(_cities(t), "city_id")
        .join(top, "city_id", "left")
        .select(
            "city_id",
            "city_name",
            "readings",
            exact_mean_2dp("_t_sum", "_t_n").alias("avg_temperature"),
            "max_temperature",
            "max_wind_speed",
            "top_condition",
            F.coalesce("top_frequency", F.lit(0).cast("bigint")).alias("top_frequency"),
        )
    )


def observation_view(spark: SparkSession, source, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Facts of the period with their city name and condition labels (inner joins)."""
    t = Tables.of(spark, source)
    return (
        _period_facts(t, start, end)
        .join(_cities(t), "city_id")
        .join(t.read(CONDITIONS), "weather_id")
        .select(
            "measurement_id", "dt", "city_id", "city_name", "weather_id", "weather_main",
            "weather_description", "temperature", "temp_min", "temp_max", "wind_speed",
        )
    )


def daylight_readings(spark: SparkSession, source, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Facts of the period taken in daylight by the UTC time-of-day rule."""
    t = Tables.of(spark, source)
    return _period_facts(t, start, end).where(in_daylight_utc()).select("measurement_id", "city_id", "dt")


REPORTS = {
    "distinct_conditions": distinct_conditions,
    "condition_frequencies": condition_frequencies,
    "top_condition_per_city": top_condition_per_city,
    "top_condition_overall": top_condition_overall,
    "avg_temperature_per_city": avg_temperature_per_city,
    "hottest_city": hottest_city,
    "widest_daily_variation": widest_daily_variation,
    "strongest_wind": strongest_wind,
}


def period_reports(spark: SparkSession, source, start=DEFAULT_START, end=DEFAULT_END) -> dict[str, DataFrame]:
    """All eight period reports for one start and end, as lazy DataFrames by name."""
    t = Tables.of(spark, source)
    return {name: fn(spark, t, start, end) for name, fn in REPORTS.items()}


def period_report_rows(spark: SparkSession, source, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """All eight period reports as one table: the report's name and each of its rows as JSON.

    One plan for a dashboard feed: only the (small) result rows are unioned.  Facts are
    summed up per city and condition once for the six reports that need no more than that.
    """
    t = Tables.of(spark, source)
    scratch_root(spark)
    summed = _sum_up(_summands(t, start, end)).checkpoint(eager=True)
    t = Tables(spark, t.root, t.base, {**t.frames, PERIOD_SUMS: summed})
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
        for name, df in period_reports(spark, t, start, end).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
