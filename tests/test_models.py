"""Forecasts beat the guess that nothing changes; cities of one made-up climate stay together."""

import math
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from meteolake.plans.models import city_climate_clusters, condition_classifier, temperature_forecast
from meteolake.tables import CONDITIONS, CONDITIONS_SCHEMA, MEASUREMENTS, MEASUREMENTS_SCHEMA, RAW_READINGS, RAW_READINGS_SCHEMA, Tables


def test_forecasts_follow_a_daily_cycle(spark):
    start, n = datetime(2024, 1, 1), 24 * 60
    warmth = lambda city, i: 10.0 * city + 5 * math.sin(i * math.pi / 12)  # made-up weather
    rows = [(city * n + i, city, start + timedelta(hours=i), warmth(city, i)) for city in (1, 2) for i in range(n)]
    rows += [(9001, 3, start, 7.0), (9002, None, start, 7.0), (9003, 4, start, None), (9004, 3, start, 99.0)]
    given = spark.createDataFrame(rows, "measurement_id long, city_id long, dt timestamp_ntz, temperature double")
    missing = {f.name: F.lit(None).cast(f.dataType) for f in RAW_READINGS_SCHEMA.fields if f.name not in given.columns}
    found = {r.city_id: r for r in temperature_forecast(spark, Tables(spark, frames={RAW_READINGS: given.withColumns(missing)})).collect()}
    assert found.keys() == {1, 2, 3}
    for city in (1, 2):
        assert found[city].forecast_dt == start + timedelta(hours=n)
        assert abs(found[city].forecast_temperature - warmth(city, n)) < 0.3
        assert found[city].model_error < found[city].unchanged_error / 4
    assert (found[3].latest_temperature, found[3].compared, found[3].model_error) == (7.0, 0, None)


def test_forecasts_of_stored_readings_beat_no_change(spark, tables_dir):
    rows = temperature_forecast(spark, f"{tables_dir}/sf0.01").where("compared > 0").collect()
    total = sum(r.compared for r in rows)
    model, unchanged = (sum(r[c] * r.compared for r in rows) / total for c in ("model_error", "unchanged_error"))
    assert total > 100 and model < unchanged


def test_forecasts_find_the_readings_around_each_one_only_once(spark, tables_dir):
    plan = temperature_forecast(spark, f"{tables_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan


def test_empty_tables_give_no_rows(spark):
    frames = {RAW_READINGS: RAW_READINGS_SCHEMA, MEASUREMENTS: MEASUREMENTS_SCHEMA, CONDITIONS: CONDITIONS_SCHEMA}
    empty = Tables(spark, frames={name: spark.createDataFrame([], schema) for name, schema in frames.items()})
    assert temperature_forecast(spark, empty).isEmpty() and city_climate_clusters(spark, empty).isEmpty()
    assert condition_classifier(spark, empty).isEmpty()


def test_cities_of_one_climate_share_a_cluster(spark):
    facts, number = [], 0
    for city in range(12):
        for month in range(1, 6):
            if (city, month) == (5, 3):
                continue  # a month without readings
            number += 1
            facts.append((number, city, 800 + city % 3, 15.0 * (city % 3) + month + city / 50, None, None, None, datetime(2024, month, 5), None, None, None, None))
    frames = {
        MEASUREMENTS: spark.createDataFrame(facts, MEASUREMENTS_SCHEMA),
        CONDITIONS: spark.createDataFrame([(800, "Clear", ""), (801, "Clouds", "")], CONDITIONS_SCHEMA),
    }
    found = city_climate_clusters(spark, Tables(spark, frames=frames), clusters=3).collect()
    assert {r.city_id: r.cluster for r in found} == {city: city % 3 for city in range(12)}
    assert {r.main_condition for r in found} == {"Clear", "Clouds", None}


def test_condition_groups_are_told_better_than_by_the_most_frequent(spark, tables_dir):
    found = condition_classifier(spark, f"{tables_dir}/sf0.01")
    assert found.count() == spark.read.parquet(f"{tables_dir}/sf0.01/raw_readings.parquet").count()
    assert found.where("predicted IS NULL").isEmpty()
    tested = found.where("held_out AND weather_main IS NOT NULL")
    right, total = tested.where("predicted = weather_main").count(), tested.count()
    most = tested.groupBy("weather_main").count().agg(F.max("count")).first()[0]
    print(right / total, most / total)
    assert right > most
