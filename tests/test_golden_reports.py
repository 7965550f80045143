"""Ten hand-made facts that pin the period bounds, ties, rounding and daylight rules."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from meteolake.plans import reports
from meteolake.tables import CITIES_SCHEMA, CONDITIONS_SCHEMA, MEASUREMENTS_SCHEMA, Tables


def ts(s):
    return dt.datetime.fromisoformat("2024-" + s)


# Cities, conditions and readings below are made up for the test.
FACTS = [
    # id, city, weather, temperature, temp_min, temp_max, wind, dt, sunrise, sunset, timezone
    (1, 1, 600, -5.00, -9.00, 45.00, 40.00, "03-18 10:10:09", "03-18 05:30:00", "03-18 17:30:00", 3600),
    (2, 1, 801, 10.00, 8.00, 12.00, 3.00, "03-18 10:10:10", "03-18 05:30:00", "03-18 17:30:00", 3600),
    (3, 1, 804, 14.00, 13.00, 17.50, 4.50, "03-18 17:30:00", "03-18 05:30:00", "03-18 17:30:00", 3600),
    (4, 1, 800, 3.00, -2.00, 4.00, 1.00, "03-18 17:30:01", "03-18 05:30:00", "03-18 17:30:00", 3600),
    (5, 2, 500, 1.00, 0.50, 2.00, 12.25, "03-26 05:15:00", "03-26 05:15:00", "03-26 17:40:00", 3600),
    (6, 2, 800, 1.01, 1.00, 6.00, 12.25, "03-26 10:10:10", "03-26 05:15:00", "03-26 17:40:00", 3600),
    (7, 4, 600, 0.00, -1.00, 50.00, 50.00, "03-26 10:10:11", "03-26 05:15:00", "03-26 17:40:00", 3600),
    (8, 3, 500, 12.00, 5.00, 13.00, 2.00, "03-19 22:00:00", "03-19 21:00:00", "03-20 09:00:00", 32400),
    (9, 3, 500, 24.00, 22.00, 25.00, 6.00, "03-20 04:00:00", "03-19 21:00:00", "03-20 09:00:00", 32400),
    (10, 3, 500, 24.00, 22.00, 25.00, 6.00, "03-20 04:00:00", "03-19 21:00:00", "03-20 09:00:00", 32400),
]


@pytest.fixture(scope="module")
def golden(spark):
    facts = [
        (i, c, w, t, lo, hi, wind, ts(d), "AA", ts(sr), ts(ss), tz)
        for i, c, w, t, lo, hi, wind, d, sr, ss, tz in FACTS
    ]
    cities = [(1, "Alba", "8.25", "44.5"), (2, "Borea", "11.5", "46.25"), (3, "Cirra", "135.5", "35.25"), (4, "Dune", "9.5", "39.75")]
    conditions = [(500, "Rain", "light rain"), (600, "Snow", "light snow"), (800, "Clear", "clear sky"),
                  (801, "Clouds", "few clouds"), (804, "Clouds", "overcast clouds")]
    return Tables(spark, frames={
        "measurements": spark.createDataFrame(facts, MEASUREMENTS_SCHEMA),
        "cities": spark.createDataFrame(cities, CITIES_SCHEMA),
        "conditions": spark.createDataFrame(conditions, CONDITIONS_SCHEMA),
    })


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_distinct_conditions(spark, golden):
    assert sorted(rows(reports.distinct_conditions(spark, golden))) == [("Clear",), ("Clouds",), ("Rain",)]


def test_condition_frequencies_in_order(spark, golden):
    assert rows(reports.condition_frequencies(spark, golden)) == [
        (3, "Cirra", "Rain", 3), (1, "Alba", "Clouds", 2), (1, "Alba", "Clear", 1),
        (2, "Borea", "Clear", 1), (2, "Borea", "Rain", 1),
    ]


def test_top_condition_per_city_in_order(spark, golden):
    assert rows(reports.top_condition_per_city(spark, golden)) == [
        (3, "Cirra", "Rain", 3), (2, "Borea", "Clear", 1), (1, "Alba", "Clouds", 2),
    ]


def test_top_condition_overall(spark, golden):
    assert rows(reports.top_condition_overall(spark, golden)) == [(3, "Cirra", "Rain", 3)]


def test_avg_temperature_rounds_exact_mean(spark, golden):
    assert sorted(rows(reports.avg_temperature_per_city(spark, golden))) == [
        (1, "Alba", Decimal("9.00")), (2, "Borea", Decimal("1.01")), (3, "Cirra", Decimal("20.00")),
    ]


def test_hottest_city(spark, golden):
    assert rows(reports.hottest_city(spark, golden)) == [(3, "Cirra", Decimal("25.00"))]


def test_widest_daily_variation_utc_and_local(spark, golden):
    assert rows(reports.widest_daily_variation(spark, golden)) == [(1, "Alba", 9.5)]
    assert rows(reports.widest_daily_variation_local(spark, golden)) == [(3, "Cirra", 20.0)]


def test_strongest_wind_tie_goes_to_smallest_id(spark, golden):
    assert rows(reports.strongest_wind(spark, golden)) == [(5, 2, "Borea", Decimal("12.25"))]


def test_rankings_start_with_the_top_rows(spark, golden):
    ranking = rows(reports.hottest_city_ranking(spark, golden).orderBy("position"))
    assert [r[3] for r in ranking] == [1, 2, 3]
    assert ranking[0][:3] == (3, "Cirra", Decimal("25.00"))
    daily = rows(reports.daily_variation_ranking(spark, golden).orderBy("position"))
    assert daily[0][0] == 1 and daily[0][3] == 9.5


def test_empty_period_gives_empty_reports(spark, golden):
    for name, fn in reports.REPORTS.items():
        assert fn(spark, golden, "2024-03-27 00:00:00", "2024-03-20 00:00:00").count() == 0, name


def test_city_period_summary(spark, golden):
    got = {r.city_id: tuple(r)[1:] for r in reports.city_period_summary(spark, golden).collect()}
    assert got == {
        1: ("Alba", 3, Decimal("9.00"), Decimal("17.50"), Decimal("4.50"), "Clouds", 2),
        2: ("Borea", 2, Decimal("1.01"), Decimal("6.00"), Decimal("12.25"), "Clear", 1),
        3: ("Cirra", 3, Decimal("20.00"), Decimal("25.00"), Decimal("6.00"), "Rain", 3),
    }


def test_period_report_rows_cover_all_reports(spark, golden):
    feed = reports.period_report_rows(spark, golden).collect()
    per_report = {}
    for r in feed:
        per_report[r.report] = per_report.get(r.report, 0) + 1
    assert per_report == {
        "distinct_conditions": 3, "condition_frequencies": 5, "top_condition_per_city": 3,
        "top_condition_overall": 1, "avg_temperature_per_city": 3, "hottest_city": 1,
        "widest_daily_variation": 1, "strongest_wind": 1,
    }


def test_the_feed_equals_its_reports_and_reads_the_facts_three_times(spark, golden, workdir):
    golden.read("measurements").write.parquet(f"{workdir}/measurements.parquet")
    t = Tables(spark, workdir, frames={name: golden.read(name) for name in ("cities", "conditions")})
    feed = reports.period_report_rows(spark, t)
    found = sorted((r.report, *json.loads(r.row, parse_float=Decimal).values()) for r in feed.collect() if r.report != "distinct_conditions")
    alone = {name: report.collect() for name, report in reports.period_reports(spark, golden).items() if name != "distinct_conditions"}
    assert found == sorted((name, *r) for name, rows in alone.items() for r in rows)
    # Once before, for all that is summed up per city and condition.
    plan = feed._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "measurement_id" in line for line in plan.splitlines()) == 2
