"""Replacing, restoring and correcting stored tables, and loads that start from a mark."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meteolake.jobs import corrections, ingest, scheduled, star, storage
from meteolake.jobs.marks import unread
from meteolake.plans.responses import classify_responses, daily_precipitation
from meteolake.sources.csv import read_snapshot, write_snapshot
from meteolake.tables import (
    API_RESPONSES, API_RESPONSES_SCHEMA, CITIES, CITIES_SCHEMA, CONDITIONS, MEASUREMENTS, RAW_READINGS, SCHEMAS, Tables,
)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def counts(df):
    return {r.table_name: r.rows_appended for r in df.collect()}


@pytest.fixture
def base(tables_dir):
    return f"{tables_dir}/sf0.001"


def test_files_of_a_snapshot_do_not_grow_with_the_table(spark, workdir):
    n = 600_000
    cities = spark.range(0, n, 1, 1).selectExpr("id AS city_id", "'a' AS city_name", "'1' AS longitude", "'2' AS latitude")
    write_snapshot(cities, workdir)
    found = read_snapshot(spark, workdir, CITIES_SCHEMA, strict=True)
    sizes = [r["count"] for r in found.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == n and max(sizes) <= n // 2


def test_facts_appended_to_a_layer_by_date_are_read_and_loaded_once(spark, base, workdir):
    star.refresh_star_schema(spark, base, target=workdir)
    storage.partition_measurements(spark, Tables(spark, root=workdir, base=base))
    new = counts(ingest.ingest_responses(spark, base, target=workdir))[RAW_READINGS]
    assert new > 0
    assert counts(star.refresh_star_schema(spark, base, target=workdir))[MEASUREMENTS] == new
    t = Tables(spark, root=workdir, base=base)
    assert t.read(MEASUREMENTS).count() == t.read(RAW_READINGS).count()
    assert "dt_date" in spark.read.parquet(t.path(MEASUREMENTS)).columns
    assert counts(star.refresh_star_schema(spark, base, target=workdir))[MEASUREMENTS] == 0


def test_a_failure_before_the_switch_leaves_the_old_tables(spark, workdir):
    t = Tables(spark, root=workdir)
    old = spark.createDataFrame([(1, "Made-up City", "1", "2")], CITIES_SCHEMA)
    old.write.parquet(t.path(CITIES))
    t.prepare(CITIES, old.limit(0))
    assert t.read(CITIES).count() == 1
    with pytest.raises(RuntimeError, match="no table was replaced"):
        storage.replace_tables(t, {CITIES: old.union(old)}, {CITIES: 1})
    assert bag(t.read(CITIES)) == bag(old)
    storage.replace_tables(t, {CITIES: old.union(old)}, {CITIES: 2})
    assert t.read(CITIES).count() == 2


def test_compacted_tables_keep_rows_and_partitions_in_fewer_files(spark, base, workdir):
    def appended(table, name, **options):
        for i in range(5):
            part = table.where(F.pmod(F.col(table.columns[0]), F.lit(5)) == i).repartition(2)
            part.write.mode("append").parquet(f"{workdir}/{name}.parquet", **options)

    given = Tables(spark, root=base)
    rows = {name: given.read(name) for name in (RAW_READINGS, CITIES, CONDITIONS, MEASUREMENTS)}
    rows[MEASUREMENTS] = rows[MEASUREMENTS].withColumn("dt_date", F.when(F.day("dt") < 9, F.trunc("dt", "month")))
    for name, table in rows.items():
        appended(table, name, partitionBy="dt_date" if name == MEASUREMENTS else None)
    t = Tables(spark, root=workdir)
    schemas = {name: t.read(name).schema for name in rows}
    megabytes = 0.03
    first = {r.table_name: r for r in storage.compact_tables(spark, workdir, megabytes).collect()}
    for name, table in rows.items():
        assert t.read(name).schema == schemas[name]
        assert bag(t.read(name).select(*table.columns)) == bag(table), name
        assert first[name].row_count == table.count() and first[name].files_after < first[name].files_before
        files = defaultdict(list)
        for path in Path(t.path(name)).rglob("*.parquet"):
            files[path.parent].append(path.stat().st_size)
        assert all(len(sizes) <= math.ceil(sum(sizes) / (megabytes * 2**20)) for sizes in files.values()), name
        assert sum(map(len, files.values())) == first[name].files_after
        assert len(files) == (table.select("dt_date").distinct().count() if name == MEASUREMENTS else 1)
    assert first[RAW_READINGS].files_after > 1
    second = storage.compact_tables(spark, workdir, megabytes).collect()
    assert all(r.files_before == r.files_after == first[r.table_name].files_after for r in second)


def test_stored_files_are_summed_up_in_one_go(spark, base):
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("compaction", "nothing to compact")
    try:
        found = storage.compact_tables(spark, base)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # For each table: one job for its schema, two to count its rows, three to sum up its files.
    assert len(jobs.getJobIdsForGroup("compaction")) <= 6 * 4
    assert all(r.files_before == r.files_after == 1 for r in found.collect())


def test_loads_start_from_their_mark_but_find_late_readings(spark, base, workdir):
    log = spark.read.parquet(f"{base}/raw_readings.parquet")
    late, newest = (log.agg(f("measurement_id")).first()[0] for f in (F.min, F.max))
    t = Tables(spark, root=workdir)
    log.where(~F.col("measurement_id").isin(late, newest)).write.parquet(t.path(RAW_READINGS))
    assert star.load_star(t)[MEASUREMENTS] == log.count() - 2
    log.where(F.col("measurement_id") == newest).write.mode("append").parquet(t.path(RAW_READINGS))
    found = unread(t, RAW_READINGS, "measurement_id", "load")
    assert found.after < newest and found.rows.count() == 1
    assert star.load_star(t)[MEASUREMENTS] == 1
    log.where(F.col("measurement_id") == late).write.mode("append").parquet(t.path(RAW_READINGS))
    assert unread(t, RAW_READINGS, "measurement_id", "load").after is None
    assert star.load_star(t)[MEASUREMENTS] == 1
    assert star.load_star(t)[MEASUREMENTS] == 0
    assert t.read(MEASUREMENTS).count() == log.count()


def test_restored_tables_equal_the_exported_ones_or_nothing_is_replaced(spark, tables_dir, workdir):
    source, target, snapshots = f"{tables_dir}/odd", f"{workdir}/target", f"{workdir}/csv"
    storage.export_tables(spark, source, snapshots)
    texts = ["\\N", "\\\\N", "\\", "", None, " a\r\nb\"c ", "é"]  # made up to be hard to keep
    hard = spark.createDataFrame([(i, x, x, x) for i, x in enumerate(texts)], CITIES_SCHEMA)
    write_snapshot(hard, f"{snapshots}/{CITIES}")
    restored = {r.table_name: r.rows_restored for r in storage.restore_tables(spark, source, target, snapshots).collect()}
    t, given = Tables(spark, root=target), Tables(spark, root=source)
    assert bag(t.read(CITIES)) == bag(hard)
    for name in (RAW_READINGS, CONDITIONS, MEASUREMENTS):
        assert restored[name] == given.read(name).count()
        assert bag(t.read(name)) == bag(given.read(name)), name
        assert [(f.name, f.dataType) for f in t.read(name).schema] == [(f.name, f.dataType) for f in SCHEMAS[name]]
    # The last table has a city id that is no number: the first ones stay as well.
    wrong = given.read(MEASUREMENTS).withColumn("city_id", F.lit("x"))
    write_snapshot(wrong, f"{snapshots}/{MEASUREMENTS}")
    write_snapshot(hard.limit(1), f"{snapshots}/{CITIES}")
    with pytest.raises(Exception, match="(?i)malformed"):
        storage.restore_tables(spark, source, target, snapshots)
    assert bag(t.read(CITIES)) == bag(hard)
    assert read_snapshot(spark, f"{snapshots}/{CITIES}", CITIES_SCHEMA).count() == 1


def test_corrected_cities_replace_the_dimension_and_stay(spark, base, workdir):
    star.load_city(spark, base, target=workdir)
    t = Tables(spark, root=workdir, base=base)
    before = t.read(CITIES).count()
    first = corrections.correct_cities(spark, base, target=workdir)
    assert first.where("changed").count() > 0
    assert bag(t.read(CITIES)) == bag(first.drop("changed")) and first.count() == before
    assert corrections.correct_cities(spark, base, target=workdir).where("changed").count() == 0


def test_only_the_first_weather_element_counts_and_cod_is_a_scalar(spark):
    good = {"id": 1, "dt": 2, "weather": [{"id": 800, "main": "Clear"}], "cod": 200}
    first = good["weather"][0]
    bodies = [
        (good | {"weather": [first, {"id": "x", "main": 5}]}, None),
        (good | {"weather": [first, "text"]}, None),
        (good | {"weather": [{"id": "800"}]}, "mistyped_field"),
        (good | {"weather": [{"id": 800.5}]}, "mistyped_field"),
        (good | {"weather": ["text"]}, "mistyped_field"),
        (good | {"weather": {"id": 800}}, "mistyped_field"),
        (good | {"weather": [None]}, "missing_condition"),
        (good | {"weather": []}, "missing_condition"),
        (good | {"cod": {"a": 1}}, "mistyped_field"),
        (good | {"cod": [200]}, "mistyped_field"),
        (good | {"cod": "200"}, None),
    ]
    rows = [(i, 1, "q", None, 200, json.dumps(body)) for i, (body, _) in enumerate(bodies)]
    found = classify_responses(spark.createDataFrame(rows, API_RESPONSES_SCHEMA)).select("response_id", "reason", "weather_id").collect()
    assert {r.response_id: r.reason for r in found} == {i: reason for i, (_, reason) in enumerate(bodies)}
    assert all(r.weather_id == 800 for r in found if r.reason is None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_precipitation_matches_a_plain_computation(spark, tables_dir, folder):
    source = f"{tables_dir}/{folder}"
    responses = spark.read.parquet(f"{source}/api_responses.parquet")
    accepted = {r.response_id for r in classify_responses(responses).where("reason IS NULL").collect()}
    hours = defaultdict(lambda: [0.0, 0.0])
    for r in responses.collect():
        if r.response_id in accepted:
            body = json.loads(r.body)
            hour = hours[body["id"], body["dt"] // 3600]
            for i, name in enumerate(("rain", "snow")):
                inner = body.get(name)
                amount = inner.get("1h") if isinstance(inner, dict) else None
                hour[i] = max(hour[i], amount if isinstance(amount, (int, float)) else 0.0)
    days = defaultdict(lambda: [0.0, 0.0, 0])
    for (city, hour), (rain, snow) in hours.items():
        day = days[city, (dt.datetime(1970, 1, 1) + dt.timedelta(hours=hour)).date()]
        day[0], day[1], day[2] = day[0] + rain, day[1] + snow, day[2] + 1
    found = {(r.city_id, r.day): [r.rain_mm, r.snow_mm, r.hours_covered] for r in daily_precipitation(spark, source).collect()}
    assert found.keys() == days.keys()
    assert all(found[k] == pytest.approx(days[k]) for k in days)


def test_scheduled_runs_append_only_what_they_fetch(spark, base, workdir):
    def stub(endpoint, params):  # stands in for the service
        return 200, json.dumps({"id": 1, "dt": 1_717_200_000, "weather": [{"id": 800, "main": "Clear"}]})

    def run():
        return counts(scheduled.poll_to_reports(
            spark, base, f"{workdir}/tables", snapshots=f"{workdir}/csv", endpoint="stub:", transport=stub
        ))

    staged = spark.read.parquet(f"{base}/api_responses.parquet").select("response_id").distinct().count()
    enabled = spark.read.parquet(f"{base}/poll_targets.parquet").where("enabled").count()
    first, second = run(), run()
    assert first[API_RESPONSES] == enabled
    assert first[RAW_READINGS] + first["rejected_responses"] == staged + enabled
    assert second == {API_RESPONSES: enabled, RAW_READINGS: enabled, "rejected_responses": 0, CITIES: 0, CONDITIONS: 0, MEASUREMENTS: enabled}
    t = Tables(spark, root=f"{workdir}/tables", base=base)
    assert t.read("period_reports").select("report").distinct().count() > 1
    assert read_snapshot(spark, f"{workdir}/csv/{MEASUREMENTS}", SCHEMAS[MEASUREMENTS]).count() == t.read(MEASUREMENTS).count()
