"""Write jobs: idempotent re-runs, restarts, batch replay, declaration, export and layout."""

from collections import Counter

import pytest

from meteolake.jobs import ingest, star, storage
from meteolake.jobs.appends import stage
from meteolake.plans import loads, responses
from meteolake.sources.csv import read_snapshot, write_snapshot
from meteolake.tables import CITIES, CONDITIONS, MEASUREMENTS, RAW_READINGS, SCHEMAS, Tables


def as_counts(df):
    return {r.table_name: r.rows_appended for r in df.collect()}


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def base(tables_dir):
    return f"{tables_dir}/sf0.001"


def test_refresh_counts_match_loads_and_rerun_appends_nothing(spark, base, workdir):
    expected = {
        CITIES: loads.load_city(spark, base).count(),
        CONDITIONS: loads.load_weather(spark, base).count(),
        MEASUREMENTS: loads.load_measurement(spark, base).count(),
    }
    assert as_counts(star.refresh_star_schema(spark, base, target=workdir)) == expected
    assert as_counts(star.refresh_star_schema(spark, base, target=workdir)) == {k: 0 for k in expected}
    t = Tables(spark, root=workdir, base=base)
    assert loads.load_measurement(spark, t).count() == 0


def test_restart_after_a_stop_finishes_like_one_run(spark, base, workdir, tmp_path):
    whole = Tables(spark, root=str(tmp_path / "whole"), base=base)
    star.load_star(whole)
    stopped = Tables(spark, root=workdir, base=base)
    # A run that stopped after appending cities.
    from meteolake.jobs.appends import append, stage

    append(stopped, CITIES, stage(loads.new_city_rows(stopped.read(RAW_READINGS), stopped.read(CITIES))))
    counts = star.load_star(stopped)
    assert counts[CITIES] == 0
    for name in (CITIES, CONDITIONS, MEASUREMENTS):
        assert bag(stopped.read(name)) == bag(whole.read(name)), name


def test_readings_are_compared_with_the_log_only_if_it_can_have_them(spark, base, workdir, monkeypatch):
    t, plans = Tables(spark, root=workdir, base=base), []

    def staged(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stage(df)

    monkeypatch.setattr(ingest, "stage", staged)
    with monkeypatch.context() as stopped:  # a run that ends before it leaves marks
        stopped.setattr(ingest, "leave_mark", lambda *_: None)
        first = ingest.ingest(t)[RAW_READINGS]
    assert first > 0 and "Join" not in plans[-1]
    assert ingest.ingest(t)[RAW_READINGS] == 0 and "Join LeftAnti" in plans[-1]
    ids = t.read(RAW_READINGS).select("measurement_id")
    assert ids.count() == ids.distinct().count() == spark.read.parquet(f"{base}/raw_readings.parquet").count() + first


def test_replay_in_batches_equals_one_refresh(spark, base, workdir, tmp_path):
    single = as_counts(star.refresh_star_schema(spark, base, target=str(tmp_path / "single")))
    replay = star.replay_loads_in_batches(spark, base, batches=4, target=workdir).collect()
    assert [r.batch for r in replay] == [1, 2, 3, 4]
    assert sum(r.cities_appended for r in replay) == single[CITIES]
    assert sum(r.conditions_appended for r in replay) == single[CONDITIONS]
    assert sum(r.measurements_appended for r in replay) == single[MEASUREMENTS]
    replayed = Tables(spark, root=workdir, base=base)
    once = Tables(spark, root=str(tmp_path / "single"), base=base)
    for name in (CITIES, CONDITIONS, MEASUREMENTS):
        assert bag(replayed.read(name)) == bag(once.read(name)), name


def test_ingest_and_load_then_rerun(spark, base, workdir):
    new_rows = responses.ingest_raw(spark, base).count()
    rejects = responses.reject_responses(spark, base).count()
    first = as_counts(ingest.ingest_and_load(spark, base, target=workdir))
    assert first["raw_readings"] == new_rows
    assert first["rejected_responses"] == rejects
    pending = loads.load_measurement(spark, base).count()
    assert first[MEASUREMENTS] == pending + new_rows
    assert set(as_counts(ingest.ingest_and_load(spark, base, target=workdir)).values()) == {0}
    t = Tables(spark, root=workdir, base=base)
    ids = t.read(RAW_READINGS).groupBy("measurement_id").count().where("count > 1").count()
    assert ids == 0


def test_ingest_finishes_a_run_stopped_before_the_reading_log(spark, base, workdir):
    t = Tables(spark, root=workdir, base=base)
    ingest.ingest(t)
    raw_after = bag(t.read(RAW_READINGS))
    # Rebuild the state of a run that wrote its ledger but stopped before the log:
    # a fresh layer holding only the ledger and the rejects.
    import tempfile

    stopped = Tables(spark, root=tempfile.mkdtemp(prefix="stopped-"), base=base)
    for name in ("ingested_responses", "rejected_responses"):
        t.read(name).write.parquet(stopped.path(name))
    counts = ingest.ingest(stopped)
    assert counts["rejected_responses"] == 0
    assert bag(stopped.read(RAW_READINGS)) == raw_after


def test_fact_checks_report_problems(spark):
    facts = spark.createDataFrame([(1, 5, 800), (1, 6, 800), (None, 5, 999), (3, None, None)],
                                  "measurement_id bigint, city_id bigint, weather_id bigint")
    stored = spark.createDataFrame([(3,)], "measurement_id bigint")
    keys = {(r.measurement_id, r.problem) for r in loads.fact_key_violations(facts, stored).collect()}
    assert keys == {(1, "repeated_key"), (None, "null_key"), (3, "stored_key")}
    cities = spark.createDataFrame([(5,)], "city_id bigint")
    conditions = spark.createDataFrame([(800,)], "weather_id bigint")
    refs = {tuple(r) for r in loads.fact_reference_violations(facts, cities, conditions).collect()}
    assert refs == {(1, "city_id", 6), (None, "weather_id", 999)}


def test_create_tables_declares_once(spark, workdir):
    first = storage.create_tables(spark, workdir).collect()
    assert len(first) == 47
    assert {r.table_name for r in first} == {RAW_READINGS, CITIES, CONDITIONS, MEASUREMENTS}
    t = Tables(spark, root=workdir)
    spark.createDataFrame([(1, "Made-up City", "1.5", "2.5")], SCHEMAS[CITIES]).write.mode("append").parquet(t.path(CITIES))
    again = storage.create_tables(spark, workdir).collect()
    assert again == first
    assert t.read(CITIES).count() == 1


def test_export_round_trip_is_lossless(spark, tables_dir, workdir):
    source = f"{tables_dir}/odd"
    written = {r.table_name: r.rows_written for r in storage.export_tables(spark, source, workdir).collect()}
    t = Tables(spark, root=source)
    for name in (RAW_READINGS, CITIES, CONDITIONS, MEASUREMENTS):
        original = t.read(name)
        back = read_snapshot(spark, f"{workdir}/{name}", SCHEMAS[name])
        assert written[name] == original.count()
        assert bag(back) == bag(original), name
    # A second export replaces the first.
    storage.export_tables(spark, source, workdir)
    assert read_snapshot(spark, f"{workdir}/{CITIES}", SCHEMAS[CITIES]).count() == t.read(CITIES).count()


def test_a_snapshot_is_counted_while_it_is_written(spark, workdir):
    cities = spark.createDataFrame([(i, "Made-up City", "1", "2") for i in range(7)], SCHEMAS[CITIES])
    assert write_snapshot(cities, workdir) == 7
    assert write_snapshot(cities.limit(0), workdir) == 0


def test_partition_measurements(spark, base, workdir):
    target = f"{workdir}/measurements.parquet"
    df = storage.partition_measurements(spark, base, target)
    facts = Tables(spark, root=base).read(MEASUREMENTS)
    assert df.count() == facts.count()
    assert bag(df.drop("dt_date")) == bag(facts)
    assert df.where("dt_date <> to_date(dt)").count() == 0
    plan = df.where("dt_date = date'2024-03-20'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt_date" in plan
    again = storage.partition_measurements(spark, base, target)
    assert again.count() == facts.count()


@pytest.mark.parametrize("load", [star.load_city, star.load_weather, star.load_measurement, ingest.ingest_raw, ingest.reject_responses])
def test_each_load_appends_what_it_returns_and_only_once(spark, base, workdir, load):
    plans = {**vars(responses), **vars(loads)}
    expected = bag(plans[load.__name__](spark, base))
    assert expected
    assert bag(load(spark, base, target=workdir)) == expected
    assert load(spark, base, target=workdir).count() == 0


def test_views_show_appended_rows(spark, base, workdir):
    star.load_city(spark, base, target=workdir)
    t = Tables(spark, root=workdir, base=base)
    listed = {r.view_name: (r.column_count, r.row_count) for r in storage.register_views(spark, t).collect()}
    assert listed[CITIES] == (4, t.read(CITIES).count())
    assert spark.sql("SELECT count(*) FROM cities").first()[0] == t.read(CITIES).count()
