"""Streams end with the same results as the batch queries, across several micro-batches."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from meteolake.plans import loads, responses, timeseries
from meteolake.streaming import streams
from meteolake.tables import API_RESPONSES, RAW_READINGS, Tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_log(spark, tables_dir):
    """The reading log and staged responses of the odd tables, each split into three files."""
    import tempfile

    folder = tempfile.mkdtemp(prefix="stream-src-")
    src = Tables(spark, root=f"{tables_dir}/odd")
    for name, key in ((RAW_READINGS, "measurement_id"), (API_RESPONSES, "response_id")):
        df = src.read(name)
        for i in range(3):
            df.where(F.pmod(F.col(key), F.lit(3)) == i).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    for name in ("cities", "conditions", "measurements", "poll_targets"):
        src.read(name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_current_conditions_stream(spark, split_log):
    got = streams.stream_current_conditions(spark, split_log, files_per_batch=1)
    assert bag(got) == bag(timeseries.current_conditions(spark, split_log))


def test_condition_counts_stream(spark, split_log):
    got = streams.stream_condition_counts(spark, split_log, files_per_batch=1)
    raw = Tables(spark, root=split_log).read(RAW_READINGS).where("city_id IS NOT NULL")
    assert bag(got) == bag(raw.groupBy("city_id", "weather_main").agg(F.count(F.lit(1)).alias("readings")))


def test_storms_match_a_plain_computation(spark, split_log):
    got = streams.stream_storm_episodes(spark, split_log, wind=9.0, files_per_batch=1)
    rows = Tables(spark, root=split_log).read(RAW_READINGS).where("city_id IS NOT NULL AND dt IS NOT NULL").collect()
    stormy = [r for r in rows if (r.wind_speed or 0) >= 9 or r.weather_main in ("Thunderstorm", "Squall", "Tornado")]
    expected = []
    for r in sorted(stormy, key=lambda r: (r.city_id, r.dt)):
        if not expected or expected[-1][0] != r.city_id or r.dt - expected[-1][2] >= timedelta(hours=3):
            expected.append([r.city_id, r.dt, r.dt, 0, None])
        last = expected[-1]
        last[2:] = r.dt, last[3] + 1, max((w for w in (last[4], r.wind_speed) if w is not None), default=None)
    assert expected and bag(got) == Counter(map(tuple, expected))
    assert max(e[3] for e in expected) > 1


def test_hourly_stats_stream(spark, split_log):
    got = streams.stream_hourly_city_stats(spark, split_log, files_per_batch=1)
    raw = Tables(spark, root=split_log).read(RAW_READINGS).where("city_id IS NOT NULL AND dt IS NOT NULL")
    expected = raw.groupBy("city_id", F.date_trunc("HOUR", "dt").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature"), F.max("wind_speed").alias("max_wind")
    )
    rounded = lambda df: Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())
    assert rounded(got) == rounded(expected)


def test_poll_failures_stream_counts_copies_once(spark, split_log):
    got = streams.stream_poll_failures(spark, split_log, files_per_batch=1)
    staged = Tables(spark, root=split_log).read(API_RESPONSES).dropDuplicates(["response_id"])
    expected = staged.groupBy("target_id", F.date_trunc("HOUR", "fetched_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("status_code").isNull() | (F.col("status_code") != 200)).alias("failures"),
    )
    assert bag(got) == bag(expected)


def test_stream_ingest_matches_batch_ingest(spark, split_log):
    got = streams.stream_ingest_responses(spark, split_log, files_per_batch=1)
    batch = responses.ingest_raw(spark, split_log)
    cols = [c for c in got.columns if c != "measurement_id"]
    assert bag(got.select(*cols)) == bag(batch.select(*cols))
    ids = [r.measurement_id for r in got.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > Tables(spark, root=split_log).read(RAW_READINGS).agg(F.max("measurement_id")).first()[0]


def test_stream_load_matches_batch_load(spark, split_log):
    got = streams.stream_load_measurement(spark, split_log, files_per_batch=1)
    expected = loads.load_measurement(spark, split_log).select(*got.columns)
    assert bag(got) == bag(expected)


def test_stream_load_resumes_from_its_checkpoint(spark, tables_dir, workdir):
    import tempfile

    src = tempfile.mkdtemp(prefix="stream-resume-")
    base = Tables(spark, root=f"{tables_dir}/sf0.001")
    raw = base.read(RAW_READINGS)
    for name in ("cities", "conditions", "measurements"):
        base.read(name).write.parquet(f"{src}/{name}.parquet")
    raw.where("measurement_id % 2 = 0").coalesce(1).write.parquet(f"{src}/{RAW_READINGS}.parquet")
    first = streams.stream_load_measurement(spark, src, target=workdir).count()
    # More readings arrive; the restarted stream reads only the new file.
    raw.where("measurement_id % 2 = 1").coalesce(1).write.mode("append").parquet(f"{src}/{RAW_READINGS}.parquet")
    second = streams.stream_load_measurement(spark, src, target=workdir).count()
    third = streams.stream_load_measurement(spark, src, target=workdir).count()
    expected = loads.load_measurement(spark, f"{tables_dir}/sf0.001").count()
    assert first + second == expected and third == 0
    facts = Tables(spark, root=workdir, base=src).read("measurements")
    assert facts.groupBy("measurement_id").count().where("count > 1").count() == 0
