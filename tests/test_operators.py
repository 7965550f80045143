"""Distributed operators against straightforward single-machine versions."""

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meteolake.operators.joins import anti_join_null_safe
from meteolake.operators.ranking import best_by
from meteolake.operators.sequence import with_global_position
from meteolake.operators.sequences import numbered_runs, with_neighbours
from meteolake.plans import approx


def test_global_position_matches_row_number_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = [(i, 0 if rng.random() < 0.4 else rng.randint(1, 50), rng.choice([None, 1.5, 2.5, 3.0])) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, k long, v double").repartition(7)
    order = [F.col("v").desc_nulls_last(), F.col("k").asc(), F.col("id").asc()]
    got = with_global_position(df, order).select("id", "position")
    expected = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("position"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_global_position_offset_start(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "id long")
    got = sorted(r.position for r in with_global_position(df, [F.col("id")], start=101).collect())
    assert got == list(range(101, 111))


def test_best_by_picks_greatest_ranking(spark):
    df = spark.createDataFrame(
        [(1, 10, 5.0), (1, 11, 7.0), (1, 12, 7.0), (2, 20, None), (2, 21, 1.0), (3, 30, None)],
        "g long, id long, v double",
    )
    ranking = [F.col("v").isNotNull(), F.coalesce("v", F.lit(0.0)), -F.col("id")]
    got = {r.g: r.id for r in best_by(df, ["g"], ["id"], ranking).collect()}
    assert got == {1: 11, 2: 21, 3: 30}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quantiles_within_rank_bound(spark, tables_dir, folder):
    path = f"{tables_dir}/{folder}"
    raw = pd.read_parquet(f"{path}/raw_readings.parquet")
    raw = raw[raw.city_id.notna() & raw.temperature.notna()]
    got = {r.city_id: r for r in approx.approx_temperature_quantiles(spark, path).collect()}
    for city, temps in raw.groupby("city_id").temperature:
        values = sorted(temps)
        n = len(values)
        r = got[city]
        assert r.readings == n
        for q, v in ((0.5, r.median_temperature), (0.95, r.p95_temperature)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (city, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates(spark, tables_dir, folder):
    path = f"{tables_dir}/{folder}"
    raw = pd.read_parquet(f"{path}/raw_readings.parquet")
    st = raw[raw.sys_country.notna() & raw.sys_id.notna()].groupby("sys_country").sys_id.nunique()
    got = {r.sys_country: r.stations for r in approx.approx_distinct_stations(spark, path).collect()}
    for country, exact in st.items():
        assert got[country] == exact if exact < 100 else abs(got[country] - exact) <= 0.05 * exact
    per_day = raw[raw.city_id.notna() & raw.dt.notna()]
    exact_days = per_day.groupby(per_day.dt.dt.date).city_id.nunique()
    got_days = {r.day: r for r in approx.approx_cities_per_day(spark, path).collect()}
    for day, exact in exact_days.items():
        assert abs(got_days[day].cities - exact) <= 0.05 * exact


def test_hll_sketch_is_exact_for_small_counts(spark):
    rng = random.Random(3)
    rows = []
    for g in range(60):
        ids = rng.sample(range(10**9), rng.randint(1, 99))
        rows += [(g, i) for i in ids for _ in range(rng.randint(1, 3))]
    df = spark.createDataFrame(rows, "g long, sys_id int").withColumn("sys_country", F.col("g").cast("string"))
    from meteolake.tables import Tables

    got = {r.sys_country: r.stations for r in approx.approx_distinct_stations(spark, Tables(spark, frames={"raw_readings": df})).collect()}
    exact = {str(g): c for g, c in pd.DataFrame(rows, columns=["g", "i"]).groupby("g").i.nunique().items()}
    assert got == exact


def test_sample_is_reproducible_and_roughly_the_fraction(spark, tables_dir):
    path = f"{tables_dir}/sf0.01"
    a = approx.sampled_condition_shares(spark, path, fraction=0.2, seed=5).collect()
    b = approx.sampled_condition_shares(spark, path, fraction=0.2, seed=5).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    total = sum(r.sampled for r in a)
    assert 0.17 * 16000 < total < 0.23 * 16000
    assert abs(sum(r.share for r in a) - 1.0) < 1e-9


def test_anti_join_takes_null_for_equal_to_null(spark):
    rows = spark.createDataFrame([(1, None), (2, "a"), (None, None), (3, None)], "k int, v string")
    stored = spark.createDataFrame([(1, None), (None, None), (2, "b")], "k int, v string")
    assert {tuple(r) for r in anti_join_null_safe(rows, stored, ["k", "v"]).collect()} == {(2, "a"), (3, None)}


def test_neighbours_and_runs_cross_the_edges_of_partitions(spark):
    rng = random.Random(5)
    cities = [None, *[1] * 20, 2, 3]  # one has most of the rows
    rows = [(rng.choice(cities), i, rng.choice("aab")) for i in range(3000)]
    df = spark.createDataFrame(rows, "city int, at int, value string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # or so few rows end in one partition
    spark.conf.set(setting, "false")
    try:
        placed = with_neighbours(df, "city", ["at"], ["value"])
    finally:
        spark.conf.set(setting, "true")
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    expected, runs, run = {}, {}, 0
    for i, (city, at, value) in enumerate(ordered):
        before, after = (ordered[j] if 0 <= j < len(ordered) and ordered[j][0] == city else None for j in (i - 1, i + 1))
        expected[at] = (before and before[2], after and after[2])
        run += before is None or before[2] != value
        runs[at] = run
    found = placed.select("at", "previous.value", "next.value", "_part").collect()
    assert len({r[3] for r in found}) > 1
    assert {r[0]: (r[1], r[2]) for r in found} == expected
    starts = F.col("previous").isNull() | (F.col("previous.value") != F.col("value"))
    assert dict(numbered_runs(placed, "city", ["at"], starts).select("at", "run").collect()) == runs
