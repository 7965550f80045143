"""Rows in a layer over another warehouse, strict payloads and the fetch, on made-up rows."""

import json

import pytest
from pyspark.sql import functions as F

from meteolake.jobs.star import refresh_star_schema
from meteolake.jobs.storage import partition_measurements
from meteolake.plans.loads import load_measurement
from meteolake.plans.responses import classify_responses
from meteolake.sources import fetch
from meteolake.streaming import streams
from meteolake.tables import API_RESPONSES_SCHEMA, Tables


def test_streamed_ingest_and_load_leave_nothing_unloaded(spark, tables_dir, workdir):
    base, target = f"{tables_dir}/sf0.001", f"{workdir}/layer"
    appended = streams.stream_ingest_responses(spark, base, target=target).count()
    assert appended > 0
    streams.stream_load_measurement(spark, base, target=target)
    assert load_measurement(spark, Tables(spark, root=target, base=base)).count() == 0


def test_a_layer_over_a_table_partitioned_by_date(spark, tables_dir, workdir):
    base, target = f"{workdir}/base", f"{workdir}/layer"
    for name in ("raw_readings", "measurements", "cities", "conditions"):
        spark.read.parquet(f"{tables_dir}/sf0.001/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    partition_measurements(spark, base, target=base)
    refresh_star_schema(spark, base, target=target)
    layered = Tables(spark, root=target, base=base)
    assert load_measurement(spark, layered).count() == 0
    assert layered["measurements"].count() == layered["raw_readings"].count()


def test_bodies_must_be_one_object_with_text_where_text_belongs(spark):
    good = {"id": 1, "dt": 2, "name": "A", "weather": [{"id": 800, "main": "Clear"}], "cod": 200}
    text = json.dumps(good)
    bodies = {
        text: None,
        f" {text}\n": None,
        json.dumps(good | {"name": None}): None,
        f"{text} trailing": "malformed_json",
        text * 2: "malformed_json",
        f"{text}]": "malformed_json",
        f"{text}}}": "malformed_json",
        f'{text},"c":1': "malformed_json",
        json.dumps(good | {"name": 5}): "mistyped_field",
        json.dumps(good | {"name": {"a": 1}}): "mistyped_field",
        json.dumps(good | {"weather": [{"id": 800, "main": 5}]}): "mistyped_field",
    }
    rows = [(i, 1, "q", None, 200, body) for i, body in enumerate(bodies)]
    found = classify_responses(spark.createDataFrame(rows, API_RESPONSES_SCHEMA)).select("response_id", "reason").collect()
    assert dict(found) == dict(enumerate(bodies.values()))


def test_fetch_sends_one_request_for_each_enabled_target_and_never_stores_the_key(spark, tables_dir, workdir):
    base = f"{tables_dir}/sf0.001"
    with pytest.raises(ValueError, match="endpoint"):
        fetch.fetch_observations(spark, base, target=f"{workdir}/none")

    def stub(endpoint, params):  # stands in for the service
        return (200, json.dumps({"asked": params["q"]})) if params["appid"] == "made-up-key" else (401, None)

    found = fetch.fetch_observations(spark, base, f"{workdir}/t", endpoint="http://stub", key="made-up-key", transport=stub)
    enabled = Tables(spark, root=base)["poll_targets"].where("enabled")
    assert found.count() == enabled.count() == found.where("status_code = 200").count()
    assert found.where(F.concat_ws(" ", *found.columns).contains("made-up-key")).count() == 0
