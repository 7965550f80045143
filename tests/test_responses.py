"""Response validation and flattening against a plain-Python reading of the same rules."""

import datetime as dt
import json
import math

import pandas as pd
import pytest

from meteolake.plans import responses
from meteolake.tables import API_RESPONSES_SCHEMA, Tables

INT_FIELDS = [("id",), ("weather", 0, "id"), ("main", "pressure"), ("main", "humidity"), ("visibility",),
              ("wind", "deg"), ("clouds", "all"), ("dt",), ("sys", "type"), ("sys", "id"),
              ("sys", "sunrise"), ("sys", "sunset"), ("timezone",)]
NUMBER_FIELDS = [("coord", "lon"), ("coord", "lat"), ("main", "temp"), ("main", "feels_like"),
                 ("main", "temp_min"), ("main", "temp_max"), ("wind", "speed")]
OBJECT_FIELDS = [("coord",), ("main",), ("wind",), ("clouds",), ("sys",), ("weather", 0)]


def lookup(obj, path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(obj, list) or len(obj) <= p:
                return None
            obj = obj[p]
        else:
            if not isinstance(obj, dict) or p not in obj:
                return None
            obj = obj[p]
    return obj


def expected_reason(status, body):
    if status is None or (isinstance(status, float) and math.isnan(status)):
        return "no_response"
    if status != 200:
        return "http_status"
    if body is None or body.strip() == "":
        return "empty_body"
    try:
        payload = json.loads(body)
    except ValueError:
        return "malformed_json"
    if not isinstance(payload, dict):
        return "malformed_json"
    if payload == {}:
        return "empty_body"
    for path in INT_FIELDS:
        v = lookup(payload, path)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int)):
            return "mistyped_field"
    for path in NUMBER_FIELDS:
        v = lookup(payload, path)
        if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return "mistyped_field"
    for path in OBJECT_FIELDS:
        v = lookup(payload, path)
        if v is not None and not isinstance(v, dict):
            return "mistyped_field"
    w = payload.get("weather")
    if w is not None and not isinstance(w, list):
        return "mistyped_field"
    if payload.get("id") is None:
        return "missing_id"
    if payload.get("dt") is None:
        return "missing_dt"
    if lookup(payload, ("weather", 0, "id")) is None:
        return "missing_condition"
    return None


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_reasons_match_plain_python(spark, tables_dir, folder):
    path = f"{tables_dir}/{folder}"
    staged = pd.read_parquet(f"{path}/api_responses.parquet").drop_duplicates("response_id")
    expected = {
        int(r.response_id): expected_reason(None if pd.isna(r.status_code) else int(r.status_code), r.body)
        for r in staged.itertuples()
    }
    rejected = {r.response_id: r.reason for r in responses.reject_responses(spark, path).collect()}
    got = {rid: rejected.get(rid) for rid in expected}
    assert len(rejected) == len([v for v in expected.values() if v])
    mismatches = {k: (got[k], expected[k]) for k in expected if got[k] != expected[k]}
    assert not mismatches, list(mismatches.items())[:10]


def test_ingested_rows_follow_the_payload(spark, tables_dir):
    path = f"{tables_dir}/odd"
    staged = pd.read_parquet(f"{path}/api_responses.parquet").drop_duplicates("response_id")
    staged = staged.sort_values(["fetched_at", "response_id"])
    last = int(pd.read_parquet(f"{path}/raw_readings.parquet").measurement_id.max())
    expected = []
    for r in staged.itertuples():
        status = None if pd.isna(r.status_code) else int(r.status_code)
        if expected_reason(status, r.body) is not None:
            continue
        p = json.loads(r.body)
        w = p["weather"][0]
        epoch = lambda s: None if s is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
        num = lambda v: None if v is None else float(v)
        text = lambda v: None if v is None else (str(v) if not isinstance(v, float) else repr(v))
        last += 1
        expected.append((
            last, p["id"], p.get("name"), text(lookup(p, ("coord", "lon"))), text(lookup(p, ("coord", "lat"))),
            w.get("id"), w.get("main"), w.get("description"), w.get("icon"), p.get("base"),
            num(lookup(p, ("main", "temp"))), num(lookup(p, ("main", "feels_like"))),
            num(lookup(p, ("main", "temp_min"))), num(lookup(p, ("main", "temp_max"))),
            lookup(p, ("main", "pressure")), lookup(p, ("main", "humidity")), p.get("visibility"),
            num(lookup(p, ("wind", "speed"))), lookup(p, ("wind", "deg")), lookup(p, ("clouds", "all")),
            epoch(p["dt"]), lookup(p, ("sys", "type")), lookup(p, ("sys", "id")), lookup(p, ("sys", "country")),
            epoch(lookup(p, ("sys", "sunrise"))), epoch(lookup(p, ("sys", "sunset"))), p.get("timezone"),
            None if p.get("cod") is None else str(p.get("cod")),
        ))
    got = [tuple(r) for r in responses.ingest_raw(spark, path).orderBy("measurement_id").collect()]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g == e, (g, e)


def test_copies_count_once_and_odd_bodies_are_rejected(spark):
    at = dt.datetime(2024, 6, 1, 12, 0, 0)
    good = ('{"id": 7, "name": "Made-up Town", "coord": {"lon": 9.1900, "lat": 8}, "weather": '
            '[{"id": 800, "main": "Clear", "description": "clear sky", "icon": "01d"}, {"id": 701}], '
            '"main": {"temp": 10, "pressure": 1000}, "dt": 1717243200, "cod": 200, "extra": {"x": 1}}')
    # Bodies below are made up for the test.
    rows = [
        (1, 1, "a", at, 200, good), (1, 1, "a", at, 200, good),
        (2, 1, "a", at, None, None), (3, 1, "a", at, 503, "<html>busy</html>"),
        (4, 1, "a", at, 200, "   "), (5, 1, "a", at, 200, "{}"), (6, 1, "a", at, 200, '{"id": 1'),
        (7, 1, "a", at, 200, '[1, 2]'), (8, 1, "a", at, 200, good.replace('"temp": 10', '"temp": "n/a"')),
        (9, 1, "a", at, 200, good.replace('"pressure": 1000', '"pressure": 1000.5')),
        (10, 1, "a", at, 200, good.replace('"id": 7, ', '')),
        (11, 1, "a", at, 200, good.replace('"dt": 1717243200, ', '')),
        (12, 1, "a", at, 200, good.replace('[{"id": 800, "main": "Clear", "description": "clear sky", "icon": "01d"}, {"id": 701}]', '[]')),
        (13, 1, "a", at, 200, good.replace('"temp": 10', '"temp": "NaN"')),
    ]
    t = Tables(spark, frames={"api_responses": spark.createDataFrame(rows, API_RESPONSES_SCHEMA),
                              "raw_readings": spark.createDataFrame([], "measurement_id bigint")})
    reasons = {r.response_id: r.reason for r in responses.reject_responses(spark, t).collect()}
    assert reasons == {2: "no_response", 3: "http_status", 4: "empty_body", 5: "empty_body", 6: "malformed_json",
                       7: "malformed_json", 8: "mistyped_field", 9: "mistyped_field", 10: "missing_id",
                       11: "missing_dt", 12: "missing_condition", 13: "mistyped_field"}
    (row,) = responses.ingest_raw(spark, t).collect()
    assert row.measurement_id == 1 and row.longitude == "9.19" and row.latitude == "8"
    assert row.temperature == 10.0 and row.weather_id == 800 and row.cod == "200"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_observation_lag_matches_plain_python(spark, tables_dir, folder):
    path = f"{tables_dir}/{folder}"
    staged = pd.read_parquet(f"{path}/api_responses.parquet").drop_duplicates("response_id")
    lags = {}
    for r in staged.itertuples():
        status = None if pd.isna(r.status_code) else int(r.status_code)
        if expected_reason(status, r.body) is not None:
            continue
        p = json.loads(r.body)
        observed = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=p["dt"])
        lags.setdefault(p["id"], []).append(int((r.fetched_at.to_pydatetime() - observed).total_seconds()))
    got = {r.city_id: r for r in responses.observation_lag(spark, path).collect()}
    assert set(got) == set(lags)
    for city, values in lags.items():
        r = got[city]
        assert r.responses == len(values)
        assert r.max_lag_seconds == max(values)
        assert abs(r.avg_lag_seconds - sum(values) / len(values)) < 1e-6
        assert r.late_responses == sum(v > 3600 for v in values)
