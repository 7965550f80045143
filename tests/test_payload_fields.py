"""The fields of payloads, and the temperature map's special places."""

import json
from collections import defaultdict
from datetime import datetime

import pytest

from meteolake.plans.maps import temperature_map
from meteolake.plans.responses import payload_fields
from meteolake.tables import API_RESPONSES, API_RESPONSES_SCHEMA, CITIES, CITIES_SCHEMA, MEASUREMENTS, MEASUREMENTS_SCHEMA, Tables


def plain_fields(value, path=None):
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from plain_fields(inner, key if path is None else f"{path}.{key}")
    elif isinstance(value, list):
        for inner in value:
            yield from plain_fields(inner, f"{path}[]")
    else:
        kinds = {str: "string", bool: "boolean", type(None): "null"}
        yield path, kinds.get(type(value), "number")


def expected_fields(responses):
    seen = defaultdict(list)
    for r in {r.response_id: r for r in responses if r.status_code == 200}.values():
        try:
            body = json.loads(r.body or "")
        except ValueError:
            continue
        if isinstance(body, dict):
            for field in set(plain_fields(body)):
                seen[field].append(r.fetched_at)
    return {field: (len(at), min(at), max(at)) for field, at in seen.items()}


def found_fields(df):
    return {(r.field, r.json_type): (r.responses, r.first_fetched_at, r.last_fetched_at) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payload_fields_match_a_plain_computation(spark, tables_dir, folder):
    df = payload_fields(spark, f"{tables_dir}/{folder}")
    assert found_fields(df) == expected_fields(spark.read.parquet(f"{tables_dir}/{folder}/api_responses.parquet").collect())
    kept = {r.field for r in df.where("kept").collect()}
    assert {"id", "coord.lon", "weather[].id", "sys.country", "main.temp"} <= kept
    assert not {f for f in kept if f.startswith(("rain", "snow"))}


def test_payloads_of_any_depth_and_odd_bodies(spark):
    deep = {"end": 1}
    for _ in range(14):
        deep = {"in": [deep, None]}
    bodies = [
        json.dumps(deep), '{"": {"": 1}, "a.b": "x", "e": {}, "f": [], "g": [[1, "y"], [true]]}', ' {"a": null} ', "{}",
        '{"a": 1} {"b": 2}', '{"a": 1}, "c": 2', '{"a": 1', "[1]", "3", "", None,
    ]
    rows = [(i, 1, "q", datetime(2024, 6, 1, i), 200, body) for i, body in enumerate(bodies)]
    responses = spark.createDataFrame([*rows, rows[0], (99, 1, "q", None, 500, '{"z": 1}')], API_RESPONSES_SCHEMA)
    found = found_fields(payload_fields(spark, Tables(spark, frames={API_RESPONSES: responses})))
    assert found == expected_fields([r for r in responses.collect() if r.status_code == 200])


def test_a_map_of_places_at_a_centre_or_nowhere(spark):
    cities = [(1, "a", "45", "45"), (2, "b", " 45.0", "4.5e1"), (3, "c", "NaN", "1"), (4, "d", None, "1"), (5, "e", "-45", "-45"), (6, "f", "0", "0")]
    readings = [(1, 10.0), (1, 20.0), (1, None), (2, 5.0), (3, 99.0), (4, 99.0), (5, -3.0), (6, None), (7, 99.0)]
    at = datetime(2024, 3, 20)
    facts = [(i, city, None, value, None, None, None, at, None, None, None, None) for i, (city, value) in enumerate(readings)]
    frames = {CITIES: spark.createDataFrame(cities, CITIES_SCHEMA), MEASUREMENTS: spark.createDataFrame(facts, MEASUREMENTS_SCHEMA)}
    found = {(r.longitude, r.latitude): r for r in temperature_map(spark, Tables(spark, frames=frames), step=90).collect()}
    assert len(found) == 8
    assert (found[45, 45].temperature, found[45, 45].nearest_km) == (10.0, 0.0)  # the mean of 15 and 5
    assert found[-45, -45].temperature == -3.0
    assert all(-3 < r.temperature < 15 for place, r in found.items() if place not in ((45, 45), (-45, -45)))
    assert temperature_map(spark, Tables(spark, frames=frames), "2020-01-01 00:00:00", "2020-01-02 00:00:00").isEmpty()
    with pytest.raises(ValueError, match="divide"):
        temperature_map(spark, Tables(spark, frames=frames), step=7)
