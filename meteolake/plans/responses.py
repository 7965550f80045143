"""From staged HTTP responses to reading-log rows.

A response body is parsed once into Spark's VARIANT type.  Each known payload
field is then checked for its JSON type and extracted with built-in variant
functions, so validation and flattening run inside the JVM, vectorised with
the rest of the plan; no Python touches a row.  Every response gets exactly
one outcome: a ``reason`` (rejected) or NULL (accepted).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.functions.clock import epoch_seconds_to_utc, seconds_between, utc_hour
from meteolake.operators.sequence import with_global_position
from meteolake.tables import API_RESPONSES, POLL_TARGETS, RAW_READINGS, RAW_READINGS_SCHEMA, Tables, scratch_root

# Reasons a response is rejected, in the order they are tested.
REASONS = [
    "no_response",
    "http_status",
    "empty_body",
    "malformed_json",
    "mistyped_field",
    "missing_id",
    "missing_dt",
    "missing_condition",
]

# The payload as the service documents it; the types are the JSON types each
# field must have.  Unknown keys are ignored, and so is all in ``weather`` but the first
# element, which is checked and read on its own.
PAYLOAD_DDL = (
    "id BIGINT, name STRING, coord STRUCT<lon: DOUBLE, lat: DOUBLE>, "
    "weather ARRAY<STRING>, base STRING, "
    "main STRUCT<temp: DOUBLE, feels_like: DOUBLE, temp_min: DOUBLE, temp_max: DOUBLE, pressure: INT, humidity: INT>, "
    "visibility INT, wind STRUCT<speed: DOUBLE, deg: INT>, clouds STRUCT<`all`: INT>, dt BIGINT, "
    "sys STRUCT<type: INT, id: INT, country: STRING, sunrise: BIGINT, sunset: BIGINT>, timezone INT, cod STRING, "
    "_corrupt STRING"
)

def _flatten_columns() -> list[tuple[str, Column]]:
    """Reading-log columns and the payload field each comes from."""
    return [
        ("city_id", F.col("_p.id")),
        ("city_name", F.col("_p.name")),
        # Coordinates keep the number's shortest decimal text (9.1900 gives "9.19").
        ("longitude", F.expr("try_variant_get(_v, '$.coord.lon', 'string')")),
        ("latitude", F.expr("try_variant_get(_v, '$.coord.lat', 'string')")),
        ("weather_id", F.expr("try_variant_get(_v, '$.weather[0].id', 'bigint')")),
        *[(f"weather_{f}", F.expr(f"try_variant_get(_v, '$.weather[0].{f}', 'string')")) for f in ("main", "description", "icon")],
        ("base", F.col("_p.base")),
        ("temperature", F.col("_p.main.temp")),
        ("feels_like", F.col("_p.main.feels_like")),
        ("temp_min", F.col("_p.main.temp_min")),
        ("temp_max", F.col("_p.main.temp_max")),
        ("pressure", F.col("_p.main.pressure")),
        ("humidity", F.col("_p.main.humidity")),
        ("visibility", F.col("_p.visibility")),
        ("wind_speed", F.col("_p.wind.speed")),
        ("wind_deg", F.col("_p.wind.deg")),
        ("clouds_all", F.col("_p.clouds.all")),
        ("dt", epoch_seconds_to_utc(F.col("_p.dt"))),
        ("sys_type", F.col("_p.sys.type")),
        ("sys_id", F.col("_p.sys.id")),
        ("sys_country", F.col("_p.sys.country")),
        ("sys_sunrise", epoch_seconds_to_utc(F.col("_p.sys.sunrise"))),
        ("sys_sunset", epoch_seconds_to_utc(F.col("_p.sys.sunset"))),
        ("timezone", F.col("_p.timezone")),
        ("cod", F.col("_p.cod")),
    ]

# Number fields: a JSON number is never NaN or infinite, so such a value can
# only have come from text like "NaN", which is the wrong type.
_NUMBER_FIELDS = [
    "_p.coord.lon", "_p.coord.lat", "_p.main.temp", "_p.main.feels_like", "_p.main.temp_min",
    "_p.main.temp_max", "_p.wind.speed",
]

# Text fields, which ``from_json`` would fill from any other value; ``cod`` may be a number.
_TEXT_FIELDS = [
    "$.name", "$.base", "$.sys.country", "$.weather[0].main", "$.weather[0].description", "$.weather[0].icon",
]

RESPONSE_COLUMNS = ["response_id", "target_id", "city_query", "fetched_at", "status_code"]
READING_FIELDS = [f.name for f in RAW_READINGS_SCHEMA.fields if f.name != "measurement_id"]


def _kind(path: str) -> Column:
    """The JSON type at a place of the payload; NULL where there is nothing."""
    return F.expr(f"schema_of_variant(try_variant_get(_v, '{path}', 'variant'))")


def number_at(path: str) -> Column:
    """The number at a place of the payload; NULL where there is none, or something else."""
    return F.when(_kind(path).rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.expr(f"try_variant_get(_v, '{path}', 'double')"))


def classify_responses(responses: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """Each distinct response with ``reason`` (NULL when accepted) and its flattened payload.

    ``more`` names further columns, made with :func:`number_at`.

    The body is parsed twice inside the JVM: ``try_parse_json`` decides
    whether it is one complete JSON object, and ``from_json`` with the payload
    schema binds the fields.  A field of the wrong JSON type (text where a
    number is expected, a fraction in an integer field, a scalar where an
    object is expected) makes ``from_json`` keep the record in its corrupt
    column while still returning the other fields.

    Rows repeated with the same ``response_id`` are copies and count once.
    They are merged after parsing: the shuffle then moves flattened columns
    rather than raw bodies, and filters on ``reason`` cannot be pushed below
    the merge, so each body is parsed once.
    """
    # The parser stops after the first complete value, so what follows it shows
    # only when the body stands inside an object of ours.
    wrapped = responses.select(
        *RESPONSE_COLUMNS, "body", F.expr("""try_parse_json(concat('{"b":', body, ',"end":1}'))""").alias("_w")
    )
    parsed = wrapped.select(
        *RESPONSE_COLUMNS,
        "body",
        F.expr("schema_of_variant(_w)").alias("_whole"),
        F.expr("try_variant_get(_w, '$.b', 'variant')").alias("_v"),
        F.from_json("body", PAYLOAD_DDL, {"columnNameOfCorruptRecord": "_corrupt"}).alias("_p"),
    )
    shape = F.expr("schema_of_variant(_v)")
    not_finite = reduce(lambda a, b: a | b, [F.isnan(c) | (F.abs(c) == float("inf")) for c in _NUMBER_FIELDS])
    not_text = F.exists(F.array(*map(_kind, _TEXT_FIELDS)), lambda kind: F.coalesce(~kind.isin("STRING", "VOID"), F.lit(False)))
    # Fields with a choice of types, each with the pattern of those it may have.
    choices = {"$.cod": "STRING|BIGINT|DECIMAL.*|DOUBLE", "$.weather[0]": "OBJECT.*", "$.weather[0].id": "BIGINT"}
    other_kind = [F.coalesce(~_kind(path).rlike(f"^({kinds}|VOID)$"), F.lit(False)) for path, kinds in choices.items()]
    reason = (
        F.when(F.col("status_code").isNull(), "no_response")
        .when(F.col("status_code") != 200, "http_status")
        .when(F.col("body").isNull() | F.col("body").rlike(r"^\s*$") | (shape == "OBJECT<>"), "empty_body")
        .when(
            F.col("_v").isNull() | ~shape.startswith("OBJECT")
            | (F.col("_whole") != F.concat(F.lit("OBJECT<b: "), shape, F.lit(", end: BIGINT>"))),
            "malformed_json",
        )
        .when(
            F.col("_p._corrupt").isNotNull() | F.coalesce(not_finite, F.lit(False)) | F.coalesce(not_text, F.lit(False))
            | reduce(lambda a, b: a | b, other_kind),
            "mistyped_field",
        )
        .when(F.col("_p.id").isNull(), "missing_id")
        .when(F.col("_p.dt").isNull(), "missing_dt")
        .when(F.expr("try_variant_get(_v, '$.weather[0].id', 'bigint')").isNull(), "missing_condition")
    )
    flat = parsed.select(
        *RESPONSE_COLUMNS, reason.alias("reason"),
        *[expr.alias(name) for name, expr in [*_flatten_columns(), *(more or {}).items()]],
    )
    return flat.dropDuplicates(["response_id"])


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*RESPONSE_COLUMNS, "reason")


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Flattened accepted responses, still keyed by ``response_id`` and ``fetched_at``."""
    return classified.where(F.col("reason").isNull()).select(
        *RESPONSE_COLUMNS, *READING_FIELDS
    )


def number_readings(accepted: DataFrame, after_id: "int | Column") -> DataFrame:
    """Gives accepted rows ``measurement_id`` = after_id + 1, + 2, ... by (fetched_at, response_id)."""
    start = (after_id + 1) if isinstance(after_id, Column) else F.lit(int(after_id) + 1).cast("bigint")
    return with_global_position(
        accepted, [F.col("fetched_at").asc(), F.col("response_id").asc()], name="measurement_id", start=start
    )


def largest_id(df: DataFrame, column: str = "measurement_id") -> int:
    """The largest id of a table, 0 when it is empty (one small aggregate)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def reading_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in RAW_READINGS_SCHEMA.fields])


def reject_responses(spark: SparkSession, source) -> DataFrame:
    """Staged responses that cannot become readings, each with the first reason that applies."""
    t = Tables.of(spark, source)
    return rejected_rows(classify_responses(t.read(API_RESPONSES)))


def ingest_raw(spark: SparkSession, source) -> DataFrame:
    """The reading-log rows the accepted staged responses become, numbered after the log's largest id."""
    t = Tables.of(spark, source)
    accepted = accepted_rows(classify_responses(t.read(API_RESPONSES)))
    return reading_columns(number_readings(accepted, largest_id(t.read(RAW_READINGS))))


def reject_summary(spark: SparkSession, source) -> DataFrame:
    """Rejected responses counted per reason and status code."""
    return reject_responses(spark, source).groupBy("reason", "status_code").agg(F.count(F.lit(1)).alias("responses"))


def observation_lag(spark: SparkSession, source, late_after_seconds: int = 3600) -> DataFrame:
    """Per city, how far the observation time of accepted responses lags their fetch time."""
    t = Tables.of(spark, source)
    accepted = accepted_rows(classify_responses(t.read(API_RESPONSES)))
    lag = seconds_between(F.col("dt"), F.col("fetched_at"))
    return (
        accepted.select("city_id", lag.alias("lag"))
        .groupBy("city_id")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.avg("lag").alias("avg_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
            F.count_if(F.col("lag") > late_after_seconds).alias("late_responses"),
        )
    )


def daily_precipitation(spark: SparkSession, source) -> DataFrame:
    """Rain and snow per city and UTC day, from payload fields that the reading log drops.

    Accepted responses report the amount of one hour.  The greatest amount of a clock hour
    counts, so repeated polls don't add up; ``hours_covered`` are the hours with a response.
    """
    amounts = {"rain": number_at('$.rain["1h"]'), "snow": number_at('$.snow["1h"]')}
    accepted = classify_responses(Tables.of(spark, source).read(API_RESPONSES), amounts).where("reason IS NULL")
    greatest = [F.max(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in amounts]
    hourly = accepted.groupBy("city_id", utc_hour("dt").alias("hour")).agg(*greatest)
    return hourly.groupBy("city_id", F.to_date("hour").alias("day")).agg(
        F.sum("rain").alias("rain_mm"), F.sum("snow").alias("snow_mm"), F.count(F.lit(1)).alias("hours_covered")
    )


def _copied_fields() -> list[str]:
    """Paths of the payload fields that become columns of the reading log."""

    def leaves(struct: T.StructType, prefix: str = "") -> list[str]:
        found = []
        for field in struct.fields:
            inner = field.dataType
            found += leaves(inner, f"{prefix}{field.name}.") if isinstance(inner, T.StructType) else [prefix + field.name]
        return found

    known = leaves(T.StructType.fromDDL(PAYLOAD_DDL))
    return [f for f in known if f not in ("weather", "_corrupt")] + [f"weather[].{f}" for f in ("id", "main", "description", "icon")]


def _opened(field: Column) -> Column:
    """The members of an object, the elements of an array, or the field itself, each with its path."""
    path, value, kind = field["path"], field["value"], F.schema_of_variant(field["value"])
    members = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    return (
        F.when(kind.startswith("OBJECT"), F.transform(members, lambda m: F.struct(
            F.concat_ws(".", path, m["key"]).alias("path"), m["value"].alias("value")
        )))
        .when(kind.startswith("ARRAY"), F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda v: F.struct(
            F.concat(path, F.lit("[]")).alias("path"), v.alias("value")
        )))
        .otherwise(F.array(field))
    )


_LEVELS = 6  # opened at a time: more make a plan too deep for Spark


def _json_type(value: Column) -> Column:
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return (
        F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
        .when(kind.rlike("^(OBJECT|ARRAY)"), "nested").otherwise("number")
    )


def payload_fields(spark: SparkSession, source) -> DataFrame:
    """Every field that the service sends, by JSON type: how many responses have it, since when and until when.

    A field is a place in the payload that holds a text, number, boolean or null; its path joins
    the keys by dots, with ``[]`` after an array's.  ``kept`` tells whether the reading log has it.
    All successful responses with one complete JSON object count, be they ingested or not.

    Payloads are opened level by level inside each row, so only the names and types of a
    response's fields leave it.  What is nested deeper than the levels opened at a time is kept
    and opened further.
    """
    responses = Tables.of(spark, source).read(API_RESPONSES).where("status_code = 200").dropDuplicates(["response_id"])
    # What follows a complete value shows only when the body stands inside an object of ours.
    whole = responses.select("fetched_at", F.expr("""try_parse_json(concat('{"b":', body, ',"end":1}'))""").alias("_w")).where(
        F.map_keys(F.try_variant_get("_w", "$", "map<string, variant>")) == F.array(F.lit("b"), F.lit("end"))
    )
    body = F.try_variant_get("_w", "$.b", "variant")
    objects = whole.select("fetched_at", body.alias("_b")).where(F.schema_of_variant("_b").startswith("OBJECT"))

    scratch_root(spark)
    root = F.struct(F.lit(None).cast("string").alias("path"), F.col("_b").alias("value"))
    opened = objects.select("fetched_at", F.array(root).alias("fields"))
    while True:
        fields = F.col("fields")
        for _ in range(_LEVELS):
            fields = F.flatten(F.transform(fields, _opened))
        opened = opened.select("fetched_at", fields.alias("fields"))
        kinds = F.array_distinct(F.transform("fields", lambda f: F.struct(f["path"].alias("field"), _json_type(f["value"]).alias("json_type"))))
        found = (
            opened.select("fetched_at", F.explode(kinds).alias("f"))
            .groupBy("f.field", "f.json_type")
            .agg(
                F.count(F.lit(1)).alias("responses"),
                F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"),
            )
            .checkpoint(eager=True)
        )
        if found.where("json_type = 'nested'").isEmpty():
            return found.withColumn("kept", F.col("field").isin(_copied_fields()))
        opened = opened.checkpoint(eager=True)


def poll_coverage(spark: SparkSession, source) -> DataFrame:
    """Per request target: responses stored, succeeded, failed, and the last success."""
    t = Tables.of(spark, source)
    responses = t.read(API_RESPONSES).dropDuplicates(["response_id"])
    ok = F.col("status_code") == 200
    per_target = responses.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("succeeded"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_success"),
    )
    targets = t.read(POLL_TARGETS).select("target_id", "city_query", "enabled")
    zero = F.lit(0).cast("bigint")
    joined = targets.join(per_target, "target_id", "left")
    return joined.select(
        "target_id",
        "city_query",
        "enabled",
        F.coalesce("responses", zero).alias("responses"),
        F.coalesce("succeeded", zero).alias("succeeded"),
        (F.coalesce("responses", zero) - F.coalesce("succeeded", zero)).alias("failed"),
        "last_success",
    )
