"""Fetching current observations from the weather service, one request per enabled target.

Requests run on executors: the enabled targets are spread over partitions and
each partition issues its requests with ``mapInPandas``, so the partition
count bounds the concurrency.  Fetching is a side effect, so responses are
staged once (checkpointed) before they are numbered and stored; nothing is
fetched twice when the plan is evaluated again.  Bodies are stored unparsed;
:mod:`meteolake.plans.responses` validates them later.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.jobs.appends import append, stage
from meteolake.operators.sequence import with_global_position
from meteolake.plans.responses import largest_id
from meteolake.tables import API_RESPONSES, API_RESPONSES_SCHEMA, POLL_TARGETS, target_tables

# A transport sends one request and returns (status_code or None, body or None).
Transport = Callable[[str, dict], "tuple[int | None, str | None]"]

ENDPOINT_SETTING = "meteolake.weather.endpoint"
KEY_SETTING = "meteolake.weather.key"

_FETCHED = "target_id long, city_query string, fetched_at timestamp_ntz, status_code int, body string"


def http_transport(timeout_seconds: float = 10.0) -> Transport:
    """GET over HTTPS with a timeout; a timeout or connection failure gives (None, None)."""

    def send(endpoint: str, params: dict) -> "tuple[int | None, str | None]":
        url = f"{endpoint}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=timeout_seconds) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None

    return send


def _fetch_partition(endpoint: str | None, key: str | None, transport: Transport):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for target_id, query, units in zip(batch["target_id"], batch["city_query"], batch["units"]):
                params = {"q": query, "units": units or "metric"}
                if key:
                    params["appid"] = key
                status, body = transport(endpoint, params)
                fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                out.append((target_id, query, fetched_at, status, body))
            yield pd.DataFrame(out, columns=["target_id", "city_query", "fetched_at", "status_code", "body"])

    return run


def fetch_responses(
    targets: DataFrame,
    endpoint: str | None,
    key: str | None = None,
    transport: Transport | None = None,
    partitions: int = 8,
) -> DataFrame:
    """One staged response per enabled target (no ``response_id`` yet)."""
    enabled = targets.where(F.col("enabled")).select("target_id", "city_query", "units")
    if not endpoint:
        raise ValueError(f"no endpoint to poll: pass one or set {ENDPOINT_SETTING}")
    send = transport or http_transport()
    fetched = enabled.repartition(partitions).mapInPandas(_fetch_partition(endpoint, key, send), _FETCHED)
    return stage(fetched)


def fetch_observations(
    spark: SparkSession,
    source,
    target: str | None = None,
    endpoint: str | None = None,
    key: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Polls every enabled target and appends the responses, unparsed, to ``api_responses``.

    ``endpoint`` and ``key`` default to the session settings
    ``meteolake.weather.endpoint`` and ``meteolake.weather.key``; without an
    endpoint this raises an error, as nothing would be sent.  The key is sent with the request only and never stored.
    Returns the stored responses.
    """
    t = target_tables(spark, source, target, "fetch")
    endpoint = endpoint or spark.conf.get(ENDPOINT_SETTING, None)
    key = key or spark.conf.get(KEY_SETTING, None)
    fetched = fetch_responses(t.read(POLL_TARGETS), endpoint, key, transport)
    after = largest_id(t.read(API_RESPONSES), "response_id")
    numbered = with_global_position(
        fetched, [F.col("fetched_at").asc(), F.col("target_id").asc()], name="response_id", start=after + 1
    )
    rows = stage(numbered.select(*[F.col(f.name).cast(f.dataType) for f in API_RESPONSES_SCHEMA.fields]))
    append(t, API_RESPONSES, rows)
    return rows
