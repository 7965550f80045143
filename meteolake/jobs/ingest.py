"""Turning staged responses into reading-log rows and rejects, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.jobs.appends import append, stage
from meteolake.jobs.marks import Unread, leave_mark, unread
from meteolake.jobs.star import counts_frame, load_star
from meteolake.plans.responses import (
    accepted_rows,
    classify_responses,
    largest_id,
    number_readings,
    reading_columns,
    rejected_rows,
)
from meteolake.tables import (
    API_RESPONSES,
    CITIES,
    CONDITIONS,
    INGESTED_RESPONSES,
    INGESTED_RESPONSES_SCHEMA,
    MEASUREMENTS,
    RAW_READINGS,
    REJECTED_RESPONSES,
    Tables,
    target_tables,
)


def _classified(t: Tables) -> tuple[DataFrame, Unread]:
    """Responses not handled before, parsed once, with the reasons of those that can't become readings."""
    new = unread(t, API_RESPONSES, "response_id", "ingest")
    handled = t.read(INGESTED_RESPONSES).select("response_id").unionByName(
        t.read(REJECTED_RESPONSES).select("response_id")
    )
    pending = new.rows.join(new.beyond(handled, "response_id"), "response_id", "left_anti")
    return stage(classify_responses(pending)), new


def _append_readings(t: Tables, classified: DataFrame) -> tuple[DataFrame, int]:
    newest = largest_id(t.read(RAW_READINGS))
    after = max(newest, largest_id(t.read(INGESTED_RESPONSES)))
    numbered = number_readings(accepted_rows(classified), after)
    append(t, INGESTED_RESPONSES, numbered.select(*[F.col(f.name).cast(f.dataType) for f in INGESTED_RESPONSES_SCHEMA.fields]))
    new = unread(t, INGESTED_RESPONSES, "measurement_id", "publish")
    unpublished = new.rows
    if new.first is None or new.first <= newest:  # else the log can't have any of them
        published = new.beyond(t.read(RAW_READINGS).select("measurement_id"), "measurement_id")
        unpublished = unpublished.join(published, "measurement_id", "left_anti")
    rows = stage(reading_columns(unpublished))
    n = append(t, RAW_READINGS, rows)
    leave_mark(t, new)
    return rows, n


def ingest(t: Tables) -> dict[str, int]:
    """Ingests responses not handled before; returns readings appended and responses rejected.

    Three appends, each derived from what is already stored:

    1. rejects, with their reasons, to ``rejected_responses``;
    2. accepted responses, numbered after the largest stored id, to the
       ``ingested_responses`` ledger (the reading plus its ``response_id``);
    3. ledger rows whose reading is not yet in ``raw_readings``, in one write.

    A response already in the ledger or among the rejects is never handled
    again, and step 3 also finishes a run that stopped after step 2.
    """
    classified, new = _classified(t)
    counts = {REJECTED_RESPONSES: append(t, REJECTED_RESPONSES, rejected_rows(classified))}
    counts[RAW_READINGS] = _append_readings(t, classified)[1]
    leave_mark(t, new)
    return counts


def ingest_raw(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Ingests responses not handled before, rejects included, and returns the readings appended to the log."""
    t = target_tables(spark, source, target, "ingest-raw")
    classified, new = _classified(t)
    append(t, REJECTED_RESPONSES, rejected_rows(classified))
    rows = _append_readings(t, classified)[0]
    leave_mark(t, new)
    return rows


def reject_responses(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Stores the responses that can't become readings, each with its reason, and returns those not stored before."""
    t = target_tables(spark, source, target, "reject-responses")
    rows = rejected_rows(_classified(t)[0])
    append(t, REJECTED_RESPONSES, rows)
    return rows


def ingest_responses(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Runs :func:`ingest`; returns rows appended to ``raw_readings`` and ``rejected_responses``."""
    t = target_tables(spark, source, target, "ingest")
    return counts_frame(spark, ingest(t))


def ingest_and_load(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Ingests staged responses, then brings the star schema up to date, in one run.

    Returns rows appended per table: raw_readings, rejected_responses, cities,
    conditions, measurements.  Appends go to ``target`` (or a layer in the
    checkpoint directory when none is given, leaving ``source`` untouched).
    """
    t = target_tables(spark, source, target, "ingest-load")
    counts = ingest(t)
    counts.update(load_star(t))
    order = [RAW_READINGS, REJECTED_RESPONSES, CITIES, CONDITIONS, MEASUREMENTS]
    return counts_frame(spark, {k: counts[k] for k in order})
