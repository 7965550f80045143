"""The whole of the project in one run, as a scheduler starts it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.functions.period import DEFAULT_END, DEFAULT_START
from meteolake.jobs.ingest import ingest
from meteolake.jobs.star import counts_frame, load_star
from meteolake.jobs.storage import export_tables, replace_tables
from meteolake.plans.reports import period_report_rows
from meteolake.sources.fetch import fetch_observations
from meteolake.tables import API_RESPONSES, PERIOD_REPORTS, target_tables


def poll_to_reports(
    spark: SparkSession, source, target: str | None = None, start=DEFAULT_START, end=DEFAULT_END,
    snapshots: str | None = None, **fetch_options,
) -> DataFrame:
    """Polls the service, ingests, loads, reports and exports; returns the rows appended per table.

    1. One response for each enabled target is stored unparsed.  ``fetch_options`` are
       those of :func:`meteolake.sources.fetch.fetch_observations`.
    2. Responses not handled before become readings or rejects.
    3. Cities and conditions are loaded, then measurements.
    4. The eight period reports replace the table ``period_reports``.
    5. The four tables are written as CSV to ``snapshots``.

    Each stage reads what is stored.  After a stop, another run finishes the work: no
    response becomes two readings, and no reading two measurements.
    """
    t = target_tables(spark, source, target, "scheduled-run")
    counts = {API_RESPONSES: fetch_observations(spark, t, **fetch_options).count()}
    counts |= ingest(t)
    counts |= load_star(t)
    replace_tables(t, {PERIOD_REPORTS: period_report_rows(spark, t, start, end).coalesce(1)})
    export_tables(spark, t, snapshots)
    return counts_frame(spark, counts)
