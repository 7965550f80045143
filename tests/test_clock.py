"""Clock functions give the same answers whatever the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteolake.functions.clock import epoch_seconds_to_utc, in_daylight_utc, seconds_between, utc_hour


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_clock_ignores_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [
            # Around the 2024 spring-forward change in New York (07:00 UTC).
            (dt.datetime(2024, 3, 10, 6, 59, 59), dt.datetime(2024, 3, 10, 7, 30, 0)),
            (dt.datetime(2024, 11, 3, 5, 10, 0), dt.datetime(2024, 11, 3, 6, 40, 30, 500000)),
            (dt.datetime(2024, 3, 20, 9, 0, 0), dt.datetime(2024, 3, 19, 8, 0, 0)),
        ]
        df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
        got = df.select(
            seconds_between("a", "b").alias("s"), utc_hour("b").alias("h"),
            in_daylight_utc("b", "a", "a").alias("d"), epoch_seconds_to_utc(F.lit(1710756610)).alias("e"),
        ).collect()
        assert [r.s for r in got] == [1801, 5430, -90000]
        assert [r.h for r in got] == [dt.datetime(2024, 3, 10, 7), dt.datetime(2024, 11, 3, 6), dt.datetime(2024, 3, 19, 8)]
        assert got[0].e == dt.datetime(2024, 3, 18, 10, 10, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
