"""Column expressions shared by the plans; all are built-in Spark functions."""

from meteolake.functions.clock import (
    epoch_seconds_to_utc,
    in_daylight_local,
    in_daylight_utc,
    local_date,
    micros_of_day,
    utc_date,
    utc_hour,
)
from meteolake.functions.numeric import exact_mean_2dp, round2
from meteolake.functions.period import DEFAULT_END, DEFAULT_START, in_period, ntz
from meteolake.functions.sampling import uniform_unit

__all__ = [
    "DEFAULT_END",
    "DEFAULT_START",
    "epoch_seconds_to_utc",
    "exact_mean_2dp",
    "in_daylight_local",
    "in_daylight_utc",
    "in_period",
    "local_date",
    "micros_of_day",
    "ntz",
    "round2",
    "uniform_unit",
    "utc_date",
    "utc_hour",
]
