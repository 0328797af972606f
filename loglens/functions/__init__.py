"""Column expressions shared by the operators."""

from loglens.functions.numeric import exact, latency, mean2, pct, round2, share
from loglens.functions.text import strip_ws
from loglens.functions.time import event_date, event_hour, event_time

__all__ = [
    "event_date",
    "event_hour",
    "event_time",
    "exact",
    "latency",
    "mean2",
    "pct",
    "round2",
    "share",
    "strip_ws",
]
