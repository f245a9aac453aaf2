"""Structured Streaming jobs and the micro-batch driver they share."""

from ridepulse.streaming.batches import with_lateness, write_batches
from ridepulse.streaming.jobs import (
    congestion_stream,
    congestion_windows,
    distinct_id_windows,
    matched_pair_stream,
    matched_surge_stream,
    report_sinks,
    request_driver_match_stream,
    surge_stream,
    surge_windows,
    weather_stream,
)

__all__ = [
    "congestion_stream",
    "congestion_windows",
    "distinct_id_windows",
    "matched_pair_stream",
    "matched_surge_stream",
    "report_sinks",
    "request_driver_match_stream",
    "surge_stream",
    "surge_windows",
    "weather_stream",
    "with_lateness",
    "write_batches",
]
