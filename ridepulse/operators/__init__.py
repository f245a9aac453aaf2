"""DataFrame operators for tables and streams alike."""

from ridepulse.operators.derive import (
    booking_candidates,
    booking_requests,
    driver_pings,
    number_copies,
    numbered_trips,
    ping_candidates,
    sample_events,
    sampled_booking_candidates,
    sampled_ping_candidates,
    uniform_draw,
)
from ridepulse.operators.matching import match_by_epoch_ms, match_requests_to_drivers, matched_events
from ridepulse.operators.metrics import congestion, dataset_counts, surge
from ridepulse.operators.ordering import sort_by_time
from ridepulse.operators.trips import TRIP_COLUMNS, filter_valid_trips, flatten_trips, is_valid_trip, normalize_trips
from ridepulse.operators.weather import hourly_weather, normalize_weather

__all__ = [
    "TRIP_COLUMNS",
    "booking_candidates",
    "booking_requests",
    "congestion",
    "dataset_counts",
    "driver_pings",
    "filter_valid_trips",
    "flatten_trips",
    "hourly_weather",
    "is_valid_trip",
    "match_by_epoch_ms",
    "match_requests_to_drivers",
    "matched_events",
    "normalize_trips",
    "normalize_weather",
    "number_copies",
    "numbered_trips",
    "ping_candidates",
    "sample_events",
    "sampled_booking_candidates",
    "sampled_ping_candidates",
    "sort_by_time",
    "surge",
    "uniform_draw",
]
