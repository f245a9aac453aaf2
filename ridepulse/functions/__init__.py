"""Column expressions shared by the operators: cells, time buckets, parsing."""

from ridepulse.functions.cells import GEOHASH_ALPHABET, geohash, with_geohash
from ridepulse.functions.staging import select_once
from ridepulse.functions.parsing import (
    clock_hour,
    local_date_hour_to_epoch_ms,
    local_datetime_to_epoch_ms,
    text_to_double,
)
from ridepulse.functions.timebuckets import (
    bucket_end_ms,
    bucket_start_ms,
    epoch_ms_seconds,
    record_seconds,
    with_time_bucket,
)

__all__ = [
    "GEOHASH_ALPHABET",
    "bucket_end_ms",
    "bucket_start_ms",
    "clock_hour",
    "epoch_ms_seconds",
    "geohash",
    "local_date_hour_to_epoch_ms",
    "local_datetime_to_epoch_ms",
    "record_seconds",
    "select_once",
    "text_to_double",
    "with_geohash",
    "with_time_bucket",
]
