"""Sources: raw CSV scans, topic readers and message decoding."""

from ridepulse.sources.csv import read_csv
from ridepulse.sources.schemas import (
    BOOKING_REQUEST_SCHEMA,
    DRIVER_PING_SCHEMA,
    SURGE_PAIR_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    TOPIC_SCHEMAS,
    TRIP_CSV_COLUMNS,
    TRIP_SCHEMA,
    WEATHER_CSV_COLUMNS,
    WEATHER_SCHEMA,
)
from ridepulse.sources.topics import (
    DataLossError,
    TopicSource,
    decode_messages,
    offsets_have_gaps,
    read_topic,
)

__all__ = [
    "BOOKING_REQUEST_SCHEMA",
    "DRIVER_PING_SCHEMA",
    "DataLossError",
    "SURGE_PAIR_SCHEMA",
    "TOPIC_RECORD_SCHEMA",
    "TOPIC_SCHEMAS",
    "TRIP_CSV_COLUMNS",
    "TRIP_SCHEMA",
    "TopicSource",
    "WEATHER_CSV_COLUMNS",
    "WEATHER_SCHEMA",
    "decode_messages",
    "offsets_have_gaps",
    "read_csv",
    "read_topic",
]
