"""Fixed message schemas of the five topics, and the topic record layout.

Every field is nullable. Epochs are milliseconds since 1970 UTC. Field
names match case-sensitively when messages are decoded; the surge pairs
carry upper-case names on the wire.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BOOKING_REQUEST_SCHEMA = _schema(
    ("booking_id", StringType()),
    ("booking_time_epoch", LongType()),
    ("booking_latitude", DoubleType()),
    ("booking_longitude", DoubleType()),
)

DRIVER_PING_SCHEMA = _schema(
    ("driver_id", StringType()),
    ("driver_last_ping", LongType()),
    ("driver_available", LongType()),
    ("driver_latitude", DoubleType()),
    ("driver_longitude", DoubleType()),
)

TRIP_SCHEMA = _schema(
    ("pickup_epoch", LongType()),
    ("pickup_latitude", DoubleType()),
    ("pickup_longitude", DoubleType()),
    ("dropoff_epoch", LongType()),
    ("dropoff_latitude", DoubleType()),
    ("dropoff_longitude", DoubleType()),
    ("trip_distance", DoubleType()),
    ("fare_amount", DoubleType()),
    ("total_amount", DoubleType()),
)

SURGE_PAIR_SCHEMA = _schema(
    ("BOOKING_GEOHASH", StringType()),
    ("BOOKING_ID", StringType()),
    ("DRIVER_ID", StringType()),
)

WEATHER_SCHEMA = _schema(
    ("start_epoch", LongType()),
    ("end_epoch", LongType()),
    ("condition", StringType()),
    ("dew_point", DoubleType()),
    ("humidity", DoubleType()),
    ("temperature", DoubleType()),
    ("wind_speed", DoubleType()),
)

# Topic name -> payload schema, as the producers publish them.
TOPIC_SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "booking_requests": BOOKING_REQUEST_SCHEMA,
    "driver_pings": DRIVER_PING_SCHEMA,
    "surge": SURGE_PAIR_SCHEMA,
    "weather": WEATHER_SCHEMA,
}

# Columns of one topic record, as a Kafka source yields them.
TOPIC_RECORD_SCHEMA = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# Raw trip CSV columns the jobs use.
TRIP_CSV_COLUMNS = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
    "trip_distance",
    "fare_amount",
    "total_amount",
]

# Raw weather CSV columns the jobs use.
WEATHER_CSV_COLUMNS = [
    "date",
    "time_est",
    "temperature_f",
    "dew_point_f",
    "humidity",
    "wind_speed_mph",
    "conditions",
]

# Column names in the weather service's files that differ from ours by more than case.
WEATHER_CSV_HEADER = {
    "TimeEST": "time_est",
    "TemperatureF": "temperature_f",
    "Dew PointF": "dew_point_f",
    "Wind SpeedMPH": "wind_speed_mph",
}
