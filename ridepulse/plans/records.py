"""Record-level jobs over the topic tables: read, decode, flatten, tag and bucket.

Every function returns one row per input record unless it says otherwise,
keyed by the record's ``(partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions.cells import with_geohash
from ridepulse.functions.timebuckets import bucket_start_ms, record_seconds
from ridepulse.operators.trips import filter_valid_trips as keep_valid_trips
from ridepulse.operators.weather import hourly_weather as weather_hours
from ridepulse.plans import sql_parts as sql
from ridepulse.plans import tables

TRIP_BUCKET_SECONDS = 5
SURGE_BUCKET_SECONDS = 10


def read_topic_records(spark: SparkSession, tables_dir: str, topic: str = tables.TRIP_TOPIC) -> DataFrame:
    """Every record of one topic from its earliest offset, values as raw bytes.

    Fails rather than skips when the topic's offsets have gaps.
    """
    return tables.topic_records(spark, tables_dir, topic, check_offsets=True)


def decode_trip_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip records as record time plus the typed trip payload."""
    return tables.decoded(spark, tables_dir, tables.TRIP_TOPIC)


def decode_booking_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking request records as record time plus the typed booking payload."""
    return tables.decoded(spark, tables_dir, tables.BOOKING_TOPIC)


def decode_ping_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver ping records as record time plus the typed ping payload."""
    return tables.decoded(spark, tables_dir, tables.PING_TOPIC)


def decode_surge_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surge pair records as record time plus the typed pair payload (upper-case names)."""
    return tables.decoded(spark, tables_dir, tables.SURGE_TOPIC)


def decode_weather_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather records as record time plus the typed weather payload."""
    return tables.decoded(spark, tables_dir, tables.WEATHER_TOPIC)


def flattened_surge_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = tables.decoded_fields(spark, tables_dir, tables.SURGE_TOPIC)
    return d.select(
        "partition",
        "offset",
        "timestamp",
        F.col("BOOKING_GEOHASH").alias("geohash"),
        F.col("BOOKING_ID").alias("booking_id"),
        F.col("DRIVER_ID").alias("driver_id"),
    )


def flatten_surge_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surge records as record time, cell, booking id and driver id, exactly as written."""
    return flattened_surge_pairs(spark, tables_dir)


def filter_valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip records whose drop-off follows pickup and whose ends are not (0, 0), payload flattened."""
    return keep_valid_trips(tables.trip_messages(spark, tables_dir))


def trip_dropoff_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip record with the geohash cell of its drop-off point."""
    d = tables.decoded_fields(spark, tables_dir, tables.TRIP_TOPIC)
    return with_geohash(d, "dropoff_latitude", "dropoff_longitude", "dropoff_geohash").select("partition", "offset", "dropoff_geohash")


def booking_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every booking request record with the geohash cell of its booking point."""
    d = tables.decoded_fields(spark, tables_dir, tables.BOOKING_TOPIC)
    return with_geohash(d, "booking_latitude", "booking_longitude", "booking_geohash").select("partition", "offset", "booking_geohash")


def ping_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every driver ping record with the geohash cell of its driver point."""
    d = tables.decoded_fields(spark, tables_dir, tables.PING_TOPIC)
    return with_geohash(d, "driver_latitude", "driver_longitude", "driver_geohash").select("partition", "offset", "driver_geohash")


def _time_buckets(records: DataFrame, width: int) -> DataFrame:
    start = bucket_start_ms(record_seconds("timestamp"), width)
    return records.select(
        "partition",
        "offset",
        start.alias("bucket_start"),
        (start + F.lit(width * 1000)).alias("bucket_end"),
    )


def trip_time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip record with its 5-second record-time bucket, in ms."""
    return _time_buckets(tables.topic_records(spark, tables_dir, tables.TRIP_TOPIC), TRIP_BUCKET_SECONDS)


def surge_time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every surge record with its 10-second record-time bucket, in ms."""
    return _time_buckets(tables.topic_records(spark, tables_dir, tables.SURGE_TOPIC), SURGE_BUCKET_SECONDS)


def hourly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weather record with the bounds of the record-time hour it arrived in."""
    return weather_hours(tables.decoded(spark, tables_dir, tables.WEATHER_TOPIC))


# Reference SQL (DuckDB, over the data set's tables as views of the same names).

READ_TOPIC_RECORDS_SQL = 'SELECT partition, "offset", "timestamp", key, value FROM trip_topic'

FLATTEN_SURGE_PAIRS_SQL = f"""
SELECT partition, "offset", "timestamp", BOOKING_GEOHASH AS geohash, BOOKING_ID AS booking_id, DRIVER_ID AS driver_id
FROM ({sql.decoded_topic('surge_topic', sql.SURGE_FIELDS)})"""

FILTER_VALID_TRIPS_SQL = f"""
SELECT partition, "offset", "timestamp", pickup_epoch, dropoff_epoch, pickup_latitude, pickup_longitude,
       dropoff_latitude, dropoff_longitude, trip_distance, fare_amount, total_amount
FROM ({sql.decoded_topic('trip_topic', sql.TRIP_FIELDS)})
WHERE {sql.VALID_TRIP}"""

TRIP_DROPOFF_CELLS_SQL = f"""
SELECT partition, "offset", {sql.geohash('dropoff_latitude', 'dropoff_longitude')} AS dropoff_geohash
FROM ({sql.decoded_topic('trip_topic', sql.TRIP_FIELDS)})"""

BOOKING_CELLS_SQL = f"""
SELECT partition, "offset", {sql.geohash('booking_latitude', 'booking_longitude')} AS booking_geohash
FROM ({sql.decoded_topic('booking_topic', sql.BOOKING_FIELDS)})"""

PING_CELLS_SQL = f"""
SELECT partition, "offset", {sql.geohash('driver_latitude', 'driver_longitude')} AS driver_geohash
FROM ({sql.decoded_topic('ping_topic', sql.PING_FIELDS)})"""


def _time_buckets_sql(table: str, width: int) -> str:
    s = sql.record_seconds('"timestamp"')
    return f"""
SELECT partition, "offset", {sql.bucket_start_ms(s, width)} AS bucket_start, {sql.bucket_end_ms(s, width)} AS bucket_end
FROM {table}"""


TRIP_TIME_BUCKETS_SQL = _time_buckets_sql("trip_topic", TRIP_BUCKET_SECONDS)

SURGE_TIME_BUCKETS_SQL = _time_buckets_sql("surge_topic", SURGE_BUCKET_SECONDS)

HOURLY_WEATHER_SQL = f"""
SELECT partition, "offset",
       {sql.bucket_start_ms(sql.record_seconds('"timestamp"'), 3600)} AS start_ts,
       {sql.bucket_end_ms(sql.record_seconds('"timestamp"'), 3600)} AS end_ts,
       condition, dew_point, humidity, temperature, wind_speed
FROM ({sql.decoded_topic('weather_topic', sql.WEATHER_FIELDS)})"""
