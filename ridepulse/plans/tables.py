"""Loading the input tables of a data set folder.

A data set folder holds one Parquet table per input: ``trip_csv`` and
``weather_csv`` (raw CSV rows, every column text) and the topic dumps
``trip_topic``, ``booking_topic``, ``ping_topic``, ``surge_topic`` and
``weather_topic`` (one row per topic record).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridepulse.operators.trips import TRIP_COLUMNS, normalize_trips
from ridepulse.operators.weather import normalize_weather
from ridepulse.sources.csv import read_csv
from ridepulse.sources.schemas import (
    BOOKING_REQUEST_SCHEMA,
    DRIVER_PING_SCHEMA,
    SURGE_PAIR_SCHEMA,
    TRIP_CSV_COLUMNS,
    TRIP_SCHEMA,
    WEATHER_CSV_COLUMNS,
    WEATHER_CSV_HEADER,
    WEATHER_SCHEMA,
)
from ridepulse.sources.topics import TopicSource, decode_fields, decode_messages, read_topic

TRIP_TOPIC = "trip_topic"
BOOKING_TOPIC = "booking_topic"
PING_TOPIC = "ping_topic"
SURGE_TOPIC = "surge_topic"
WEATHER_TOPIC = "weather_topic"

# Topic table -> payload schema.
PAYLOADS = {
    TRIP_TOPIC: TRIP_SCHEMA,
    BOOKING_TOPIC: BOOKING_REQUEST_SCHEMA,
    PING_TOPIC: DRIVER_PING_SCHEMA,
    SURGE_TOPIC: SURGE_PAIR_SCHEMA,
    WEATHER_TOPIC: WEATHER_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def topic_source(tables_dir: str, name: str) -> TopicSource:
    return TopicSource.files(table_path(tables_dir, name), topic=name)


def raw_trips(spark: SparkSession, tables_dir: str, csv_path: str | None = None) -> DataFrame:
    """Raw trip CSV rows, the columns the jobs use, from the table or from CSV files.

    Fields may hold line breaks, so each file is read in one task.
    """
    if csv_path:
        return read_csv(spark, csv_path, TRIP_CSV_COLUMNS, {"multiLine": "true"})
    return spark.read.parquet(table_path(tables_dir, "trip_csv")).select(*TRIP_CSV_COLUMNS)


def raw_weather(spark: SparkSession, tables_dir: str, csv_path: str | None = None) -> DataFrame:
    """Raw weather CSV rows, the columns the jobs use, from the table or from CSV files.

    The files may have the weather service's own column names, and line breaks within fields.
    """
    if csv_path:
        rows = read_csv(spark, csv_path, options={"multiLine": "true"})
        return rows.withColumnsRenamed(WEATHER_CSV_HEADER).select(*WEATHER_CSV_COLUMNS)
    return spark.read.parquet(table_path(tables_dir, "weather_csv")).select(*WEATHER_CSV_COLUMNS)


def typed_trips(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    return normalize_trips(raw_trips(spark, tables_dir), tz)


def typed_weather(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    return normalize_weather(raw_weather(spark, tables_dir), tz)


def topic_records(spark: SparkSession, tables_dir: str, name: str, *, check_offsets: bool = False) -> DataFrame:
    """All records of a topic table (``partition, offset, timestamp, key, value``)."""
    return read_topic(spark, topic_source(tables_dir, name), fail_on_data_loss=check_offsets)


def decoded(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A topic table's records with their payload decoded into ``data``."""
    return decode_messages(topic_records(spark, tables_dir, name), PAYLOADS[name])


def decoded_fields(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A topic table's records with their payload decoded into flat columns."""
    return decode_fields(topic_records(spark, tables_dir, name), PAYLOADS[name])


def trip_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip records with their payload flattened."""
    flat = decoded_fields(spark, tables_dir, TRIP_TOPIC)
    return flat.select("partition", "offset", "timestamp", *TRIP_COLUMNS)
