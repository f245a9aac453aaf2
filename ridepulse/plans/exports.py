"""Writing results out and reading them back: JSON exports, keyed stores, messages.

Each job writes into a fresh folder under the session's shared checkpoint
folder and returns what the target holds afterwards, read back with Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.operators import derive
from ridepulse.operators.ordering import sort_by_time
from ridepulse.operators.trips import TRIP_COLUMNS
from ridepulse.plans import prepared, records, reports, tables
from ridepulse.plans.records import hourly_weather
from ridepulse.plans.reports import congestion_by_record_time, surge_by_record_time
from ridepulse.plans.scratch import run_folder, stored_once
from ridepulse.sinks.json_files import read_json, write_json
from ridepulse.sinks.keyed import Target, read_latest, upsert_table, write_index
from ridepulse.sinks.messages import TopicTarget, publish_keyed

DEFAULT_SEED = prepared.DEFAULT_SEED

CONGESTION_KEY = ["reporting_ts", "dropoff_geohash"]
SURGE_KEY = ["reporting_ts", "geohash"]
RECORD_KEY = ["partition", "offset"]
EXPORTED_PING_COLUMNS = [
    "driver_id",
    "driver_last_ping",
    "driver_latitude",
    "driver_longitude",
    "driver_geohash",
    "driver_available",
]


def _export(spark: SparkSession, df: DataFrame, name: str, time_col: str, single_file: bool) -> DataFrame:
    path = run_folder(spark, name)
    # Parts keep the order of a sorted table; one file is merged from them and has to be sorted itself.
    write_json(df, path, time_col=time_col if single_file else None, single_file=single_file)
    return read_json(spark, path, df.schema, time_col)


def write_trips_json(spark: SparkSession, tables_dir: str, single_file: bool = False) -> DataFrame:
    """Export typed trips as pickup-sorted JSON lines and read the folder back."""
    trips = sort_by_time(tables.typed_trips(spark, tables_dir), "pickup_epoch").select(*TRIP_COLUMNS)
    return _export(spark, trips, "trips", "pickup_epoch", single_file)


def write_weather_json(spark: SparkSession, tables_dir: str, single_file: bool = False) -> DataFrame:
    """Export typed weather as start-sorted JSON lines and read the folder back."""
    weather = prepared.sort_weather_by_start(spark, tables_dir).select(*prepared.WEATHER_COLUMNS)
    return _export(spark, weather, "weather", "start_epoch", single_file)


def write_booking_requests_json(
    spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, single_file: bool = False
) -> DataFrame:
    """Export derived booking requests as time-sorted JSON lines and read the folder back."""
    reqs = prepared.booking_requests(spark, tables_dir, seed)
    return _export(spark, reqs, "booking-requests", "booking_time_epoch", single_file)


def write_driver_pings_json(
    spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, single_file: bool = False
) -> DataFrame:
    """Export derived driver pings as time-sorted JSON lines and read the folder back."""
    pings = prepared.driver_pings(spark, tables_dir, seed).select(*EXPORTED_PING_COLUMNS)
    return _export(spark, pings, "driver-ping", "driver_last_ping", single_file)


def _file_target(spark: SparkSession, name: str) -> Target:
    return Target(name=name, format="parquet", path=run_folder(spark, name))


def index_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the congestion backfill, one document per bucket and cell, and read the index back."""
    target = _file_target(spark, "congestion_index")
    write_index(congestion_by_record_time(spark, tables_dir), target, CONGESTION_KEY, batch_id=0)
    return read_latest(spark, target, ["doc_id"]).drop("doc_id")


def index_surge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the surge backfill, one document per bucket and cell, and read the index back."""
    target = _file_target(spark, "surge_index")
    write_index(surge_by_record_time(spark, tables_dir), target, SURGE_KEY, batch_id=0)
    return read_latest(spark, target, ["doc_id"]).drop("doc_id")


def _upsert_twice(spark: SparkSession, rows: DataFrame, name: str, key: list[str]) -> DataFrame:
    """Upsert all rows as batch 0, then the later half of the first key's range again as batch 1."""
    target, rows = _file_target(spark, name), stored_once(rows, f"{name}_rows")
    first = key[0]
    upsert_table(rows, target, key, batch_id=0)
    bounds = rows.agg(F.min(first).alias("lo"), F.max(first).alias("hi")).first()
    if bounds is not None and bounds["lo"] is not None:
        middle = (bounds["lo"] + bounds["hi"]) / 2
        upsert_table(rows.filter(F.col(first) >= F.lit(middle)), target, key, batch_id=1)
    return read_latest(spark, target, key)


def upsert_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the congestion backfill in two overlapping batches and read the table back."""
    rows = congestion_by_record_time(spark, tables_dir)
    return _upsert_twice(spark, rows, "congestion_table", CONGESTION_KEY)


def upsert_surge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the surge backfill in two overlapping batches and read the table back."""
    rows = surge_by_record_time(spark, tables_dir)
    return _upsert_twice(spark, rows, "surge_table", SURGE_KEY)


def upsert_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert hourly weather keyed on topic position, retry the same batch, and read the table back."""
    target = _file_target(spark, "weather_table")
    rows = hourly_weather(spark, tables_dir)
    upsert_table(rows, target, RECORD_KEY, batch_id=0)
    upsert_table(rows, target, RECORD_KEY, batch_id=0)
    return read_latest(spark, target, RECORD_KEY)


def _publish(spark: SparkSession, df: DataFrame, topic: str, key_cols: list[str]) -> DataFrame:
    target = TopicTarget(topic=topic, path=run_folder(spark, topic))
    publish_keyed(df, target, key_cols)
    return spark.read.parquet(target.path)


def publish_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish typed trips to the trips topic keyed by pickup and drop-off epochs; read the messages back."""
    return _publish(spark, tables.typed_trips(spark, tables_dir), "trips", ["pickup_epoch", "dropoff_epoch"])


def publish_weather_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish typed weather to the weather topic keyed by hour start; read the messages back."""
    weather = tables.typed_weather(spark, tables_dir).select(
        "start_epoch", "end_epoch", "condition", "dew_point", "humidity", "temperature", "wind_speed"
    )
    return _publish(spark, weather, "weather", ["start_epoch"])


def publish_booking_requests(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Publish derived booking requests keyed by booking id; read the messages back."""
    numbered = derive.numbered_trips(tables.typed_trips(spark, tables_dir))
    reqs = derive.booking_requests(numbered, seed).select(*prepared.BOOKING_COLUMNS)
    return _publish(spark, reqs, "booking_requests", ["booking_id"])


def publish_driver_pings(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Publish derived driver pings keyed by driver id; read the messages back."""
    numbered = derive.numbered_trips(tables.typed_trips(spark, tables_dir))
    pings = derive.driver_pings(numbered, seed).select(*prepared.PING_COLUMNS)
    return _publish(spark, pings, "driver_pings", ["driver_id"])


# Reference SQL (DuckDB): a keyed store read back holds exactly the rows written.

INDEX_CONGESTION_SQL = reports.CONGESTION_BY_RECORD_TIME_SQL

INDEX_SURGE_SQL = reports.SURGE_BY_RECORD_TIME_SQL

UPSERT_CONGESTION_SQL = reports.CONGESTION_BY_RECORD_TIME_SQL

UPSERT_SURGE_SQL = reports.SURGE_BY_RECORD_TIME_SQL

UPSERT_WEATHER_SQL = records.HOURLY_WEATHER_SQL
