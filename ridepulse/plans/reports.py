"""Batch backfills of the congestion and surge reports, and request-driver matching.

Each function takes a data set folder and returns the report as a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions.cells import with_geohash
from ridepulse.functions.timebuckets import epoch_ms_seconds, record_seconds
from ridepulse.operators import derive
from ridepulse.operators.matching import matched_events
from ridepulse.operators.matching import match_requests_to_drivers as match_pairs
from ridepulse.operators.metrics import congestion, surge
from ridepulse.operators.trips import filter_valid_trips
from ridepulse.plans import sql_parts as sql
from ridepulse.plans import tables
from ridepulse.plans.records import flattened_surge_pairs
from ridepulse.plans.scratch import stored_once

CONGESTION_SECONDS = 5
SURGE_SECONDS = 10
MATCH_WITHIN_SECONDS = 5
DEFAULT_SEED = 20160101


def _valid_trip_messages_with_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = filter_valid_trips(tables.trip_messages(spark, tables_dir))
    return with_geohash(trips, "dropoff_latitude", "dropoff_longitude", "dropoff_geohash")


def congestion_by_record_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and driving hours of valid trips per 5-second record-time bucket and drop-off cell.

    Late records are included; the bucket comes from each record's time.
    """
    trips = _valid_trip_messages_with_cells(spark, tables_dir)
    return congestion(trips, record_seconds("timestamp"), CONGESTION_SECONDS)


def congestion_by_dropoff_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Congestion per 5-second bucket of the trips' own drop-off time, so publishing time does not matter."""
    trips = _valid_trip_messages_with_cells(spark, tables_dir)
    return congestion(trips, epoch_ms_seconds("dropoff_epoch"), CONGESTION_SECONDS)


def congestion_from_trip_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Congestion straight from raw trip CSV rows: type, validate, cell the drop-off, bucket by drop-off time."""
    trips = filter_valid_trips(tables.typed_trips(spark, tables_dir))
    trips = with_geohash(trips, "dropoff_latitude", "dropoff_longitude", "dropoff_geohash")
    return congestion(trips, epoch_ms_seconds("dropoff_epoch"), CONGESTION_SECONDS)


def surge_by_record_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests and drivers among surge pairs per 10-second record-time bucket and cell."""
    pairs = flattened_surge_pairs(spark, tables_dir)
    return surge(pairs, record_seconds("timestamp"), SURGE_SECONDS)


def requests_with_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = tables.decoded_fields(spark, tables_dir, tables.BOOKING_TOPIC)
    return with_geohash(d, "booking_latitude", "booking_longitude", "booking_geohash").select(
        "timestamp", "booking_id", "booking_geohash"
    )


def pings_with_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = tables.decoded_fields(spark, tables_dir, tables.PING_TOPIC)
    return with_geohash(d, "driver_latitude", "driver_longitude", "driver_geohash").select(
        "timestamp", "driver_id", "driver_geohash"
    )


def match_requests_to_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each booking request paired with every ping in its cell sent 0 to 5 seconds before it."""
    return match_pairs(requests_with_cells(spark, tables_dir), pings_with_cells(spark, tables_dir), MATCH_WITHIN_SECONDS)


def matched_surge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surge from the live topics: match requests to recent pings, then count per 10-second bucket and cell."""
    time = F.unix_micros("timestamp").alias("t")
    requests = requests_with_cells(spark, tables_dir).select(time, F.col("booking_geohash").alias("geohash"), "booking_id")
    pings = pings_with_cells(spark, tables_dir).select(time, F.col("driver_geohash").alias("geohash"), "driver_id")
    requests, pings = stored_once(requests, "requests"), stored_once(pings, "pings")
    events = matched_events(requests, pings, MATCH_WITHIN_SECONDS * 1_000_000, per_second=1_000_000)
    return surge(events, F.col("seconds"), SURGE_SECONDS)


def matched_surge_from_trips(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Surge from raw trips alone: derive requests and pings, match them by cell and time, count.

    Requests and pings are the sampled candidates of the typed trips; a
    request matches pings in its cell sent 0 to 5 seconds before it, by
    their epoch times. Buckets are 10 seconds of the request's time.
    """
    numbered = derive.numbered_trips(tables.typed_trips(spark, tables_dir))
    requests = derive.booking_requests(numbered, seed).select(
        F.col("booking_time_epoch").alias("t"), F.col("booking_geohash").alias("geohash"), "booking_id"
    )
    pings = derive.driver_pings(numbered, seed).select(
        F.col("driver_last_ping").alias("t"), F.col("driver_geohash").alias("geohash"), "driver_id"
    )
    requests, pings = stored_once(requests, "requests"), stored_once(pings, "pings")
    events = matched_events(requests, pings, MATCH_WITHIN_SECONDS * 1000, per_second=1000)
    return surge(events, F.col("seconds"), SURGE_SECONDS)


# Reference SQL (DuckDB, over the data set's tables as views of the same names).

_VALID_TRIP_MESSAGES = f"""
  SELECT *, {sql.geohash('dropoff_latitude', 'dropoff_longitude')} AS dropoff_geohash
  FROM ({sql.decoded_topic('trip_topic', sql.TRIP_FIELDS)})
  WHERE {sql.VALID_TRIP}"""


def _congestion_sql(trips: str, seconds: str) -> str:
    return f"""
SELECT {sql.bucket_end_ms('s', CONGESTION_SECONDS)} AS reporting_ts, dropoff_geohash,
       sum(trip_distance) AS total_distance,
       CAST(sum(dropoff_epoch - pickup_epoch) AS DOUBLE) / 3600000.0 AS total_duration
FROM (SELECT *, {seconds} AS s FROM ({trips}))
GROUP BY 1, 2"""


_DROPOFF_SECONDS = "((dropoff_epoch - ((dropoff_epoch % 1000) + 1000) % 1000) // 1000)"

CONGESTION_BY_RECORD_TIME_SQL = _congestion_sql(_VALID_TRIP_MESSAGES, sql.record_seconds('"timestamp"'))

CONGESTION_BY_DROPOFF_TIME_SQL = _congestion_sql(_VALID_TRIP_MESSAGES, _DROPOFF_SECONDS)

CONGESTION_FROM_TRIP_CSV_SQL = _congestion_sql(
    f"""SELECT *, {sql.geohash('dropoff_latitude', 'dropoff_longitude')} AS dropoff_geohash
        FROM ({sql.TYPED_TRIPS}) WHERE {sql.VALID_TRIP}""",
    _DROPOFF_SECONDS,
)

_SURGE_PAIRS = f"""
  SELECT "timestamp", BOOKING_GEOHASH AS geohash, BOOKING_ID AS booking_id, DRIVER_ID AS driver_id
  FROM ({sql.decoded_topic('surge_topic', sql.SURGE_FIELDS)})"""


def _surge_sql(pairs: str) -> str:
    return f"""
SELECT {sql.bucket_end_ms('s', SURGE_SECONDS)} AS reporting_ts, geohash,
       count(DISTINCT booking_id) AS num_requests, count(DISTINCT driver_id) AS num_drivers
FROM (SELECT *, {sql.record_seconds('"timestamp"')} AS s FROM ({pairs}))
GROUP BY 1, 2"""


SURGE_BY_RECORD_TIME_SQL = _surge_sql(_SURGE_PAIRS)

MATCH_REQUESTS_TO_DRIVERS_SQL = f"""
SELECT r."timestamp" AS "timestamp", r.cell AS geohash, r.booking_id, p.driver_id
FROM (SELECT "timestamp", booking_id, {sql.geohash('booking_latitude', 'booking_longitude')} AS cell
      FROM ({sql.decoded_topic('booking_topic', sql.BOOKING_FIELDS)})) r
JOIN (SELECT "timestamp", driver_id, {sql.geohash('driver_latitude', 'driver_longitude')} AS cell
      FROM ({sql.decoded_topic('ping_topic', sql.PING_FIELDS)})) p
  ON r.cell = p.cell
 AND p."timestamp" <= r."timestamp"
 AND r."timestamp" <= p."timestamp" + INTERVAL {MATCH_WITHIN_SECONDS} SECOND"""

MATCHED_SURGE_SQL = _surge_sql(MATCH_REQUESTS_TO_DRIVERS_SQL)
