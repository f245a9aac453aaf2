"""How the city moves: typical travel times, and traffic beside demand by hour and cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions.cells import with_geohash
from ridepulse.functions.timebuckets import bucket_start_ms, record_seconds
from ridepulse.operators.matching import with_served
from ridepulse.operators.medians import exact_medians
from ridepulse.operators.metrics import HOUR_MS, driving_hours
from ridepulse.operators.trips import filter_valid_trips, normalize_trips
from ridepulse.operators.weather import normalize_weather
from ridepulse.plans import prepared, reports, tables
from ridepulse.plans import sql_parts as sql

HOUR_SECONDS = 3600
MINUTE_MS = 60_000
TENTH_MILE = 0.1


def travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pickup and drop-off cell: the number of trips, and the exact medians of driving hours and miles.

    A to B and B to A are two rows; points outside any cell share the NULL cell.
    """
    trips = filter_valid_trips(tables.trip_messages(spark, tables_dir))
    trips = with_geohash(trips, "pickup_latitude", "pickup_longitude", "pickup_geohash")
    trips = with_geohash(trips, "dropoff_latitude", "dropoff_longitude", "dropoff_geohash")
    pairs = trips.select(F.struct("pickup_geohash", "dropoff_geohash").alias("pair"), "trip_distance", (F.col("dropoff_epoch") - F.col("pickup_epoch")).alias("duration"))
    durations = exact_medians(pairs, "pair", F.col("duration"), MINUTE_MS).withColumn("median", F.col("median") / HOUR_MS)
    distances = exact_medians(pairs, "pair", F.col("trip_distance"), TENTH_MILE)
    counted = pairs.groupBy("pair").agg(F.count("*").alias("trips"))
    timed = counted.join(durations.withColumnRenamed("median", "median_duration"), "pair", "left")
    return timed.join(distances.withColumnRenamed("median", "median_distance"), "pair", "left").select("pair.*", "trips", "median_duration", "median_distance")


def _hour() -> Column:
    return bucket_start_ms(record_seconds("timestamp"), HOUR_SECONDS).alias("start_ts")


def hourly_city_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record-time hour and cell: trips and their speed, requests, free drivers, and requests per free driver.

    Trips count where they end. The three topics become rows of one table that
    is grouped once; ids are made distinct before, spread over tasks, so a busy
    cell does not fill one. Records without a cell share the hour's NULL row.
    """
    trips = filter_valid_trips(tables.trip_messages(spark, tables_dir))
    trips = with_geohash(trips, "dropoff_latitude", "dropoff_longitude", "geohash")
    bookings = tables.decoded_fields(spark, tables_dir, tables.BOOKING_TOPIC)
    bookings = with_geohash(bookings, "booking_latitude", "booking_longitude", "geohash")
    pings = tables.decoded_fields(spark, tables_dir, tables.PING_TOPIC)
    pings = with_geohash(pings, "driver_latitude", "driver_longitude", "geohash")

    none = F.lit(None).cast("string")
    free = F.when(F.col("driver_available") == 1, F.col("driver_id"))
    requested = bookings.select(_hour(), "geohash", F.col("booking_id").alias("request"), none.alias("driver"))
    offered = pings.select(_hour(), "geohash", none.alias("request"), free.alias("driver"))
    ids = requested.union(offered).distinct()
    ended = trips.select(_hour(), "geohash", F.lit(1).alias("trip"), "trip_distance", "pickup_epoch", "dropoff_epoch")
    grouped = ended.unionByName(ids, allowMissingColumns=True).groupBy("start_ts", "geohash").agg(
        F.count("trip").alias("trips"),
        F.sum("trip_distance").alias("total_distance"),
        driving_hours().alias("total_duration"),
        F.count("request").alias("num_requests"),
        F.count("driver").alias("num_drivers"),
    )
    return grouped.select(
        "start_ts",
        "geohash",
        "trips",
        "total_distance",
        "total_duration",
        (F.col("total_distance") / F.col("total_duration")).alias("average_speed"),
        "num_requests",
        "num_drivers",
        (F.col("num_requests") / F.nullif("num_drivers", F.lit(0))).alias("surge_ratio"),
    )


def unmet_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record-time hour and cell: requests, and those without a driver's ping in the cell within the 5 seconds before.

    A request counts once however often it was sent, and is met if any of its
    records in that hour and cell is.
    """
    time = F.unix_micros("timestamp").alias("t")
    requests = reports.requests_with_cells(spark, tables_dir).select(_hour(), time, F.col("booking_geohash").alias("geohash"), "booking_id")
    pings = reports.pings_with_cells(spark, tables_dir).select(time, F.col("driver_geohash").alias("geohash"))
    told = with_served(requests, pings, reports.MATCH_WITHIN_SECONDS * 1_000_000)
    once = told.groupBy("start_ts", "geohash", "booking_id").agg(F.max("served").alias("served"))
    return once.groupBy("start_ts", "geohash").agg(
        F.count("booking_id").alias("num_requests"), F.count(F.when(~F.col("served"), F.col("booking_id"))).alias("num_unserved")
    )


def weather_and_traffic(spark: SparkSession, trips_csv: str, weather_csv: str, tz: str = "UTC") -> DataFrame:
    """Every weather observation beside the traffic of its hour, from headered CSV files as the services deliver them.

    Repeated reports give one row, differing ones of an hour one each. Hours
    with trips but no report, and reports of hours without trips, stay. Trips
    count in the hour of their pickup.
    """
    values = ["temperature", "dew_point", "humidity", "wind_speed", "condition"]
    weather = normalize_weather(tables.raw_weather(spark, "", weather_csv), tz)
    seen = weather.filter("start_epoch is not null").select("start_epoch", *values).distinct()
    trips = filter_valid_trips(normalize_trips(tables.raw_trips(spark, "", trips_csv), tz))
    hour = F.col("pickup_epoch") - F.pmod("pickup_epoch", F.lit(int(HOUR_MS)))
    traffic = trips.groupBy(hour.alias("start_epoch")).agg(
        F.count("*").alias("trips"), F.sum("trip_distance").alias("total_distance"), driving_hours().alias("total_duration")
    )
    both = seen.join(traffic, "start_epoch", "full_outer")
    return both.select("start_epoch", *values, F.coalesce("trips", F.lit(0)).alias("trips"), "total_distance", "total_duration")


# Reference SQL (DuckDB, over the data set's tables as views of the same names).

_VALID_TRIPS = f"""
  SELECT *, {sql.geohash('pickup_latitude', 'pickup_longitude')} AS pickup_geohash,
         {sql.geohash('dropoff_latitude', 'dropoff_longitude')} AS dropoff_geohash
  FROM ({sql.decoded_topic('trip_topic', sql.TRIP_FIELDS)})
  WHERE {sql.VALID_TRIP}"""

TRAVEL_TIMES_SQL = f"""
SELECT pickup_geohash, dropoff_geohash, count(*) AS trips,
       median(dropoff_epoch - pickup_epoch) / 3600000.0 AS median_duration,
       median(trip_distance) AS median_distance
FROM ({_VALID_TRIPS})
GROUP BY 1, 2"""

_SECONDS = sql.record_seconds('"timestamp"')
_HOUR = f"{sql.bucket_start_ms(_SECONDS, HOUR_SECONDS)} AS start_ts"

HOURLY_CITY_REPORT_SQL = f"""
WITH trips AS (
  SELECT {_HOUR}, dropoff_geohash AS geohash, count(*) AS trips, sum(trip_distance) AS total_distance,
         CAST(sum(dropoff_epoch - pickup_epoch) AS DOUBLE) / 3600000.0 AS total_duration
  FROM ({_VALID_TRIPS}) GROUP BY 1, 2
), requests AS (
  SELECT {_HOUR}, {sql.geohash('booking_latitude', 'booking_longitude')} AS geohash, count(DISTINCT booking_id) AS num_requests
  FROM ({sql.decoded_topic('booking_topic', sql.BOOKING_FIELDS)}) GROUP BY 1, 2
), drivers AS (
  SELECT {_HOUR}, {sql.geohash('driver_latitude', 'driver_longitude')} AS geohash,
         count(DISTINCT CASE WHEN driver_available = 1 THEN driver_id END) AS num_drivers
  FROM ({sql.decoded_topic('ping_topic', sql.PING_FIELDS)}) GROUP BY 1, 2
), places AS (
  SELECT start_ts, geohash FROM trips UNION SELECT start_ts, geohash FROM requests UNION SELECT start_ts, geohash FROM drivers
)
SELECT p.start_ts, p.geohash, coalesce(trips, 0) AS trips, total_distance, total_duration,
       total_distance / total_duration AS average_speed,
       coalesce(num_requests, 0) AS num_requests, coalesce(num_drivers, 0) AS num_drivers,
       coalesce(num_requests, 0) / nullif(num_drivers, 0) AS surge_ratio
FROM places p
LEFT JOIN trips t ON p.start_ts = t.start_ts AND p.geohash IS NOT DISTINCT FROM t.geohash
LEFT JOIN requests r ON p.start_ts = r.start_ts AND p.geohash IS NOT DISTINCT FROM r.geohash
LEFT JOIN drivers d ON p.start_ts = d.start_ts AND p.geohash IS NOT DISTINCT FROM d.geohash"""


UNMET_DEMAND_SQL = f"""
WITH requests AS (
  SELECT partition, "offset", "timestamp", {_HOUR}, booking_id, {sql.geohash('booking_latitude', 'booking_longitude')} AS geohash
  FROM ({sql.decoded_topic('booking_topic', sql.BOOKING_FIELDS)})
), pings AS (
  SELECT "timestamp", {sql.geohash('driver_latitude', 'driver_longitude')} AS geohash
  FROM ({sql.decoded_topic('ping_topic', sql.PING_FIELDS)})
), served AS (
  SELECT DISTINCT r.partition, r."offset" FROM requests r JOIN pings p ON r.geohash = p.geohash
  WHERE p."timestamp" <= r."timestamp" AND r."timestamp" <= p."timestamp" + INTERVAL {reports.MATCH_WITHIN_SECONDS} SECOND
)
SELECT start_ts, geohash, count(booking_id) AS num_requests, count(booking_id) FILTER (NOT met) AS num_unserved
FROM (
  SELECT start_ts, geohash, booking_id, bool_or(s."offset" IS NOT NULL) AS met
  FROM requests r LEFT JOIN served s ON r.partition = s.partition AND r."offset" = s."offset"
  GROUP BY 1, 2, 3)
GROUP BY 1, 2"""

WEATHER_AND_TRAFFIC_SQL = f"""
WITH traffic AS (
  SELECT pickup_epoch - (pickup_epoch % 3600000 + 3600000) % 3600000 AS start_epoch, count(*) AS trips, sum(trip_distance) AS total_distance,
         CAST(sum(dropoff_epoch - pickup_epoch) AS DOUBLE) / 3600000.0 AS total_duration
  FROM ({sql.TYPED_TRIPS}) WHERE {sql.VALID_TRIP} GROUP BY 1
), weather AS (
  SELECT DISTINCT start_epoch, temperature, dew_point, humidity, wind_speed, condition
  FROM ({prepared.NORMALIZE_WEATHER_SQL}) WHERE start_epoch IS NOT NULL
)
SELECT start_epoch, temperature, dew_point, humidity, wind_speed, condition, coalesce(trips, 0) AS trips, total_distance, total_duration
FROM weather FULL JOIN traffic USING (start_epoch)"""
