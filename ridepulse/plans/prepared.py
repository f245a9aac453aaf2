"""Batch preparation: typed trips and weather, derived requests and pings, exports.

These jobs turn the raw CSV rows into the data sets the streaming jobs
replay: typed trips, sampled booking requests and driver pings, and hourly
weather, each exported as time-sorted JSON lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ridepulse.functions.cells import with_geohash
from ridepulse.operators import derive
from ridepulse.operators.metrics import dataset_counts as count_tables
from ridepulse.operators.ordering import sort_by_time
from ridepulse.operators.trips import TRIP_COLUMNS, rejected_trips
from ridepulse.operators.trips import filter_valid_trips as keep_valid_trips
from ridepulse.operators.trips import normalize_trips as type_trips
from ridepulse.operators.weather import normalize_weather as type_weather
from ridepulse.plans import sql_parts as sql
from ridepulse.plans import tables
from ridepulse.plans.scratch import run_folder
from ridepulse.sinks.json_files import write_json

DEFAULT_SEED = 20160101

BOOKING_COLUMNS = ["booking_id", "booking_time_epoch", "booking_latitude", "booking_longitude", "booking_geohash"]
PING_COLUMNS = [
    "driver_id",
    "driver_available",
    "driver_last_ping",
    "driver_latitude",
    "driver_longitude",
    "driver_geohash",
]
WEATHER_COLUMNS = ["start_epoch", "end_epoch", "temperature", "dew_point", "humidity", "wind_speed", "condition"]


def normalize_trips(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Raw trip rows typed: epoch-ms times and double measures, no row dropped."""
    return tables.typed_trips(spark, tables_dir, tz)


def normalize_weather(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Raw weather rows typed: hour bounds from date and clock text, double measures."""
    return tables.typed_weather(spark, tables_dir, tz)


def valid_trips_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw trips that are valid (drop-off after pickup, neither end at (0, 0))."""
    return keep_valid_trips(tables.typed_trips(spark, tables_dir))


def quarantine_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None, tz: str = "UTC") -> DataFrame:
    """Write the raw trips that the reports ignore, with the reasons, to a new folder, and return them."""
    out_dir = out_dir or run_folder(spark, "quarantine_trips")
    rejected_trips(tables.raw_trips(spark, tables_dir), tz).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def trip_pickup_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw trips with the geohash cells of both ends."""
    t = tables.typed_trips(spark, tables_dir).select(
        "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"
    )
    t = with_geohash(t, "pickup_latitude", "pickup_longitude", "pickup_geohash")
    return with_geohash(t, "dropoff_latitude", "dropoff_longitude", "dropoff_geohash")


def sort_trips_by_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips in ascending pickup time, NULLs first, for export."""
    return sort_by_time(tables.typed_trips(spark, tables_dir), "pickup_epoch")


def sort_weather_by_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed weather observations in ascending hour start, NULLs first, for export."""
    return sort_by_time(tables.typed_weather(spark, tables_dir), "start_epoch")


def booking_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four candidate booking requests per typed trip, duplicates kept."""
    cands = derive.booking_candidates(tables.typed_trips(spark, tables_dir))
    return cands.select("booking_time_epoch", "booking_latitude", "booking_longitude", "booking_geohash")


def ping_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three candidate driver pings per typed trip, duplicates kept."""
    cands = derive.ping_candidates(tables.typed_trips(spark, tables_dir))
    return cands.select("driver_last_ping", "driver_latitude", "driver_longitude", "driver_geohash")


def _numbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive.numbered_trips(tables.typed_trips(spark, tables_dir))


def sample_booking_candidates(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Booking candidates kept with probability 0.4, with their uniform draw ``select_prob``."""
    s = derive.sampled_booking_candidates(_numbered(spark, tables_dir), seed)
    return s.select("booking_time_epoch", "booking_latitude", "booking_longitude", "booking_geohash", "select_prob")


def sample_ping_candidates(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Ping candidates kept with probability 0.5, with their uniform draw ``select_prob``."""
    s = derive.sampled_ping_candidates(_numbered(spark, tables_dir), seed)
    return s.select("driver_last_ping", "driver_latitude", "driver_longitude", "driver_geohash", "select_prob")


def sorted_booking_requests(numbered: DataFrame, seed: int) -> DataFrame:
    """Booking requests in ascending request time, ties split by their draw."""
    reqs = derive.booking_requests(numbered, seed)
    return sort_by_time(reqs, "booking_time_epoch", ["select_prob"]).select(*BOOKING_COLUMNS)


def sorted_driver_pings(numbered: DataFrame, seed: int) -> DataFrame:
    """Driver pings in ascending ping time, ties split by their draw."""
    pings = derive.driver_pings(numbered, seed)
    return sort_by_time(pings, "driver_last_ping", ["select_prob"]).select(*PING_COLUMNS)


def booking_requests(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sampled booking requests derived from trips, sorted by request time."""
    return sorted_booking_requests(_numbered(spark, tables_dir), seed)


def driver_pings(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sampled driver pings derived from trips, sorted by ping time."""
    return sorted_driver_pings(_numbered(spark, tables_dir), seed)


def dataset_counts(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Row counts of the typed trips and of the booking requests and driver pings derived from them."""
    numbered = _numbered(spark, tables_dir)
    return count_tables(
        trips=tables.typed_trips(spark, tables_dir),
        bookings=derive.booking_requests(numbered, seed),
        pings=derive.driver_pings(numbered, seed),
    )


COUNTS_SCHEMA = StructType([StructField("dataset", StringType(), False), StructField("rows", LongType(), False)])


def _write_counted(df: DataFrame, name: str, path: str, time_col: str, single_file: bool) -> int:
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write_json(observed, path, time_col=time_col if single_file else None, single_file=single_file)
    return int(obs.get["rows"])


def _delete_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def prepare_datasets(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    tz: str = "UTC",
    seed: int = DEFAULT_SEED,
    single_file: bool = False,
    trips_csv: str | None = None,
    weather_csv: str | None = None,
) -> DataFrame:
    """Write typed trips, booking requests, driver pings and weather as time-sorted JSON lines.

    Folders ``trips``, ``booking-requests``, ``driver-ping`` and ``weather``
    (from the tables ``trip_csv`` and ``weather_csv``, or from headered CSV
    files where their paths are given) under ``out_dir`` are replaced, uncompressed, each in ascending order of
    its time column with NULLs first. The typed, copy-numbered trips are
    staged once as Parquet in the shared folder, which cuts the lineage the
    three trip exports share, so a lost executor never sends them back to the
    raw CSV. Returns ``(dataset, rows)`` with the number of records written,
    counted while writing.
    """
    out_dir = (out_dir or run_folder(spark, "prepare_datasets")).rstrip("/")
    staging = run_folder(spark, "prepare_datasets_staging")
    derive.numbered_trips(type_trips(tables.raw_trips(spark, tables_dir, trips_csv), tz)).write.mode("overwrite").parquet(staging)
    numbered = spark.read.parquet(staging)
    try:
        trips = sort_by_time(numbered, "pickup_epoch", [*TRIP_COLUMNS, "copy_no"]).select(*TRIP_COLUMNS)
        counts = [
            ("trips", _write_counted(trips, "trips", f"{out_dir}/trips", "pickup_epoch", single_file)),
            (
                "booking-requests",
                _write_counted(sorted_booking_requests(numbered, seed), "bookings", f"{out_dir}/booking-requests", "booking_time_epoch", single_file),
            ),
            (
                "driver-ping",
                _write_counted(sorted_driver_pings(numbered, seed), "pings", f"{out_dir}/driver-ping", "driver_last_ping", single_file),
            ),
        ]
    finally:
        _delete_folder(spark, staging)
    weather = sort_by_time(type_weather(tables.raw_weather(spark, tables_dir, weather_csv), tz), "start_epoch").select(*WEATHER_COLUMNS)
    counts.append(("weather", _write_counted(weather, "weather", f"{out_dir}/weather", "start_epoch", single_file)))
    return spark.createDataFrame(counts, COUNTS_SCHEMA)


# Reference SQL (DuckDB, over the data set's tables as views of the same names).

NORMALIZE_TRIPS_SQL = sql.TYPED_TRIPS

VALID_TRIPS_FROM_CSV_SQL = f"SELECT * FROM ({sql.TYPED_TRIPS}) WHERE {sql.VALID_TRIP}"

TRIP_PICKUP_CELLS_SQL = f"""
SELECT pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude,
       {sql.geohash('pickup_latitude', 'pickup_longitude')} AS pickup_geohash,
       {sql.geohash('dropoff_latitude', 'dropoff_longitude')} AS dropoff_geohash
FROM ({sql.TYPED_TRIPS})"""


def _candidates_sql(branches: list[tuple[str, str]], time_name: str, prefix: str) -> str:
    parts = [
        f"""SELECT {t} AS {time_name}, {place}_latitude AS {prefix}_latitude, {place}_longitude AS {prefix}_longitude,
       {sql.geohash(f'{place}_latitude', f'{place}_longitude')} AS {prefix}_geohash
FROM ({sql.TYPED_TRIPS})"""
        for t, place in branches
    ]
    return "\nUNION ALL\n".join(parts)


BOOKING_CANDIDATES_SQL = _candidates_sql(derive.BOOKING_BRANCHES, "booking_time_epoch", "booking")

PING_CANDIDATES_SQL = _candidates_sql(derive.PING_BRANCHES, "driver_last_ping", "driver")

_WEATHER_HOURS = """
  SELECT *, CASE WHEN strpos(time_est, ' ') > 0 AND hh BETWEEN 0 AND 23 THEN hh END AS hr
  FROM (
    SELECT *, CASE WHEN upper(split_part(time_est, ' ', 2)) = 'AM' THEN (CASE WHEN h = 12 THEN 0 ELSE h END)
                   ELSE (CASE WHEN h = 12 THEN 12 ELSE h + 12 END) END AS hh
    FROM (
      SELECT *, CASE WHEN regexp_full_match(split_part(time_est, ':', 1), '[+-]?[0-9]{1,9}')
                     THEN CAST(split_part(time_est, ':', 1) AS INTEGER) END AS h
      FROM weather_csv))"""

NORMALIZE_WEATHER_SQL = f"""
SELECT start_epoch, start_epoch + 3599999 AS end_epoch,
       {sql.text_to_double('temperature_f')} AS temperature,
       {sql.text_to_double('dew_point_f')} AS dew_point,
       {sql.text_to_double('humidity')} AS humidity,
       {sql.text_to_double('wind_speed_mph')} AS wind_speed,
       conditions AS condition
FROM (
  SELECT *, CASE WHEN hr IS NOT NULL AND regexp_full_match("date", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 THEN epoch_ms(try_strptime("date", '%Y-%m-%d') + to_hours(hr)) END AS start_epoch
  FROM ({_WEATHER_HOURS}))"""
