"""Streaming jobs: congestion, surge, weather and request-driver matching.

Each job reads topic records as a stream, decodes them, and writes its
report to keyed sinks through :func:`write_batches`.

Two scopes are offered for the reports:

* ``"window"`` (default): a watermarked event-time window aggregation in
  append mode. Each (bucket, cell) row is emitted once, when the lateness
  bound has passed the bucket's end, with its final values; records later
  than the bound are dropped.
* ``"batch"``: the report is computed inside each micro-batch, as a
  per-trigger summary. A bucket that spans two triggers gives two partial
  rows, and no record is ever dropped for lateness.

The exact distinct counts of the surge report are computed in the window
scope as a streaming de-duplication of (bucket, cell, kind, id) followed by
a count. State is spread over the ids' hash instead of being held as one
set per (bucket, cell), so a hot cell does not make a hot state row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridepulse.functions.cells import with_geohash
from ridepulse.functions.timebuckets import record_seconds
from ridepulse.operators.metrics import congestion, driving_hours, surge
from ridepulse.operators.trips import TRIP_COLUMNS, filter_valid_trips
from ridepulse.operators.weather import hourly_weather
from ridepulse.sinks.keyed import Target, upsert_table, write_index
from ridepulse.sources.schemas import (
    BOOKING_REQUEST_SCHEMA,
    DRIVER_PING_SCHEMA,
    SURGE_PAIR_SCHEMA,
    TRIP_SCHEMA,
    WEATHER_SCHEMA,
)
from ridepulse.sources.topics import decode_fields, decode_messages
from ridepulse.streaming.batches import BatchSink, with_lateness, write_batches

CONGESTION_SECONDS = 5
SURGE_SECONDS = 10
MATCH_WITHIN_SECONDS = 5
LATENESS = "5 seconds"
REPORT_TRIGGER = "30 seconds"
WEATHER_TRIGGER = "60 seconds"

CONGESTION_KEY = ["reporting_ts", "dropoff_geohash"]
SURGE_KEY = ["reporting_ts", "geohash"]
RECORD_KEY = ["partition", "offset"]


def report_sinks(key_cols: Sequence[str], index: Target | None = None, table: Target | None = None) -> list[BatchSink]:
    """Sinks that index and upsert report rows keyed on ``key_cols``, idempotent per batch id."""
    sinks: list[BatchSink] = []
    if index is not None:
        sinks.append(lambda df, batch_id: write_index(df, index, key_cols, batch_id))
    if table is not None:
        sinks.append(lambda df, batch_id: upsert_table(df, table, key_cols, batch_id))
    return sinks


def _window_end_ms(window: Column) -> Column:
    return F.unix_millis(window.getField("end"))


def valid_trip_stream(records: DataFrame, delay: str = LATENESS) -> DataFrame:
    """Decoded trip records with a lateness bound, valid trips only, tagged with their drop-off cell.

    The bound comes from all records, invalid and malformed ones included.
    """
    bounded = with_lateness(records, "timestamp", delay)
    trips = decode_fields(bounded, TRIP_SCHEMA).select("partition", "offset", "timestamp", *TRIP_COLUMNS)
    return with_geohash(filter_valid_trips(trips), "dropoff_latitude", "dropoff_longitude", "dropoff_geohash")


def congestion_windows(records: DataFrame, delay: str = LATENESS, width: int = CONGESTION_SECONDS) -> DataFrame:
    """Streaming congestion report: one final row per record-time bucket and drop-off cell."""
    trips = valid_trip_stream(records, delay)
    agg = trips.groupBy(F.window("timestamp", f"{width} seconds").alias("w"), "dropoff_geohash").agg(
        F.sum("trip_distance").alias("total_distance"),
        driving_hours().alias("total_duration"),
    )
    return agg.select(
        _window_end_ms(F.col("w")).alias("reporting_ts"),
        "dropoff_geohash",
        "total_distance",
        "total_duration",
    )


def surge_pair_stream(records: DataFrame) -> DataFrame:
    """Decoded surge records as ``timestamp, geohash, booking_id, driver_id``."""
    d = decode_fields(records, SURGE_PAIR_SCHEMA)
    return d.select(
        "timestamp",
        F.col("BOOKING_GEOHASH").alias("geohash"),
        F.col("BOOKING_ID").alias("booking_id"),
        F.col("DRIVER_ID").alias("driver_id"),
    )


def distinct_id_windows(pairs: DataFrame, time_col: str, width: int = SURGE_SECONDS) -> DataFrame:
    """Exact distinct requests and drivers per window and cell of a watermarked pair stream.

    Each pair becomes a request row and a driver row; rows are
    de-duplicated per (window, cell, kind, id), then counted per (window,
    cell). A window whose ids are all NULL still gives a row, with 0 and 0.
    """
    ids = pairs.select(
        F.window(time_col, f"{width} seconds").alias("w"),
        "geohash",
        F.explode(
            F.array(
                F.struct(F.lit("request").alias("kind"), F.col("booking_id").alias("id")),
                F.struct(F.lit("driver").alias("kind"), F.col("driver_id").alias("id")),
            )
        ).alias("e"),
    ).select("w", "geohash", F.col("e.kind").alias("kind"), F.col("e.id").alias("id"))
    unique = ids.dropDuplicates(["w", "geohash", "kind", "id"])
    counts = unique.groupBy("w", "geohash").agg(
        F.count(F.when(F.col("kind") == "request", F.col("id"))).alias("num_requests"),
        F.count(F.when(F.col("kind") == "driver", F.col("id"))).alias("num_drivers"),
    )
    return counts.select(_window_end_ms(F.col("w")).alias("reporting_ts"), "geohash", "num_requests", "num_drivers")


def surge_windows(records: DataFrame, delay: str = LATENESS, width: int = SURGE_SECONDS) -> DataFrame:
    """Streaming surge report from the surge topic: one final row per record-time bucket and cell."""
    pairs = surge_pair_stream(with_lateness(records, "timestamp", delay))
    return distinct_id_windows(pairs, "timestamp", width)


def hourly_weather_stream(records: DataFrame) -> DataFrame:
    """Every weather record with the bounds of its record-time hour, keyed by topic position."""
    return hourly_weather(decode_messages(records, WEATHER_SCHEMA))


def _floor_div(value: Column, divisor: int) -> Column:
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def matched_pair_stream(
    booking_records: DataFrame,
    ping_records: DataFrame,
    within_seconds: int = MATCH_WITHIN_SECONDS,
    delay: str = LATENESS,
) -> DataFrame:
    """Stream-stream interval join of requests and pings in the same cell.

    A request pairs with every ping in its cell sent 0 to ``within_seconds``
    before it (record times, both ends inclusive). Both inputs carry a
    lateness bound, and the time range lets Spark evict join state. As in the
    batch join, pings are copied into their own time bin and the next, and
    the equi-join key includes the bin, so a hot cell's state is spread over
    bins. Returns ``timestamp`` (the request's), ``geohash``, ``booking_id``,
    ``driver_id``.
    """
    width_us = within_seconds * 1_000_000
    r = with_geohash(
        decode_fields(booking_records, BOOKING_REQUEST_SCHEMA), "booking_latitude", "booking_longitude", "r_cell"
    ).select(F.col("timestamp").alias("r_ts"), "r_cell", "booking_id")
    r = with_lateness(r, "r_ts", delay).filter(F.col("r_cell").isNotNull())
    r = r.withColumn("r_bin", _floor_div(F.unix_micros("r_ts"), width_us))
    p = with_geohash(
        decode_fields(ping_records, DRIVER_PING_SCHEMA), "driver_latitude", "driver_longitude", "p_cell"
    ).select(F.col("timestamp").alias("p_ts"), "p_cell", "driver_id")
    p = with_lateness(p, "p_ts", delay).filter(F.col("p_cell").isNotNull())
    p_bin = _floor_div(F.unix_micros("p_ts"), width_us)
    p = p.withColumn("p_bin", F.explode(F.array(p_bin, p_bin + F.lit(1))))
    window = F.make_dt_interval(secs=F.lit(within_seconds))
    joined = r.join(
        p,
        (F.col("r_cell") == F.col("p_cell"))
        & (F.col("r_bin") == F.col("p_bin"))
        & (F.col("p_ts") <= F.col("r_ts"))
        & (F.col("r_ts") <= F.col("p_ts") + window),
        "inner",
    )
    return joined.select(
        F.col("r_ts").alias("timestamp"),
        F.col("r_cell").alias("geohash"),
        "booking_id",
        "driver_id",
    )


def _start(
    stream: DataFrame,
    sinks: Sequence[BatchSink],
    checkpoint: str,
    trigger: str,
    available_now: bool,
    name: str,
    transform=None,
    only_joins: bool = False,
) -> StreamingQuery:
    return write_batches(
        stream,
        sinks,
        checkpoint,
        transform=transform,
        trigger=trigger,
        available_now=available_now,
        query_name=name,
        idle_batches=not only_joins,
        state_on_disk=only_joins,
    )


def congestion_stream(
    records: DataFrame,
    sinks: Sequence[BatchSink],
    checkpoint: str,
    *,
    scope: str = "window",
    trigger: str = REPORT_TRIGGER,
    available_now: bool = False,
    delay: str = LATENESS,
) -> StreamingQuery:
    """Start the congestion job: 5-second record-time buckets per drop-off cell into ``sinks``."""
    if scope == "window":
        return _start(congestion_windows(records, delay), sinks, checkpoint, trigger, available_now, "congestion")
    if scope == "batch":

        def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
            return congestion(batch, record_seconds("timestamp"), CONGESTION_SECONDS)

        return _start(
            valid_trip_stream(records, delay), sinks, checkpoint, trigger, available_now, "congestion_batches", per_batch
        )
    raise ValueError(f"unknown scope {scope!r}; use 'window' or 'batch'")


def surge_stream(
    records: DataFrame,
    sinks: Sequence[BatchSink],
    checkpoint: str,
    *,
    scope: str = "window",
    trigger: str = REPORT_TRIGGER,
    available_now: bool = False,
    delay: str = LATENESS,
) -> StreamingQuery:
    """Start the surge job: 10-second record-time buckets per cell from the surge topic into ``sinks``."""
    if scope == "window":
        return _start(surge_windows(records, delay), sinks, checkpoint, trigger, available_now, "surge")
    if scope == "batch":

        def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
            return surge(batch, record_seconds("timestamp"), SURGE_SECONDS)

        return _start(surge_pair_stream(records), sinks, checkpoint, trigger, available_now, "surge_batches", per_batch)
    raise ValueError(f"unknown scope {scope!r}; use 'window' or 'batch'")


def weather_stream(
    records: DataFrame,
    sinks: Sequence[BatchSink],
    checkpoint: str,
    *,
    trigger: str = WEATHER_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the weather job: every record with its record-time hour, upserted by topic position."""
    return _start(hourly_weather_stream(records), sinks, checkpoint, trigger, available_now, "weather")


def request_driver_match_stream(
    booking_records: DataFrame,
    ping_records: DataFrame,
    sinks: Sequence[BatchSink],
    checkpoint: str,
    *,
    trigger: str = REPORT_TRIGGER,
    available_now: bool = False,
    delay: str = LATENESS,
) -> StreamingQuery:
    """Start the matching job: request-ping pairs into ``sinks`` as soon as they are found."""
    pairs = matched_pair_stream(booking_records, ping_records, MATCH_WITHIN_SECONDS, delay)
    return _start(pairs, sinks, checkpoint, trigger, available_now, "request_driver_match", only_joins=True)


def surge_messages(pairs: DataFrame) -> DataFrame:
    """Matched pairs as messages of the surge topic: the request's time, its id as key, and a JSON value without NULL fields."""
    value = F.struct(
        F.col("geohash").alias("BOOKING_GEOHASH"), F.col("booking_id").alias("BOOKING_ID"), F.col("driver_id").alias("DRIVER_ID")
    )
    return pairs.select("timestamp", F.coalesce("booking_id", F.lit("")).alias("key"), F.to_json(value).alias("value"))


def surge_pair_publisher(
    booking_records: DataFrame,
    ping_records: DataFrame,
    sinks: Sequence[BatchSink],
    checkpoint: str,
    *,
    trigger: str = REPORT_TRIGGER,
    available_now: bool = False,
    delay: str = LATENESS,
) -> StreamingQuery:
    """Start the job that fills the surge topic: a message for each request and driver nearby."""
    pairs = matched_pair_stream(booking_records, ping_records, MATCH_WITHIN_SECONDS, delay)
    return _start(surge_messages(pairs), sinks, checkpoint, trigger, available_now, "surge_pairs", only_joins=True)


def matched_surge_stream(
    booking_records: DataFrame,
    ping_records: DataFrame,
    sinks: Sequence[BatchSink],
    checkpoint: str,
    *,
    trigger: str = REPORT_TRIGGER,
    available_now: bool = False,
    delay: str = LATENESS,
) -> StreamingQuery:
    """Start the matched surge job: pairs of the matching join counted per 10-second bucket and cell."""
    pairs = matched_pair_stream(booking_records, ping_records, MATCH_WITHIN_SECONDS, delay)
    report = distinct_id_windows(pairs, "timestamp", SURGE_SECONDS)
    return _start(report, sinks, checkpoint, trigger, available_now, "matched_surge")
