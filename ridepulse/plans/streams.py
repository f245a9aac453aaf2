"""Replaying topic tables through the streaming jobs.

These functions run a streaming job over topic records that are already
stored (a replay or backfill): the records are read as a file stream, the
job runs with an available-now trigger until it has consumed them, and the
job's keyed table is read back. Each run uses fresh sink and checkpoint
folders under the session's shared checkpoint folder.

A windowed job emits a bucket only once its lateness bound has passed the
bucket's end, which in a live stream happens as newer records arrive. At the
end of a finite replay the newest buckets are still open; callers that need
them closed add a record later than all others to the replay's sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ridepulse.plans import records, reports, tables
from ridepulse.plans.scratch import run_folder
from ridepulse.sinks.keyed import Target, read_batches, read_latest, write_batch_rows
from ridepulse.sinks.messages import TopicTarget, publish_batch
from ridepulse.sources.topics import TopicSource, read_topic
from ridepulse.streaming import jobs
from ridepulse.streaming.batches import with_lateness as lateness_bound
from ridepulse.streaming.batches import write_batches as run_batches


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CONGESTION_ROW = _schema(
    ("reporting_ts", LongType()),
    ("dropoff_geohash", StringType()),
    ("total_distance", DoubleType()),
    ("total_duration", DoubleType()),
)
SURGE_ROW = _schema(
    ("reporting_ts", LongType()),
    ("geohash", StringType()),
    ("num_requests", LongType()),
    ("num_drivers", LongType()),
)
WEATHER_ROW = _schema(
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("start_ts", LongType()),
    ("end_ts", LongType()),
    ("condition", StringType()),
    ("dew_point", DoubleType()),
    ("humidity", DoubleType()),
    ("temperature", DoubleType()),
    ("wind_speed", DoubleType()),
)
PAIR_ROW = _schema(
    ("timestamp", TimestampType()),
    ("geohash", StringType()),
    ("booking_id", StringType()),
    ("driver_id", StringType()),
)
MESSAGE_ROW = _schema(("timestamp", TimestampType()), ("key", StringType()), ("value", StringType()))
WEATHER_OUTPUT = ["start_ts", "end_ts", "condition", "dew_point", "humidity", "temperature", "wind_speed"]


def replay(spark: SparkSession, sources: Sequence[TopicSource]) -> DataFrame:
    """The records of one or more topic sources as one stream."""
    streams = [read_topic(spark, s, streaming=True) for s in sources]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def finish(query: StreamingQuery) -> None:
    """Wait for an available-now query to consume its input; re-raise its failure if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _store(folder: str, name: str) -> Target:
    return Target(name=name, format="parquet", path=f"{folder}/{name}")


def run_congestion_stream(spark: SparkSession, sources: Sequence[TopicSource], scope: str = "window") -> DataFrame:
    """Replay trip records through the congestion job; return its keyed table (or, in batch scope, every partial row)."""
    folder = run_folder(spark, f"congestion_stream_{scope}")
    if scope == "batch":
        rows = _store(folder, "partials")
        sinks = [lambda df, batch_id: write_batch_rows(df, rows, batch_id)]
    else:
        table = _store(folder, "table")
        sinks = jobs.report_sinks(jobs.CONGESTION_KEY, index=_store(folder, "index"), table=table)
    q = jobs.congestion_stream(replay(spark, sources), sinks, f"{folder}/checkpoint", scope=scope, available_now=True)
    finish(q)
    if scope == "batch":
        return read_batches(spark, rows, CONGESTION_ROW)
    return read_latest(spark, table, jobs.CONGESTION_KEY, CONGESTION_ROW)


def run_surge_stream(spark: SparkSession, sources: Sequence[TopicSource], scope: str = "window") -> DataFrame:
    """Replay surge records through the surge job; return its keyed table (or, in batch scope, every partial row)."""
    folder = run_folder(spark, f"surge_stream_{scope}")
    if scope == "batch":
        rows = _store(folder, "partials")
        sinks = [lambda df, batch_id: write_batch_rows(df, rows, batch_id)]
    else:
        table = _store(folder, "table")
        sinks = jobs.report_sinks(jobs.SURGE_KEY, index=_store(folder, "index"), table=table)
    q = jobs.surge_stream(replay(spark, sources), sinks, f"{folder}/checkpoint", scope=scope, available_now=True)
    finish(q)
    if scope == "batch":
        return read_batches(spark, rows, SURGE_ROW)
    return read_latest(spark, table, jobs.SURGE_KEY, SURGE_ROW)


def run_matched_surge_stream(
    spark: SparkSession, booking_sources: Sequence[TopicSource], ping_sources: Sequence[TopicSource]
) -> DataFrame:
    """Replay requests and pings through the matched surge job; return its keyed table."""
    folder = run_folder(spark, "matched_surge_stream")
    table = _store(folder, "table")
    sinks = jobs.report_sinks(jobs.SURGE_KEY, index=_store(folder, "index"), table=table)
    q = jobs.matched_surge_stream(
        replay(spark, booking_sources), replay(spark, ping_sources), sinks, f"{folder}/checkpoint", available_now=True
    )
    finish(q)
    return read_latest(spark, table, jobs.SURGE_KEY, SURGE_ROW)


def weather_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the weather topic through the weather job and return the weather table it upserted."""
    folder = run_folder(spark, "weather_stream")
    table = _store(folder, "table")
    sinks = jobs.report_sinks(jobs.RECORD_KEY, table=table)
    records = replay(spark, [tables.topic_source(tables_dir, tables.WEATHER_TOPIC)])
    finish(jobs.weather_stream(records, sinks, f"{folder}/checkpoint", available_now=True))
    return read_latest(spark, table, jobs.RECORD_KEY, WEATHER_ROW).select(*WEATHER_OUTPUT)


def request_driver_match_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the request and ping topics through the streaming interval join; return every pair."""
    folder = run_folder(spark, "request_driver_match_stream")
    pairs = _store(folder, "pairs")
    sinks = [lambda df, batch_id: write_batch_rows(df, pairs, batch_id)]
    q = jobs.request_driver_match_stream(
        replay(spark, [tables.topic_source(tables_dir, tables.BOOKING_TOPIC)]),
        replay(spark, [tables.topic_source(tables_dir, tables.PING_TOPIC)]),
        sinks,
        f"{folder}/checkpoint",
        available_now=True,
    )
    finish(q)
    return read_batches(spark, pairs, PAIR_ROW).drop("batch_id")


def publish_surge_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay requests and pings, publish a surge message for each request and driver nearby, and return all messages."""
    folder = run_folder(spark, "publish_surge_pairs")
    topic = TopicTarget("surge", path=f"{folder}/surge")
    q = jobs.surge_pair_publisher(
        replay(spark, [tables.topic_source(tables_dir, tables.BOOKING_TOPIC)]),
        replay(spark, [tables.topic_source(tables_dir, tables.PING_TOPIC)]),
        [lambda df, batch_id: publish_batch(df, topic, batch_id)],
        f"{folder}/checkpoint",
        available_now=True,
    )
    finish(q)
    return read_batches(spark, _store(folder, "surge"), MESSAGE_ROW).drop("batch_id")


def congestion_stream_batch_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Congestion summed inside each micro-batch of a trip topic replay: partial rows with their batch id."""
    return run_congestion_stream(spark, [tables.topic_source(tables_dir, tables.TRIP_TOPIC)], scope="batch")


def surge_stream_batch_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surge counted inside each micro-batch of a surge topic replay: partial rows with their batch id."""
    return run_surge_stream(spark, [tables.topic_source(tables_dir, tables.SURGE_TOPIC)], scope="batch")


def with_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip, request and ping records that a 5-second lateness bound on record time keeps.

    Each topic is replayed as a stream with the bound declared on its record
    time; a streaming de-duplication on the record's topic position applies
    it, dropping records that arrive after the bound has passed them and
    evicting its state as the bound advances. Returns ``topic, partition,
    offset, timestamp`` of every kept record.
    """
    folder = run_folder(spark, "with_lateness")
    streams = []
    for name in (tables.TRIP_TOPIC, tables.BOOKING_TOPIC, tables.PING_TOPIC):
        records = replay(spark, [tables.topic_source(tables_dir, name)])
        bounded = lateness_bound(records, "timestamp", jobs.LATENESS)
        streams.append(
            bounded.dropDuplicates(["partition", "offset", "timestamp"]).select(
                F.lit(name).alias("topic"), "partition", "offset", "timestamp"
            )
        )
    schema = _schema(
        ("topic", StringType()), ("partition", IntegerType()), ("offset", LongType()), ("timestamp", TimestampType())
    )
    kept = None
    for i, stream in enumerate(streams):
        sink = _store(folder, f"kept_{i}")
        q = run_batches(
            stream,
            [lambda df, batch_id, sink=sink: write_batch_rows(df, sink, batch_id)],
            f"{folder}/checkpoint_{i}",
            available_now=True,
            idle_batches=False,
        )
        finish(q)
        part = read_batches(spark, sink, schema).drop("batch_id")
        kept = part if kept is None else kept.unionByName(part)
    return kept


def write_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drive trip, surge and weather replays through the micro-batch writer with two sinks each.

    Every micro-batch is summarised (record count, first and last record
    time) and written to two keyed stores; the result is one store read
    back: ``topic, batch_id, records, first_ts, last_ts``.
    """
    folder = run_folder(spark, "write_batches")
    summary_schema = _schema(
        ("topic", StringType()), ("records", LongType()), ("first_ts", TimestampType()), ("last_ts", TimestampType())
    )
    out = None
    for name in (tables.TRIP_TOPIC, tables.SURGE_TOPIC, tables.WEATHER_TOPIC):
        primary, copy = _store(folder, f"{name}_primary"), _store(folder, f"{name}_copy")

        def summarise(batch: DataFrame, batch_id: int, name: str = name) -> DataFrame:
            return batch.agg(
                F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
            ).select(F.lit(name).alias("topic"), "records", "first_ts", "last_ts")

        sinks = [
            lambda df, batch_id, t=primary: write_batch_rows(df, t, batch_id),
            lambda df, batch_id, t=copy: write_batch_rows(df, t, batch_id),
        ]
        records = replay(spark, [tables.topic_source(tables_dir, name)])
        finish(run_batches(records, sinks, f"{folder}/{name}_checkpoint", transform=summarise, available_now=True))
        part = read_batches(spark, primary, summary_schema).select(
            "topic", "batch_id", "records", "first_ts", "last_ts"
        )
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB): replays that close every bucket equal the batch jobs.

WEATHER_STREAM_SQL = f"""
SELECT start_ts, end_ts, condition, dew_point, humidity, temperature, wind_speed
FROM ({records.HOURLY_WEATHER_SQL})"""

REQUEST_DRIVER_MATCH_STREAM_SQL = reports.MATCH_REQUESTS_TO_DRIVERS_SQL

PUBLISH_SURGE_PAIRS_SQL = f"""
SELECT "timestamp", coalesce(booking_id, '') AS key,
       '{{"BOOKING_GEOHASH":"' || geohash || '"' || coalesce(',"BOOKING_ID":"' || booking_id || '"', '')
       || coalesce(',"DRIVER_ID":"' || driver_id || '"', '') || '}}' AS value
FROM ({reports.MATCH_REQUESTS_TO_DRIVERS_SQL})"""
