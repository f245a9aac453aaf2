"""The live reports as one job, and replays of what such a job would have reported."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.plans import tables
from ridepulse.plans.reports import CONGESTION_BY_RECORD_TIME_SQL, SURGE_BY_RECORD_TIME_SQL
from ridepulse.plans.records import HOURLY_WEATHER_SQL
from ridepulse.plans.scratch import run_folder
from ridepulse.plans.streams import CONGESTION_ROW, SURGE_ROW, WEATHER_ROW
from ridepulse.sinks.keyed import Target, read_latest
from ridepulse.sources.topics import TopicSource, fail_on_gaps, read_topic
from ridepulse.streaming import jobs
from ridepulse.streaming.batches import meanwhile
from ridepulse.streaming.replay import closing_step, trigger_steps
from ridepulse.streaming.together import run_together

REPORTS = {
    "congestion": (jobs.CONGESTION_KEY, CONGESTION_ROW),
    "surge": (jobs.SURGE_KEY, SURGE_ROW),
    "weather": (jobs.RECORD_KEY, WEATHER_ROW),
}
"""Each report's key and columns."""
JOBS = {"congestion": jobs.congestion_stream, "surge": jobs.surge_stream, "weather": jobs.weather_stream}
INDEXED = ["congestion", "surge"]
TOPICS = {"congestion": "trips", "surge": "surge"}
"""The topics whose replay gives each report."""
PART_RECORDS = 500_000
"""Replayed records for each part in which a report keeps its open buckets."""

DELIVERED = {
    "reporting_ts": "bigint",
    "geohash": "string",
    "total_distance": "double",
    "total_duration": "double",
    "num_requests": "bigint",
    "num_drivers": "bigint",
}
WEATHER_VALUES = {"condition": "string", "dew_point": "double", "humidity": "double", "temperature": "double", "wind_speed": "double"}


def stores(folder: str, report: str) -> dict[str, Target]:
    """A report's keyed table and, for reports by cell, its search index."""
    kinds = ["table", "index"] if report in INDEXED else ["table"]
    return {kind: Target(report, path=f"{folder}/{report}/{kind}") for kind in kinds}


def run_reports(spark: SparkSession, sources: Mapping[str, TopicSource], folder: str, *, live: bool = False, parts: int | None = None) -> None:
    """Run reports together, each on its topic, from its own checkpoint in ``folder`` into its stores there.

    With ``live`` they run until one fails or is stopped, congestion and surge
    every 30 seconds and weather every 60; otherwise they read what is there and
    end. If one report fails, the others are stopped and its error is raised.
    Open buckets are kept in ``parts`` parts, or as many as the session's
    shuffles have. Every micro-batch writes each part anew.
    """
    split = {"spark.sql.shuffle.partitions": str(parts)} if parts else {}

    def start(report: str, source: TopicSource):
        records = read_topic(spark, source, streaming=True, fail_on_data_loss=source.is_kafka)
        sinks = jobs.report_sinks(REPORTS[report][0], **stores(folder, report))
        with meanwhile(spark, split):
            return JOBS[report](records, sinks, f"{folder}/{report}/checkpoint", available_now=not live)

    run_together(spark, [partial(start, report, source) for report, source in sources.items()])


def delivered(spark: SparkSession, folder: str, reports: list[str], columns: Mapping[str, str]) -> DataFrame:
    """What ``reports`` wrote to their tables, in one table with a ``report`` column; columns that a report lacks are NULL."""
    found = None
    for report in reports:
        key, schema = REPORTS[report]
        rows = read_latest(spark, stores(folder, report)["table"], key, schema)
        rows = rows.withColumnsRenamed({"dropoff_geohash": "geohash", "end_ts": "reporting_ts"})
        values = [(F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name) for name, kind in columns.items()]
        part = rows.select(F.lit(report).alias("report"), *values)
        found = part if found is None else found.union(part)
    return found


def live_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the congestion, surge and weather reports at the same time over the stored topics and return all their rows.

    Every topic is read in one go, so nothing is late; then a closing record
    ends the buckets that are still open. The job fails as a whole if one of the
    reports does.
    """
    folder = run_folder(spark, "live_reports")
    topics = {"congestion": tables.TRIP_TOPIC, "surge": tables.SURGE_TOPIC, "weather": tables.WEATHER_TOPIC}
    sources = {report: tables.topic_source(tables_dir, topic) for report, topic in topics.items()}
    for report, source in sources.items():
        fail_on_gaps(tables.topic_records(spark, tables_dir, topics[report]), source)
    run_reports(spark, sources, folder)
    closing = {report: closing_step(spark, tables.topic_records(spark, tables_dir, topics[report]), folder, topics[report]) for report in INDEXED}
    run_reports(spark, closing, folder)
    return delivered(spark, folder, list(topics), DELIVERED | WEATHER_VALUES)


def replay_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Congestion and surge as live jobs would have reported them, trigger by trigger.

    ``replay_topic`` names the trigger that read each record. Every bucket is
    reported once, when the lateness bound has passed its end; records that a
    trigger read after that are dropped.
    """
    folder = run_folder(spark, "replay_reports")
    stored = spark.read.parquet(tables.table_path(tables_dir, "replay_topic"))
    sizes = {r.batch_id: r["count"] for r in stored.groupBy("batch_id").count().orderBy("batch_id").collect()}
    triggers = list(sizes)
    parts = min(sum(sizes.values()) // PART_RECORDS + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    steps = {report: trigger_steps(spark, stored.filter(F.col("topic") == topic), folder, topic, triggers) for report, topic in TOPICS.items()}
    for step in zip(*steps.values(), strict=True):
        run_reports(spark, dict(zip(steps, step, strict=True)), folder, parts=parts)
    return delivered(spark, folder, list(steps), DELIVERED)


# Reference SQL (DuckDB): read in one go with every bucket closed, the live reports equal the batch reports.

LIVE_REPORTS_SQL = f"""
SELECT 'congestion' AS report, reporting_ts, dropoff_geohash AS geohash, total_distance, total_duration,
       NULL::BIGINT AS num_requests, NULL::BIGINT AS num_drivers,
       NULL AS condition, NULL::DOUBLE AS dew_point, NULL::DOUBLE AS humidity, NULL::DOUBLE AS temperature, NULL::DOUBLE AS wind_speed
FROM ({CONGESTION_BY_RECORD_TIME_SQL})
UNION ALL
SELECT 'surge', reporting_ts, geohash, NULL, NULL, num_requests, num_drivers, NULL, NULL, NULL, NULL, NULL
FROM ({SURGE_BY_RECORD_TIME_SQL})
UNION ALL
SELECT 'weather', end_ts, NULL, NULL, NULL, NULL, NULL, condition, dew_point, humidity, temperature, wind_speed
FROM ({HOURLY_WEATHER_SQL})"""
