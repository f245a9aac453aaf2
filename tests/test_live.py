"""Live reports under one watch, and replays that follow the triggers of a live job."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ridepulse.plans import live, tables
from ridepulse.streaming import jobs
from ridepulse.streaming.replay import trigger_steps
from ridepulse.streaming.together import run_together

from tests.helpers import records

TRIP = {
    "pickup_epoch": 0, "dropoff_epoch": 3_600_000, "pickup_latitude": 1.0, "pickup_longitude": 1.0,
    "dropoff_latitude": 1.0, "dropoff_longitude": 1.0, "trip_distance": 1.0,
}


def pair(number):
    return {"BOOKING_GEOHASH": "g", "BOOKING_ID": f"B{number}", "DRIVER_ID": "D1"}


def by_trigger(spark, rows, topic):
    """Records of one topic from ``(trigger, seconds, payload)``."""
    found = records(spark, [(seconds, payload) for _, seconds, payload in rows], topic)
    number = F.element_at(F.array(*[F.lit(trigger) for trigger, _, _ in rows]), F.col("offset").cast("int") + 1)
    return found.withColumn("batch_id", number.cast("long"))


def reported(spark, steps, folder):
    for source in steps:
        live.run_reports(spark, source, folder)
    rows = live.delivered(spark, folder, list(steps[0]), live.DELIVERED).collect()
    return sorted((r.report, r.reporting_ts, r.total_distance, r.num_requests) for r in rows)


def test_records_count_until_their_bucket_was_reported(spark, scratch):
    trips = [
        (0, 101, TRIP), (0, 107, "{bad"),  # bound for trigger 1: 102, so the bucket up to 105 is open
        (1, 102, TRIP), (1, 111, TRIP),  # bound for trigger 2: 106
        (2, 104, TRIP), (2, 106, TRIP),  # too late; in time
        (4, 300, {**TRIP, "dropoff_epoch": -1}),  # not valid, but moves the bound to 295
        (5, 112, TRIP), (5, 294, TRIP), (5, 296, TRIP),
    ]
    pairs = [(0, 101, pair(1)), (0, 116, pair(2)), (1, 109, pair(3)), (2, 109, pair(4)), (5, 300, None), (5, 119, pair(5))]
    stored = {"congestion": by_trigger(spark, trips, "trips"), "surge": by_trigger(spark, pairs, "surge")}
    steps = [trigger_steps(spark, found, scratch, report, [0, 1, 2, 4, 5]) for report, found in stored.items()]
    steps = [dict(zip(stored, step, strict=True)) for step in zip(*steps, strict=True)]
    expected = [
        ("congestion", 105_000, 2.0, None), ("congestion", 110_000, 1.0, None), ("congestion", 115_000, 1.0, None),
        ("congestion", 300_000, 1.0, None),
        ("surge", 110_000, None, 1), ("surge", 120_000, None, 2), ("surge", 310_000, None, 0),
    ]
    assert reported(spark, steps, f"{scratch}/once") == expected
    reported(spark, steps[:3], f"{scratch}/stopped")
    assert reported(spark, steps, f"{scratch}/stopped") == expected


def test_open_buckets_of_a_small_replay_are_kept_in_one_part(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(live, "run_folder", lambda spark, name: scratch)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert live.replay_reports(spark, small_dir).count()
    for report in live.TOPICS:
        assert [name for name in os.listdir(f"{scratch}/{report}/checkpoint/state/0") if name.isdigit()] == ["0"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before > "1"


def test_one_failing_report_stops_the_others(spark, small_dir, scratch):
    started = []

    def fail(rows, batch_id):
        time.sleep(1)
        raise ValueError("the table is full")

    def start(job, topic, sink):
        stream = spark.readStream.schema(records(spark, []).schema).parquet(tables.table_path(small_dir, topic)[:-1] + "[t]")
        started.append(job(stream, [sink], f"{scratch}/{topic}"))
        return started[-1]

    def keep(rows, batch_id):
        rows.count()

    starts = [
        lambda: start(jobs.congestion_stream, tables.TRIP_TOPIC, keep),
        lambda: start(jobs.surge_stream, tables.SURGE_TOPIC, keep),
        lambda: start(jobs.weather_stream, tables.WEATHER_TOPIC, fail),
    ]
    with pytest.raises(StreamingQueryException, match="the table is full"):
        run_together(spark, starts)
    assert len(started) == 3 and not any(query.isActive for query in started)


def test_a_report_that_cannot_start_stops_those_before_it(spark, small_dir, scratch):
    stream = spark.readStream.schema(records(spark, []).schema).parquet(tables.table_path(small_dir, tables.TRIP_TOPIC)[:-1] + "[t]")
    first = []

    def start():
        first.append(jobs.weather_stream(stream, [lambda rows, batch_id: None], f"{scratch}/first"))
        return first[0]

    with pytest.raises(ZeroDivisionError):
        run_together(spark, [start, lambda: 1 // 0])
    assert not first[0].isActive
