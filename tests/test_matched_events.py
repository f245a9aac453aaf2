"""Counting matched requests and pings without pairs gives what the pairs give; parsing and sums at their limits."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ridepulse.functions.parsing import local_datetime_to_epoch_ms
from ridepulse.functions.timebuckets import epoch_ms_seconds
from ridepulse.operators import congestion, match_by_epoch_ms, matched_events, surge


def test_events_count_like_pairs(spark):
    draw = random.Random(4)
    edges = [0, 4999, 5000, 5001, 9999, 10000, 10001, None]

    def rows(prefix):
        times = edges + [draw.randrange(60_000) for _ in range(60)]
        return [(draw.choice([None, f"{prefix}{k % 9}"]), t, draw.choice(["g", "h", None])) for k, t in enumerate(times)]

    requests = spark.createDataFrame(rows("B"), "booking_id string, booking_time_epoch long, booking_geohash string")
    pings = spark.createDataFrame(rows("D"), "driver_id string, driver_last_ping long, driver_geohash string")
    pairs = surge(match_by_epoch_ms(requests, pings), epoch_ms_seconds("booking_time_epoch"))
    events = matched_events(requests.toDF("booking_id", "t", "geohash"), pings.toDF("driver_id", "t", "geohash"), 5000, 1000)
    assert sorted(surge(events, F.col("seconds")).collect()) == sorted(pairs.collect())


def test_times_parse_strictly(spark):
    texts = spark.createDataFrame([("2016-01-01 05:07:60",), ("2016-01-01 05:07:59\n",), ("2016-01-01 05:07:59",)], "t string")
    assert [r[0] for r in texts.select(local_datetime_to_epoch_ms("t")).collect()] == [None, None, 1451624879000]


def test_extreme_epochs_do_not_overflow(spark):
    most = 2**63 - 1
    trips = spark.createDataFrame([(0, most, 1.0, "g"), (0, most, 1.0, "g")], "pickup_epoch long, dropoff_epoch long, trip_distance double, dropoff_geohash string")
    assert congestion(trips, F.lit(1)).first().total_duration == 2.0 * most / 3_600_000
