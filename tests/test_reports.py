from __future__ import annotations

import random

from pyspark.sql import functions as F

from ridepulse.functions.cells import geohash
from ridepulse.functions.timebuckets import record_seconds
from ridepulse.operators.matching import match_requests_to_drivers
from ridepulse.operators.metrics import congestion, surge
from ridepulse.operators.trips import filter_valid_trips, flatten_trips
from ridepulse.sources.schemas import TRIP_SCHEMA
from ridepulse.sources.topics import decode_messages

from tests.helpers import at, records

X = (40.758, -73.9855)
Y = (40.6413, -73.7781)


def _trip(pickup, dropoff, duration_ms, distance):
    return {
        "pickup_epoch": 1_000_000,
        "dropoff_epoch": 1_000_000 + duration_ms,
        "pickup_latitude": pickup[0],
        "pickup_longitude": pickup[1],
        "dropoff_latitude": dropoff[0],
        "dropoff_longitude": dropoff[1],
        "trip_distance": distance,
    }


def test_congestion_golden(spark):
    recs = records(
        spark,
        [
            (100, _trip(Y, X, 1_800_000, 2.5)),
            (104, _trip(Y, X, 900_000, 1.5)),
            (105, _trip(Y, X, 3_600_000, 10.0)),
            (101, _trip(Y, X, 0, 1.0)),
            (101, _trip((0.0, 0.0), X, 60_000, 1.0)),
            (101, _trip(Y, (0.0, 0.0), 60_000, 1.0)),
            (101, _trip(Y, (0.0, -73.9855), 1_800_000, 3.0)),
            (101, _trip(Y, (None, -73.9855), 1_800_000, 1.0)),
        ],
    )
    trips = filter_valid_trips(flatten_trips(decode_messages(recs, TRIP_SCHEMA)))
    trips = trips.withColumn("dropoff_geohash", geohash("dropoff_latitude", "dropoff_longitude"))
    got = {tuple(r) for r in congestion(trips, record_seconds("timestamp"), 5).collect()}
    assert got == {
        (105000, "dr5ru7", 4.0, 0.75),
        (110000, "dr5ru7", 10.0, 1.0),
        (105000, "d252h2", 3.0, 0.5),
        (105000, None, 1.0, 0.5),
    }


def _events(spark, rows, id_col):
    return spark.createDataFrame(
        [(at(t), cell, i) for t, cell, i in rows], f"timestamp timestamp, cell string, {id_col} string"
    )


def test_matching_and_surge_golden(spark):
    requests = _events(spark, [(105, "g", "B1"), (106, "g", "B2"), (107, "h", "B3")], "booking_id")
    pings = _events(spark, [(100, "g", "D1"), (105, "g", "D2"), (107, "g", "D3")], "driver_id")
    pairs = match_requests_to_drivers(requests, pings, 5, request_cell="cell", ping_cell="cell")
    assert sorted((r.booking_id, r.driver_id) for r in pairs.collect()) == [("B1", "D1"), ("B1", "D2"), ("B2", "D2")]
    assert [tuple(r) for r in surge(pairs, record_seconds("timestamp"), 10).collect()] == [(110000, "g", 2, 2)]


def test_binned_join_equals_plain_join(spark):
    # Random request and ping times (made up for the test), many on bin edges, with repeats.
    rnd = random.Random(7)
    times = [rnd.choice([rnd.uniform(0, 60), float(rnd.randrange(0, 60, 5))]) for _ in range(400)]
    reqs = [(t, rnd.choice("ab"), f"B{i}") for i, t in enumerate(times[:200])]
    reqs += reqs[:10]
    pings = [(t, rnd.choice("ab"), f"D{i % 17}") for i, t in enumerate(times[200:])]
    requests, ping_df = _events(spark, reqs, "booking_id"), _events(spark, pings, "driver_id")
    got = sorted(tuple(r) for r in match_requests_to_drivers(requests, ping_df, 5, request_cell="cell", ping_cell="cell").collect())
    plain = requests.alias("r").join(
        ping_df.alias("p"),
        (F.col("r.cell") == F.col("p.cell"))
        & (F.col("p.timestamp") <= F.col("r.timestamp"))
        & (F.col("r.timestamp") <= F.col("p.timestamp") + F.expr("INTERVAL 5 SECONDS")),
    ).select("r.timestamp", "r.cell", "r.booking_id", "p.driver_id")
    assert got == sorted(tuple(r) for r in plain.collect())
    assert len(got) > 50


def test_surge_counts_null_ids_as_nothing(spark):
    pairs = spark.createDataFrame(
        [(at(1), None, None, None), (at(2), None, "B1", None), (at(3), "g", "B1", "D1"), (at(4), "g", "B1", "D1")],
        "timestamp timestamp, geohash string, booking_id string, driver_id string",
    )
    got = {tuple(r) for r in surge(pairs, record_seconds("timestamp"), 10).collect()}
    assert got == {(10000, None, 1, 0), (10000, "g", 1, 1)}
