"""Weather hours, surge pairs and ping candidates with values worked out by hand."""

from __future__ import annotations

from ridepulse.operators.derive import ping_candidates
from ridepulse.operators.trips import TRIP_COLUMNS
from ridepulse.plans import records as plans

from tests.helpers import at, records


def test_weather_gets_the_hour_it_arrived_in(spark, scratch):
    report = {"start_epoch": 7, "end_epoch": 8, "condition": "Clear", "dew_point": 1.5, "humidity": 40, "temperature": -9999.0}
    records(spark, [(3599.999999, report), (3600, report), (7300, "{bad")], "weather").write.parquet(f"{scratch}/weather_topic.parquet")
    found = plans.hourly_weather(spark, scratch).orderBy("offset").collect()
    values = ("Clear", 1.5, 40.0, -9999.0, None)
    assert [tuple(r) for r in found] == [
        (0, 0, 0, 3_600_000, *values),
        (0, 1, 3_600_000, 7_200_000, *values),
        (0, 2, 7_200_000, 10_800_000, *[None] * 5),
    ]


def test_surge_pairs_keep_their_text(spark, scratch):
    pairs = [(1, {"BOOKING_GEOHASH": "DR5", "BOOKING_ID": "B1", "DRIVER_ID": " d"}), (2, {"BOOKING_ID": ""}), (3, None)]
    records(spark, pairs, "surge").write.parquet(f"{scratch}/surge_topic.parquet")
    found = plans.flatten_surge_pairs(spark, scratch).orderBy("offset").collect()
    assert [tuple(r) for r in found] == [(0, 0, at(1), "DR5", "B1", " d"), (0, 1, at(2), None, "", None), (0, 2, at(3), None, None, None)]


def test_three_pings_per_trip(spark):
    trip = {"pickup_epoch": 10, "dropoff_epoch": 20, "pickup_latitude": 57.64911, "pickup_longitude": 10.40744, "dropoff_latitude": 95.0, "dropoff_longitude": 2.0}
    table = spark.createDataFrame([tuple(trip.get(c) for c in TRIP_COLUMNS)], ", ".join(f"{c} {'long' if c.endswith('epoch') else 'double'}" for c in TRIP_COLUMNS))
    found = ping_candidates(table).orderBy("branch").collect()
    assert [tuple(r) for r in found] == [(0, 10, 57.64911, 10.40744, "u4pruy"), (1, 20, 95.0, 2.0, None), (2, 10, 95.0, 2.0, None)]
