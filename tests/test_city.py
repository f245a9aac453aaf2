"""Medians, hourly reports and unmet demand on small rows made up here."""

from __future__ import annotations

import csv
import random
import statistics

from pyspark.sql import functions as F

from ridepulse.operators.matching import with_served
from ridepulse.operators.medians import exact_medians
from ridepulse.plans import city

from tests.helpers import records

NAN = float("nan")
HERE = {"booking_latitude": 1.0, "booking_longitude": 1.0}
DRIVER = {"driver_latitude": 1.0, "driver_longitude": 1.0}


def test_medians_are_exact(spark):
    draw = random.Random(4)
    groups = {k: [draw.choice([draw.randrange(9), draw.uniform(-50, 50)]) for _ in range(draw.randrange(1, 40))] for k in range(60)}
    rows = [(key, float(value)) for key, values in groups.items() for value in values] + [(1, None), (99, None)]
    for step in (0.1, 7.0, 1000.0):
        found = exact_medians(spark.createDataFrame(rows, "k int, v double"), "k", F.col("v"), step)
        assert {r.k: r.median for r in found.collect()} == {key: statistics.median(map(float, values)) for key, values in groups.items()}


def test_medians_with_null_groups_and_nan(spark):
    rows = [((None, "b"), 1.0), ((None, "b"), 2.0), (("a", None), 1.0), (("a", None), NAN), (("a", None), NAN), (("a", "b"), 3.0), (("a", "b"), NAN)]
    table = spark.createDataFrame(rows, "pair struct<x: string, y: string>, v double")
    assert {tuple(r.pair): str(r.median) for r in exact_medians(table, "pair", F.col("v"), 1.0).collect()} == {(None, "b"): "1.5", ("a", None): "nan", ("a", "b"): "nan"}


def stored(spark, folder, **topics):
    for name, payloads in topics.items():
        records(spark, payloads, name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_hour_of_a_city(spark, scratch):
    trip = {"pickup_epoch": 0, "dropoff_epoch": 1_800_000, "pickup_latitude": 2.0, "pickup_longitude": 2.0, "dropoff_latitude": 1.0, "dropoff_longitude": 1.0, "trip_distance": 6.0}
    folder = stored(
        spark,
        scratch,
        trip_topic=[(10, trip), (20, trip), (20, {**trip, "dropoff_epoch": 0}), (3600, {**trip, "dropoff_latitude": 95.0})],
        booking_topic=[(30, {"booking_id": "B1", **HERE}), (40, {"booking_id": "B1", **HERE}), (41, {"booking_id": "b1", **HERE}), (42, "{bad")],
        ping_topic=[(50, {"driver_id": "D1", "driver_available": 1, **DRIVER}), (51, {"driver_id": "D2", "driver_available": 0, **DRIVER}), (7200, {"driver_id": "D2", "driver_available": 0, **DRIVER})],
    )
    found = {(r.start_ts, r.geohash is None): tuple(r)[2:] for r in city.hourly_city_report(spark, folder).collect()}
    assert found == {
        (0, False): (2, 12.0, 1.0, 12.0, 2, 1, 2.0),
        (0, True): (0, None, None, None, 0, 0, None),
        (3_600_000, True): (1, 6.0, 0.5, 12.0, 0, 0, None),
        (7_200_000, False): (0, None, None, None, 0, 0, None),
    }


def test_requests_without_a_driver(spark, scratch):
    folder = stored(
        spark,
        scratch,
        booking_topic=[(3600, {"booking_id": "B1", **HERE}), (3610, {"booking_id": "B2", **HERE}), (3700, {"booking_id": "B1", **HERE}), (3700, {"booking_id": "B3"}), (3700, HERE)],
        ping_topic=[(3595, {"driver_id": "D1", **DRIVER}), (3611, {"driver_id": "D1", **DRIVER})],
    )
    found = {(r.start_ts, r.geohash is None): (r.num_requests, r.num_unserved) for r in city.unmet_demand(spark, folder).collect()}
    assert found == {(3_600_000, False): (2, 1), (3_600_000, True): (1, 1)}


def test_served_equals_looking_at_every_ping(spark):
    draw = random.Random(8)
    requests, pings = ([(draw.randrange(300), draw.choice("ab")) for _ in range(80)] for _ in range(2))
    found = with_served(spark.createDataFrame(requests, "t long, geohash string"), spark.createDataFrame(pings, "t long, geohash string"), 5)
    expected = [(t, cell, any(cell == c and 0 <= t - p <= 5 for p, c in pings)) for t, cell in requests]
    assert sorted((r.t, r.geohash, r.served) for r in found.collect()) == sorted(expected)


def test_weather_beside_traffic(spark, scratch):
    trip = ["2016-01-01 01:10:00", "2016-01-01 01:40:00", "1", "1", "1", "1", "3.5", "9", "9"]
    header = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude", "trip_distance", "fare_amount", "total_amount", "note"]
    weather = ["2016-01-01", "1:51 AM", "30", "20", "50", "Calm", "Light rain,\nthen \"snow\""]
    files = {
        "trips.csv": [header, [*trip, "a\nb"], [*trip, ""], ["2016-01-01 03:10:00", "2016-01-01 03:40:00", *trip[2:], ""]],
        "weather.csv": [["date", "TimeEST", "TemperatureF", "Dew PointF", "Humidity", "Wind SpeedMPH", "Conditions"], weather, weather, ["2016-01-01", "2:51 AM", "", "20", "50", "3", "Clear"]],
    }
    for name, rows in files.items():
        with open(f"{scratch}/{name}", "w", newline="") as file:
            csv.writer(file).writerows(rows)
    found = city.weather_and_traffic(spark, f"{scratch}/trips.csv", f"{scratch}/weather.csv").orderBy("start_epoch").collect()
    hour = 1_451_606_400_000 + 3_600_000
    assert [tuple(r) for r in found] == [
        (hour, 30.0, 20.0, 50.0, None, 'Light rain,\nthen "snow"', 2, 7.0, 1.0),
        (hour + 3_600_000, None, 20.0, 50.0, 3.0, "Clear", 0, None, None),
        (hour + 7_200_000, None, None, None, None, None, 1, 3.5, 0.5),
    ]
