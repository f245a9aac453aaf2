from __future__ import annotations

from pyspark.sql import functions as F

from ridepulse.functions.parsing import text_to_double
from ridepulse.operators.trips import normalize_trips
from ridepulse.operators.weather import normalize_weather


def test_text_to_double(spark):
    cases = [
        ("1.1", 1.1),
        (" 2.4 ", 2.4),
        ("1e3", 1000.0),
        ("-12.5", -12.5),
        ("-9999", -9999.0),
        ("98765.43", 98765.43),
        ("N/A", None),
        ("Calm", None),
        ("-", None),
        ("1,5", None),
        ("1d", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(text_to_double(F.col("t"))).collect()]
    assert got == [v for _, v in cases]


WEATHER_CASES = [
    # (time_est, tz, start_epoch)
    ("12:51 AM", "UTC", 1451606400000),
    ("1:51 AM", "UTC", 1451610000000),
    ("12:51 PM", "UTC", 1451649600000),
    ("11:51 pm", "UTC", 1451689200000),
    ("1:51 AM", "America/New_York", 1451628000000),
    ("1:51  AM", "UTC", 1451653200000),  # empty suffix between two spaces: afternoon
    ("noon", "UTC", None),
    ("1:51AM", "UTC", None),
    (None, "UTC", None),
    ("13:10 PM", "UTC", None),
]


def test_normalize_weather_hours(spark):
    for text, tz, expected in WEATHER_CASES:
        raw = spark.createDataFrame(
            [("2016-01-01", text, "-9999", "20.1", "N/A", "Calm", "Clear")],
            "date string, time_est string, temperature_f string, dew_point_f string, humidity string, "
            "wind_speed_mph string, conditions string",
        )
        row = normalize_weather(raw, tz).first()
        assert row.start_epoch == expected, (text, tz)
        assert row.end_epoch == (None if expected is None else expected + 3599999)
        assert row.temperature == -9999.0 and row.dew_point == 20.1
        assert row.humidity is None and row.wind_speed is None and row.condition == "Clear"


def test_normalize_trips_times(spark):
    cols = (
        "tpep_pickup_datetime string, tpep_dropoff_datetime string, pickup_latitude string, pickup_longitude string, "
        "dropoff_latitude string, dropoff_longitude string, trip_distance string, fare_amount string, total_amount string"
    )
    texts = [
        ("2026-03-02 05:07:09", 1772428029000),
        ("2026-03-02 5:07:09", None),
        ("2026-03-02T05:07:09", None),
        (" 2026-03-02 05:07:09", None),
        ("03/02/2026 05:07", None),
        ("2026-03-02", None),
        ("2026-02-30 05:07:09", None),
        (None, None),
    ]
    raw = spark.createDataFrame([(t, t, "40.1", "-79.9", "0", "0", " 2.4 ", "1e3", "x") for t, _ in texts], cols)
    rows = normalize_trips(raw).collect()
    assert [r.pickup_epoch for r in rows] == [e for _, e in texts]
    assert all(r.trip_distance == 2.4 and r.fare_amount == 1000.0 and r.total_amount is None for r in rows)
    assert len(rows) == len(texts)
