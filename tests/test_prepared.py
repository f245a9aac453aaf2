from __future__ import annotations

import json
import os

import pytest

from ridepulse.operators.trips import rejected_trips
from ridepulse.plans import prepared, streams
from ridepulse.sources.schemas import TRIP_CSV_COLUMNS
from ridepulse.sources.topics import DataLossError

from tests.helpers import records


def test_prepare_from_csv_files(spark, scratch):
    """Made-up files with a doubled quote and a line break in a field, and the weather service's column names."""
    trips, weather, out = f"{scratch}/trips.csv", f"{scratch}/weather.csv", f"{scratch}/out"
    with open(trips, "w") as f:
        f.write("vendor," + ",".join(TRIP_CSV_COLUMNS) + "\n")
        f.write('"a ""b"", c",2026-03-02 05:00:00,2026-03-02 05:10:00,40.7,-73.9,40.8,-73.8,2.5,10,12\n')
        f.write("d,2026-03-02 04:00:00,2026-03-02 04:10:00,40.7,-73.9,40.8,-73.8,1,5,6\n")
    with open(weather, "w") as f:
        f.write("TimeEST,TemperatureF,Dew PointF,Humidity,Wind SpeedMPH,Conditions,date\n")
        f.write('1:51 AM,30.5,20,50,Calm,"Light ""wet""\nSnow",2026-03-02\n')
    counts = {r.dataset: r.rows for r in prepared.prepare_datasets(spark, scratch, out, trips_csv=trips, weather_csv=weather).collect()}
    assert sorted(os.listdir(out)) == ["booking-requests", "driver-ping", "trips", "weather"]
    assert (counts["trips"], counts["weather"]) == (2, 1)
    assert [r.trip_distance for r in spark.read.json(f"{out}/trips").orderBy("pickup_epoch").collect()] == [1.0, 2.5]
    [report] = [json.loads(line) for name in os.listdir(f"{out}/weather") if name.endswith(".json") for line in open(f"{out}/weather/{name}")]
    assert report["start_epoch"] == 1772413200000 and report["condition"] == 'Light "wet"\nSnow'
    assert (report["temperature"], report["dew_point"]) == (30.5, 20.0) and report.get("wind_speed") is None


def test_reasons_for_rejection(spark):
    early, late = "2026-03-02 05:00:00", "2026-03-02 05:10:00"
    rows = [
        (early, late, "1", "1", "1", "1", "a", None, None),
        (late, early, "0", "0", "1", "1", "b", None, None),
        (early, "soon", None, "0", " 0 ", "0", "c", None, None),
        (early, late, None, "1", "1", None, "d", None, None),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TRIP_CSV_COLUMNS))
    found = {r.trip_distance: r.reasons for r in rejected_trips(raw).collect()}
    assert found == {"b": ["time", "pickup"], "c": ["time", "pickup", "dropoff"]}


def test_rejected_and_valid_make_up_all(spark, small_dir):
    parts = prepared.quarantine_trips(spark, small_dir).count() + prepared.valid_trips_from_csv(spark, small_dir).count()
    assert parts == prepared.normalize_trips(spark, small_dir).count()


@pytest.mark.parametrize(
    "job, topic",
    [
        (streams.congestion_stream_batch_scope, "trip_topic"),
        (streams.surge_stream_batch_scope, "surge_topic"),
        (streams.weather_stream, "weather_topic"),
    ],
)
def test_streams_fail_on_lost_offsets(spark, scratch, job, topic):
    records(spark, [(1, "{}"), (2, "{}"), (4, "{}")]).filter("offset <> 1").write.parquet(f"{scratch}/{topic}.parquet")
    with pytest.raises(DataLossError):
        job(spark, scratch)
