from __future__ import annotations

import os

from ridepulse.plans import records, streams
from ridepulse.sinks.keyed import Target, read_batches, read_latest, write_batch_rows
from ridepulse.sources.topics import TopicSource
from ridepulse.streaming import jobs

from tests.helpers import records as make_records


def _one_file_per_trigger(spark, folder, payloads, first=0):
    """Write each (seconds, payload) record as its own file, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, item in enumerate(payloads, start=first):
        path = os.path.join(folder, f"f{i:03d}")
        make_records(spark, [item]).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + i, 1_000_000 + i))
    return folder


def _surge_pair(n):
    return {"BOOKING_GEOHASH": "g", "BOOKING_ID": f"B{n}", "DRIVER_ID": "D1"}


SPLIT_BUCKET = [(101, _surge_pair(1)), (102, _surge_pair(2)), (200, _surge_pair(3)), (300, _surge_pair(4)), (103, _surge_pair(5))]


def _run_surge(spark, scratch, scope):
    folder = _one_file_per_trigger(spark, os.path.join(scratch, "in"), SPLIT_BUCKET)
    stream = spark.readStream.schema(make_records(spark, []).schema).option("maxFilesPerTrigger", 1).parquet(
        folder + "/*"
    )
    out = Target("out", path=os.path.join(scratch, "out"))
    q = jobs.surge_stream(
        stream,
        [lambda df, batch_id: write_batch_rows(df, out, batch_id)],
        os.path.join(scratch, "ck"),
        scope=scope,
        available_now=True,
    )
    streams.finish(q)
    return read_batches(spark, out, streams.SURGE_ROW)


def test_split_bucket_batch_scope(spark, scratch):
    got = [(r.reporting_ts, r.num_requests) for r in _run_surge(spark, scratch, "batch").orderBy("batch_id").collect()]
    assert got == [(110000, 1), (110000, 1), (210000, 1), (310000, 1), (110000, 1)]


def test_split_bucket_window_scope(spark, scratch):
    got = sorted((r.reporting_ts, r.num_requests, r.num_drivers) for r in _run_surge(spark, scratch, "window").collect())
    assert got == [(110000, 2, 1), (210000, 1, 1)]


def test_restart_resumes_without_double_counting(spark, scratch):
    trip = {
        "pickup_epoch": 0, "dropoff_epoch": 3_600_000, "pickup_latitude": 1.0, "pickup_longitude": 1.0,
        "dropoff_latitude": 1.0, "dropoff_longitude": 1.0, "trip_distance": 1.0,
    }
    folder = os.path.join(scratch, "in")
    _one_file_per_trigger(spark, folder, [(100, trip), (101, trip)])
    table = Target("table", path=os.path.join(scratch, "table"))
    ck = os.path.join(scratch, "ck")

    def run():
        stream = spark.readStream.schema(make_records(spark, []).schema).parquet(folder + "/*")
        q = jobs.congestion_stream(stream, jobs.report_sinks(jobs.CONGESTION_KEY, table=table), ck, available_now=True)
        streams.finish(q)

    run()
    # Two more triggers arrive after a stop: one in the open bucket, one far later that closes it.
    _one_file_per_trigger(spark, folder, [(102, trip), (500, trip)], first=2)
    run()
    run()
    rows = read_latest(spark, table, jobs.CONGESTION_KEY, streams.CONGESTION_ROW).collect()
    assert [(r.reporting_ts, r.total_distance, r.total_duration) for r in rows] == [(105000, 3.0, 3.0)]


def test_weather_stream_equals_batch(spark, small_dir):
    stream_rows = streams.weather_stream(spark, small_dir).collect()
    batch_rows = records.hourly_weather(spark, small_dir).drop("partition", "offset").collect()
    assert sorted(map(tuple, stream_rows), key=repr) == sorted(map(tuple, batch_rows), key=repr)


def test_match_stream_equals_batch(spark, small_dir):
    from ridepulse.plans.reports import match_requests_to_drivers

    got = sorted(map(tuple, streams.request_driver_match_stream(spark, small_dir).collect()), key=repr)
    assert got == sorted(map(tuple, match_requests_to_drivers(spark, small_dir).collect()), key=repr)


def test_file_topic_source_reads_single_file(spark, small_dir):
    src = TopicSource.files(f"{small_dir}/surge_topic.parquet")
    assert src.topic == "surge_topic.parquet"


def test_join_state_is_kept_on_disk_unless_the_session_says_otherwise(spark, scratch):
    provider = "spark.sql.streaming.stateStore.providerClass"
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    folder = _one_file_per_trigger(spark, os.path.join(scratch, "in"), SPLIT_BUCKET[:1])
    records = spark.readStream.schema(make_records(spark, []).schema).parquet(folder + "/*")

    def used(name):
        checkpoint = os.path.join(scratch, name)
        streams.finish(jobs.request_driver_match_stream(records, records, [lambda df, batch_id: df.count()], checkpoint, available_now=True))
        with open(os.path.join(checkpoint, "offsets", "0")) as file:
            return "disk" if "RocksDBStateStoreProvider" in file.read() else "memory"

    assert used("plain") == "disk"
    assert spark.conf.get(provider, None) is None
    spark.conf.set(provider, in_memory)
    try:
        assert used("own") == "memory"
        assert spark.conf.get(provider) == in_memory
    finally:
        spark.conf.unset(provider)
