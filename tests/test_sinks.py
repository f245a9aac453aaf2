from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from ridepulse.operators.ordering import sort_by_time
from ridepulse.plans import exports, prepared
from ridepulse.sinks.json_files import write_json
from ridepulse.sinks.keyed import Target, read_latest, upsert_table, write_index
from ridepulse.sinks.messages import to_keyed_messages


def _lines_in_file_order(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as fh:
                out += [json.loads(line) for line in fh if line.strip()]
    return out


def test_json_export_order_and_round_trip(spark, scratch):
    rows = [(t, float(i) / 3) for i, t in enumerate([5, None, 3, 3, 9, None, 1] * 20)]
    df = spark.createDataFrame(rows, "t bigint, v double").repartition(5)
    for single in (False, True):
        path = os.path.join(scratch, f"out_{single}")
        write_json(df, path, time_col="t", single_file=single)
        write_json(df, path, time_col="t", single_file=single)
        lines = _lines_in_file_order(path)
        assert len(lines) == len(rows)
        key = [(0, 0) if "t" not in x else (1, x["t"]) for x in lines]
        assert key == sorted(key)
        back = spark.read.schema(df.schema).json(path).collect()
        assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
        assert all(n.endswith(".json") for n in os.listdir(path) if n.startswith("part-"))
        if single:
            assert len([n for n in os.listdir(path) if n.startswith("part-")]) == 1


def test_sort_splits_hot_ties(spark):
    df = spark.createDataFrame([(None,)] * 300 + [(1,)] * 300, "t bigint").repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = sort_by_time(df, "t").rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(parts) == 600 and max(parts) < 300


def test_keyed_store_retry_and_latest(spark, scratch):
    target = Target("t", path=os.path.join(scratch, "table"))
    rows = spark.createDataFrame([(1, "a", 1.0), (2, None, 2.0)], "k bigint, c string, v double")
    upsert_table(rows, target, ["k", "c"], batch_id=0)
    upsert_table(rows.withColumn("v", F.col("v") * 10).filter("k = 2"), target, ["k", "c"], batch_id=1)
    upsert_table(rows.withColumn("v", F.col("v") * 10).filter("k = 2"), target, ["k", "c"], batch_id=1)
    got = sorted(tuple(r) for r in read_latest(spark, target, ["k", "c"]).collect())
    assert got == [(1, "a", 1.0), (2, None, 20.0)]
    index = Target("i", path=os.path.join(scratch, "index"))
    write_index(rows, index, ["k", "c"], batch_id=3)
    write_index(rows, index, ["k", "c"], batch_id=3)
    docs = read_latest(spark, index, ["doc_id"]).collect()
    assert sorted(r.doc_id for r in docs) == ['["1","a"]', '["2",null]']


def test_keyed_messages(spark):
    df = spark.createDataFrame([(1, None, 2.5), (None, None, None)], "a bigint, b bigint, x double")
    msgs = to_keyed_messages(df, ["a", "b"]).collect()
    assert [m.key for m in msgs] == ["1,", ","]
    assert [json.loads(m.value) for m in msgs] == [{"a": 1, "x": 2.5}, {}]


def test_prepare_datasets(spark, small_dir, scratch):
    out = os.path.join(scratch, "prepared")
    counts = {r.dataset: r.rows for r in prepared.prepare_datasets(spark, small_dir, out).collect()}
    n_trips = spark.read.parquet(f"{small_dir}/trip_csv.parquet").count()
    n_weather = spark.read.parquet(f"{small_dir}/weather_csv.parquet").count()
    assert counts["trips"] == n_trips and counts["weather"] == n_weather
    for folder, time_col in [
        ("trips", "pickup_epoch"),
        ("booking-requests", "booking_time_epoch"),
        ("driver-ping", "driver_last_ping"),
        ("weather", "start_epoch"),
    ]:
        lines = _lines_in_file_order(os.path.join(out, folder))
        assert len(lines) == counts[folder]
        key = [(0, 0) if time_col not in x else (1, x[time_col]) for x in lines]
        assert key == sorted(key), folder
    again = os.path.join(scratch, "again")
    prepared.prepare_datasets(spark, small_dir, again)
    a = sorted(json.dumps(x, sort_keys=True) for x in _lines_in_file_order(os.path.join(out, "booking-requests")))
    b = sorted(json.dumps(x, sort_keys=True) for x in _lines_in_file_order(os.path.join(again, "booking-requests")))
    assert a == b


def test_upsert_and_index_read_back(spark, small_dir):
    from ridepulse.plans.reports import congestion_by_record_time

    expected = sorted(map(tuple, congestion_by_record_time(spark, small_dir).collect()), key=repr)
    assert sorted(map(tuple, exports.upsert_congestion(spark, small_dir).collect()), key=repr) == expected
    assert sorted(map(tuple, exports.index_congestion(spark, small_dir).collect()), key=repr) == expected
