from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from ridepulse.operators import derive
from ridepulse.operators.trips import TRIP_COLUMNS
from ridepulse.plans import prepared


def _trips(spark, n, copies_of_first=0):
    rows = [(1_000 * i, 1_000 * i + 500, 40.0 + i * 1e-4, -80.0, 40.1, -80.1 + i * 1e-4, 1.0, 2.0, 3.0) for i in range(n)]
    rows += [rows[0]] * copies_of_first
    rows.append((None, None, None, None, None, None, None, None, None))
    schema = ", ".join(f"{c} {'bigint' if c.endswith('epoch') else 'double'}" for c in TRIP_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_candidate_counts(spark):
    trips = _trips(spark, 30, copies_of_first=3)
    n = trips.count()
    assert derive.booking_candidates(trips).count() == 4 * n
    assert derive.ping_candidates(trips).count() == 3 * n
    first = derive.booking_candidates(trips.limit(1)).orderBy("branch").collect()
    assert [(r.booking_time_epoch, r.booking_latitude) for r in first] == [
        (0, 40.0), (500, 40.0), (0, 40.1), (500, 40.1)
    ]


def test_number_copies_keeps_every_copy(spark):
    trips = _trips(spark, 20, copies_of_first=25)
    # A tiny chunk size sends the repeated row down the spread-out path.
    numbered = derive.number_copies(trips, TRIP_COLUMNS, copies_per_task=4)
    assert numbered.count() == trips.count()
    by_row = Counter(tuple(r[c] for c in TRIP_COLUMNS) for r in numbered.collect())
    assert by_row == Counter(tuple(r) for r in trips.collect())
    nums = sorted(r.copy_no for r in numbered.filter(F.col("pickup_epoch") == 0).collect())
    assert nums == list(range(1, 27))


def _bound(n, p):
    return 4 * math.sqrt(p * (1 - p) * n) + 1


def test_sample_bounds_and_determinism(spark):
    trips = _trips(spark, 2000, copies_of_first=50)
    numbered = derive.numbered_trips(trips)
    b = derive.booking_requests(numbered, seed=11)
    p = derive.driver_pings(numbered, seed=11)
    n_trips = trips.count()
    assert abs(b.count() - 0.4 * 4 * n_trips) <= _bound(4 * n_trips, 0.4)
    assert abs(p.count() - 0.5 * 3 * n_trips) <= _bound(3 * n_trips, 0.5)
    assert b.filter(F.col("select_prob") <= 0.6).count() == 0
    assert p.filter(F.col("driver_available") != 1).count() == 0
    again = derive.booking_requests(derive.numbered_trips(trips.repartition(7)), seed=11)
    assert Counter(map(tuple, b.collect())) == Counter(map(tuple, again.collect()))
    other = derive.booking_requests(numbered, seed=12)
    assert Counter(map(tuple, b.collect())) != Counter(map(tuple, other.collect()))
    ids = [r.booking_id for r in b.collect()]
    assert all(i.startswith("B") and 600000000 <= int(i[1:]) <= 999999999 for i in ids)
    # Copies of one trip draw independently.
    copies = b.filter(F.col("booking_time_epoch") == 0).select("select_prob").distinct().count()
    assert copies > 30


def test_booking_requests_sorted(spark, small_dir):
    rows = prepared.booking_requests(spark, small_dir).collect()
    times = [r.booking_time_epoch for r in rows]
    key = [(-1 if t is None else 0, t or 0) for t in times]
    assert key == sorted(key)
    n = spark.read.parquet(f"{small_dir}/trip_csv.parquet").count()
    assert abs(len(rows) - 1.6 * n) <= _bound(4 * n, 0.4)


def test_dataset_counts(spark, small_dir):
    counts = {r.dataset: r.rows for r in prepared.dataset_counts(spark, small_dir).collect()}
    n = spark.read.parquet(f"{small_dir}/trip_csv.parquet").count()
    assert counts["trips"] == n
    assert abs(counts["bookings"] - 1.6 * n) <= _bound(4 * n, 0.4)
    assert abs(counts["pings"] - 1.5 * n) <= _bound(3 * n, 0.5)
