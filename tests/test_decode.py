from __future__ import annotations

from ridepulse.sources.schemas import DRIVER_PING_SCHEMA, SURGE_PAIR_SCHEMA
from ridepulse.sources.topics import decode_messages, offsets_have_gaps

from tests.helpers import records


def test_surge_payloads(spark):
    recs = records(
        spark,
        [
            (1, '{"BOOKING_GEOHASH":"g","BOOKING_ID":"B1","DRIVER_ID":"D1"}'),
            (2, '{"booking_id":"B1"}'),
            (3, "{bad"),
            (4, '{"BOOKING_GEOHASH":"g","BOOKING_ID":"B1","DRIVER_ID":"D1"}}'),
            (5, '[{"BOOKING_GEOHASH":"g"}]'),
            (6, "null"),
            (7, ""),
            (8, None),
            (9, '{"BOOKING_GEOHASH":"DPPNWQ","diag":"xyz","DRIVER_ID":"D2"}'),
        ],
    )
    got = [tuple(r.data) for r in decode_messages(recs, SURGE_PAIR_SCHEMA).orderBy("offset").collect()]
    nulls = (None, None, None)
    assert got == [("g", "B1", "D1"), nulls, nulls, nulls, nulls, nulls, nulls, nulls, ("DPPNWQ", None, "D2")]


def test_types_must_fit(spark):
    recs = records(
        spark,
        [
            (1, '{"driver_id":"D1","driver_last_ping":1000,"driver_available":1,"driver_latitude":NaN,"driver_longitude":2}'),
            (2, '{"driver_id":"D1","driver_last_ping":1.5,"driver_available":"1","driver_latitude":"3.0","driver_longitude":1e2}'),
        ],
    )
    rows = [r.data for r in decode_messages(recs, DRIVER_PING_SCHEMA).orderBy("offset").collect()]
    assert rows[0].driver_last_ping == 1000 and rows[0].driver_available == 1
    assert rows[0].driver_latitude != rows[0].driver_latitude  # NaN
    assert rows[0].driver_longitude == 2.0
    assert rows[1].driver_last_ping is None and rows[1].driver_available is None
    assert rows[1].driver_latitude is None and rows[1].driver_longitude == 100.0


def test_offset_gaps(spark):
    recs = records(spark, [(1, None), (2, None), (3, None)])
    assert not offsets_have_gaps(recs)
    assert offsets_have_gaps(recs.filter("offset <> 1"))


def test_values_of_another_kind_are_null(spark):
    values = [
        '{"driver_id":5,"driver_latitude":"NaN","driver_longitude":"Infinity"}',
        '{"driver_id":"5","driver_latitude":NaN,"driver_longitude":1}',
        '{"driver_id":true,"driver_last_ping":"7","driver_latitude":"1.5"}',
        '{"driver_id":{"a":1},"driver_longitude":[1]}',
        '{"driver_id":"{}","driver_last_ping":7.0}',
        '{"driver_id":"true","driver_latitude":null,"driver_longitude":2.5}',
    ]
    rows = decode_messages(records(spark, list(enumerate(values))), DRIVER_PING_SCHEMA).orderBy("offset").collect()
    got = [(r.data.driver_id, r.data.driver_last_ping, str(r.data.driver_latitude), r.data.driver_longitude) for r in rows]
    assert got == [
        (None, None, "None", None),
        ("5", None, "nan", 1.0),
        (None, None, "None", None),
        (None, None, "None", None),
        ("{}", None, "None", None),
        ("true", None, "None", 2.5),
    ]


def test_only_one_whole_object_counts(spark):
    one = '{"driver_id":"D1"}'
    values = [f"{one}] [{{}}", f"{one},{one}", f"{one} x", f"{one}]", f"{one},", "[]", "5", "{", f" {one}\n", f"{one}{one}"]
    rows = decode_messages(records(spark, list(enumerate(values))), DRIVER_PING_SCHEMA).orderBy("offset").collect()
    assert [r.data.driver_id for r in rows] == [None] * 8 + ["D1", None]
