from __future__ import annotations

import json
import math
import os

import pytest

from ridepulse.plans import exports, tables
from ridepulse.sources.topics import DataLossError, TopicSource, read_topic

from tests.helpers import records


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return (a == "NaN" and math.isnan(b)) or math.isclose(a, b, rel_tol=0, abs_tol=0)
    return a == b


def test_published_trips_round_trip(spark, small_dir):
    typed = tables.typed_trips(spark, small_dir).collect()
    msgs = exports.publish_trip_records(spark, small_dir).collect()
    assert len(msgs) == len(typed)
    parsed = sorted((m.key, json.dumps(json.loads(m.value), sort_keys=True)) for m in msgs)
    expected = []
    for row in typed:
        fields = {k: v for k, v in row.asDict().items() if v is not None}
        key = f"{'' if row.pickup_epoch is None else row.pickup_epoch},{'' if row.dropoff_epoch is None else row.dropoff_epoch}"
        expected.append((key, fields))
    expected_text = sorted((k, json.dumps(v, sort_keys=True)) for k, v in expected)
    assert [k for k, _ in parsed] == [k for k, _ in expected_text]
    for (_, got), (_, want) in zip(parsed, expected_text):
        g, w = json.loads(got), json.loads(want)
        assert g.keys() == w.keys()
        assert all(_same(g[k], w[k]) for k in g)


def test_gap_in_offsets_fails(spark, scratch):
    path = os.path.join(scratch, "topic")
    records(spark, [(1, None), (2, None), (3, None)]).filter("offset <> 1").write.parquet(path)
    with pytest.raises(DataLossError):
        read_topic(spark, TopicSource.files(path))
    assert read_topic(spark, TopicSource.files(path), fail_on_data_loss=False).count() == 2
