"""Builders of small topic-record tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from ridepulse.sources.schemas import TOPIC_RECORD_SCHEMA

EPOCH = dt.datetime(1970, 1, 1)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def records(spark, payloads, topic="t", partition=0):
    """Topic records from ``(seconds, payload)`` pairs; a payload is a dict, raw text or None."""
    rows = []
    for offset, (seconds, payload) in enumerate(payloads):
        if isinstance(payload, dict):
            value = json.dumps(payload).encode()
        elif payload is None:
            value = None
        else:
            value = payload.encode()
        rows.append((None, value, topic, partition, offset, at(seconds), 0))
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
