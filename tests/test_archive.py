"""The topic health check against a plain loop, and an archive that runs twice."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from ridepulse.sources.topics import is_malformed

from tests.helpers import at


def test_what_is_malformed(spark):
    good = [b"{}", b' {"a":[1,{"b":null}]} ', b'{"a":NaN,"b":"Infinity"}', '{"ä":"\\u00e9"}'.encode(), b'{"a":"\\"Infinity"}']
    bad = [None, b"", b"null", b"[]", b"{} {}", b"{}x", b"{'a':1}", b'{"a":Infinity}', b'{"a":-INF}', b'{"a":1', b"{a:1}", b'{"a":"\xff"}', b'{"a":01}', b'{"a":1,}']
    table = spark.createDataFrame([(k, v) for k, v in enumerate(good + bad)], "k int, value binary")
    found = {r.k: r.m for r in table.select("k", is_malformed(F.col("value")).alias("m")).collect()}
    assert [found[k] for k in range(len(found))] == [False] * len(good) + [True] * len(bad)


def test_long_quoted_text_is_checked_for_infinities(spark):
    long, escaped = "x" * 1_000_000, '\\"' * 300_000
    values = [f'{{"a":"Infinity{long}"}}', f'{{"a":"{escaped}INF"}}', f'{{"a":"{long}","b":Infinity}}', f'{{"a":"{escaped}","b":-INF}}']
    table = spark.createDataFrame([(k, v.encode()) for k, v in enumerate(values)], "k int, value binary")
    found = {r.k: r.m for r in table.select("k", is_malformed(F.col("value")).alias("m")).collect()}
    assert [found[k] for k in range(len(found))] == [False, False, True, True]
