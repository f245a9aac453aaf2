"""Tumbling time buckets in epoch milliseconds.

All reports key their rows by whole seconds ``t``: a bucket of ``w`` seconds
starts at ``t - t mod w`` and ends, exclusively, ``w`` seconds later, so a
row exactly on a boundary opens the next bucket. Results carry the bounds in
milliseconds. ``mod`` is the non-negative remainder, so the bounds equal those
of Spark's ``window()`` for any sign of ``t``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970 UTC of a timestamp, rounded down."""
    return F.unix_seconds(_col(ts))


def epoch_ms_seconds(epoch_ms: Column | str) -> Column:
    """Whole seconds of an epoch-milliseconds value, rounded down."""
    ms = _col(epoch_ms)
    return ((ms - F.pmod(ms, F.lit(1000))) / F.lit(1000)).cast("long")


def bucket_start_ms(seconds: Column | str, width: int) -> Column:
    """Start of the ``width``-second bucket holding ``seconds``, in ms."""
    s = _col(seconds)
    return (s - F.pmod(s, F.lit(width))) * F.lit(1000)


def bucket_end_ms(seconds: Column | str, width: int) -> Column:
    """Exclusive end of the ``width``-second bucket holding ``seconds``, in ms."""
    s = _col(seconds)
    return (s - F.pmod(s, F.lit(width)) + F.lit(width)) * F.lit(1000)


def with_time_bucket(
    df: DataFrame,
    seconds: Column | str,
    width: int,
    start_col: str = "bucket_start",
    end_col: str = "bucket_end",
) -> DataFrame:
    """Label rows with the bounds of their tumbling bucket, in ms."""
    return df.withColumn(start_col, bucket_start_ms(seconds, width)).withColumn(
        end_col, bucket_start_ms(seconds, width) + F.lit(width * 1000)
    )
