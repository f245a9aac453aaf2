"""Interval join of booking requests with recent driver pings in the same cell.

A request at time ``r`` and a ping at time ``p`` in the same cell pair when
``p <= r <= p + within``. Joining on the cell alone would compare every
request of a busy cell with every ping of that cell. Instead both sides also
carry a time bin of width ``within``: a request keeps its own bin, a ping is
copied into its own bin and the next one, which are the only bins a matching
request can fall in. The equi-join on ``(cell, bin)`` spreads a hot cell over
all its bins (and adaptive execution can split a hot bin further); the exact
range test then keeps the true pairs, and each pair appears exactly once
because a request lives in one bin only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _floor_div(value: Column, divisor: int) -> Column:
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def match_requests_to_drivers(
    requests: DataFrame,
    pings: DataFrame,
    within_seconds: int = 5,
    *,
    request_time: str = "timestamp",
    ping_time: str = "timestamp",
    request_cell: str = "booking_geohash",
    ping_cell: str = "driver_geohash",
) -> DataFrame:
    """Every (request, ping) pair with equal non-NULL cells and ``ping <= request <= ping + within``.

    Both time columns are timestamps, compared at microsecond precision with
    both ends inclusive. Inner and many-to-many: repeated records give
    repeated pairs, and requests without a ping are absent. Returns
    ``timestamp`` (the request's time), ``geohash`` (the shared cell),
    ``booking_id`` and ``driver_id``.
    """
    width_us = within_seconds * 1_000_000
    r = requests.filter(F.col(request_cell).isNotNull()).select(
        F.col(request_time).alias("r_ts"),
        F.col(request_cell).alias("r_cell"),
        F.col("booking_id"),
        _floor_div(F.unix_micros(F.col(request_time)), width_us).alias("r_bin"),
    )
    p_bin = _floor_div(F.unix_micros(F.col(ping_time)), width_us)
    p = pings.filter(F.col(ping_cell).isNotNull()).select(
        F.col(ping_time).alias("p_ts"),
        F.col(ping_cell).alias("p_cell"),
        F.col("driver_id"),
        F.explode(F.array(p_bin, p_bin + F.lit(1))).alias("p_bin"),
    )
    window = F.make_dt_interval(secs=F.lit(within_seconds))
    joined = r.join(
        p,
        (F.col("r_cell") == F.col("p_cell"))
        & (F.col("r_bin") == F.col("p_bin"))
        & (F.col("p_ts") <= F.col("r_ts"))
        & (F.col("r_ts") <= F.col("p_ts") + window),
        "inner",
    )
    return joined.select(
        F.col("r_ts").alias("timestamp"),
        F.col("r_cell").alias("geohash"),
        F.col("booking_id"),
        F.col("driver_id"),
    )


def match_by_epoch_ms(
    requests: DataFrame,
    pings: DataFrame,
    within_ms: int = 5000,
) -> DataFrame:
    """The same interval join for tables whose times are epoch milliseconds.

    ``requests`` holds ``booking_id, booking_time_epoch, booking_geohash``
    and ``pings`` holds ``driver_id, driver_last_ping, driver_geohash``, as
    derived booking requests and driver pings do. Returns ``booking_time_epoch,
    geohash, booking_id, driver_id``.
    """
    r = requests.filter(F.col("booking_geohash").isNotNull() & F.col("booking_time_epoch").isNotNull()).select(
        "booking_time_epoch",
        F.col("booking_geohash").alias("r_cell"),
        "booking_id",
        _floor_div(F.col("booking_time_epoch"), within_ms).alias("r_bin"),
    )
    p_bin = _floor_div(F.col("driver_last_ping"), within_ms)
    p = pings.filter(F.col("driver_geohash").isNotNull() & F.col("driver_last_ping").isNotNull()).select(
        "driver_last_ping",
        F.col("driver_geohash").alias("p_cell"),
        "driver_id",
        F.explode(F.array(p_bin, p_bin + F.lit(1))).alias("p_bin"),
    )
    joined = r.join(
        p,
        (F.col("r_cell") == F.col("p_cell"))
        & (F.col("r_bin") == F.col("p_bin"))
        & (F.col("driver_last_ping") <= F.col("booking_time_epoch"))
        & (F.col("booking_time_epoch") <= F.col("driver_last_ping") + F.lit(within_ms)),
        "inner",
    )
    return joined.select("booking_time_epoch", F.col("r_cell").alias("geohash"), "booking_id", "driver_id")


def with_served(requests: DataFrame, pings: DataFrame, within: int) -> DataFrame:
    """``requests`` with ``bin`` and ``served``: whether any ping lies in the same cell, 0 to ``within`` before.

    Both hold a whole-number time ``t`` and ``geohash``. Each request meets only
    the first and last ping per cell and bin of ``within``, so the work follows
    the number of rows. Requests without a time or a cell are never served.
    """
    bin_of = _floor_div(F.col("t"), within)
    nothing = F.lit(None).cast("long")
    here = F.struct("bin", F.col("first").alias("from"), nothing.alias("until"))
    after = F.struct((F.col("bin") + 1).alias("bin"), nothing.alias("from"), F.col("last").alias("until"))
    placed = pings.filter("t is not null and geohash is not null").withColumn("bin", bin_of)
    sent = placed.groupBy("geohash", "bin").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    sent = sent.select("geohash", F.inline(F.array(here, after)))
    sent = sent.groupBy("geohash", "bin").agg(F.min("from").alias("from"), F.max("until").alias("until"))
    near = F.coalesce((F.col("from") <= F.col("t")) | (F.col("until") >= F.col("t") - within), F.lit(False))
    return requests.withColumn("bin", bin_of).join(sent, ["geohash", "bin"], "left").withColumn("served", near).drop("from", "until")


def matched_events(requests: DataFrame, pings: DataFrame, within: int, per_second: int) -> DataFrame:
    """Requests and pings that have a match, without building the pairs.

    ``requests`` holds ``t, geohash, booking_id`` and ``pings`` ``t, geohash,
    driver_id``, with whole-number times of ``per_second`` units; they match as
    in the interval join. Each side meets only the first and last time of the
    other per cell and bin, so the work follows the number of rows. Returns
    ``seconds, geohash, booking_id, driver_id``: a request at its own time, a
    ping once for each bin of requests that it matches, at the bin's start.
    """
    bin_of = _floor_div(F.col("t"), within)
    r, p = (side.filter("t is not null and geohash is not null").withColumn("bin", bin_of) for side in (requests, pings))
    served = with_served(requests, pings, within).filter("served")

    asked = r.groupBy("geohash", "bin").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    near = p.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("bin", F.col("bin") + F.col("later"))
    useful = near.join(asked, ["geohash", "bin"]).filter(
        F.when(F.col("later") == 0, F.col("last") >= F.col("t")).otherwise(F.col("first") <= F.col("t") + within)
    )
    seconds = _floor_div(F.col("t"), per_second).alias("seconds")
    return served.select(seconds, "geohash", "booking_id", F.lit(None).cast("string").alias("driver_id")).unionByName(
        useful.select(_floor_div(F.col("bin") * within, per_second).alias("seconds"), "geohash", F.lit(None).cast("string").alias("booking_id"), "driver_id")
    )
