"""Congestion and surge reports, and dataset row counts.

Both reports are grouped aggregations keyed by the exclusive end of a
tumbling bucket (ms) and a geohash cell. Spark plans them as partial
aggregation before the shuffle, so a hot cell is combined on the map side
and only one partial row per task and group crosses the network. The two
exact distinct counts of the surge report are planned as an expand into
(group, id) pairs that are de-duplicated on the map side first, so no
group's ids are ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.timebuckets import bucket_end_ms

HOUR_MS = 3_600_000.0


def driving_hours() -> Column:
    """Hours from pickup to drop-off, summed over a group; decimals hold any sum of epochs."""
    dropoff, pickup = (F.col(c).cast("decimal(20,0)") for c in ("dropoff_epoch", "pickup_epoch"))
    return F.sum(dropoff - pickup).cast("double") / F.lit(HOUR_MS)


def congestion(trips: DataFrame, seconds: Column, width: int = 5, cell_col: str = "dropoff_geohash") -> DataFrame:
    """Distance and driving hours per bucket end and drop-off cell.

    ``seconds`` gives each trip's time in whole seconds. ``total_distance``
    sums ``trip_distance`` (NULLs skipped); ``total_duration`` sums
    ``dropoff_epoch - pickup_epoch`` and divides by 3,600,000 after
    summing. The NULL cell is a group of its own; repeated rows count each
    time.
    """
    return trips.groupBy(
        bucket_end_ms(seconds, width).alias("reporting_ts"),
        F.col(cell_col).alias("dropoff_geohash"),
    ).agg(
        F.sum("trip_distance").alias("total_distance"),
        driving_hours().alias("total_duration"),
    )


def surge(pairs: DataFrame, seconds: Column, width: int = 10) -> DataFrame:
    """Exact distinct requests and drivers per bucket end and cell.

    ``pairs`` holds ``geohash, booking_id, driver_id``. NULL ids are not
    counted, so a group of only NULL ids gives 0 and 0. Repeated pairs change
    nothing. Cells compare exactly as written.
    """
    return pairs.groupBy(bucket_end_ms(seconds, width).alias("reporting_ts"), F.col("geohash")).agg(
        F.count_distinct("booking_id").alias("num_requests"),
        F.count_distinct("driver_id").alias("num_drivers"),
    )


def dataset_counts(**tables: DataFrame) -> DataFrame:
    """One ``(dataset, rows)`` row per named table, counted in one job."""
    if not tables:
        raise ValueError("dataset_counts needs at least one table")
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
        for name, df in tables.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
