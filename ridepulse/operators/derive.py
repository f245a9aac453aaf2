"""Derive sampled booking requests and driver pings from trips.

Each trip yields candidate requests and pings at its two times and two
places (four request candidates, three ping candidates), built in one scan
with ``posexplode`` over an array of structs instead of a union of several
scans. A Bernoulli sample then keeps each candidate with a fixed probability
and records its uniform draw, from which the id is made.

The draw is a hash of the seed, the dataset, the candidate's branch and the
trip's content, so the same seed and input give the same rows however the
data is partitioned, and a retried task draws the same values. Trips have no
key and a file may hold exact copies of a row; :func:`number_copies` gives
the copies of a row the numbers 1..n, so every copy gets its own independent
draw.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.cells import with_geohash
from ridepulse.operators.trips import TRIP_COLUMNS

BOOKING_KEEP_THRESHOLD = 0.6  # a booking candidate is kept when its draw is above this
PING_KEEP_THRESHOLD = 0.5  # a ping candidate is kept when its draw is above this
ID_SCALE = 1_000_000_000  # ids are the draw times this, rounded down

# Largest group of identical rows that is numbered inside a single task;
# larger groups are cut into chunks of this many copies that are spread over
# tasks before their numbers are generated.
COPIES_PER_TASK = 1_000_000

# (time column, place prefix) of each candidate, in branch order.
BOOKING_BRANCHES = [
    ("pickup_epoch", "pickup"),
    ("dropoff_epoch", "pickup"),
    ("pickup_epoch", "dropoff"),
    ("dropoff_epoch", "dropoff"),
]
PING_BRANCHES = [
    ("pickup_epoch", "pickup"),
    ("dropoff_epoch", "dropoff"),
    ("pickup_epoch", "dropoff"),
]


def number_copies(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    copy_col: str = "copy_no",
    copies_per_task: int = COPIES_PER_TASK,
) -> DataFrame:
    """Number the copies of each distinct row 1..n, keeping every copy.

    Rows are counted per distinct value of ``cols`` with partial aggregation
    on the map side, so a row repeated billions of times shrinks to one
    count before the shuffle. Groups of up to ``copies_per_task`` copies are
    expanded back where they were counted. A larger group is first cut into
    chunks that are hash-distributed over tasks, so no task generates more
    than ``copies_per_task`` of its copies. Floating-point keys follow Spark's
    grouping rules (NaN equals NaN, -0.0 equals 0.0).
    """
    cols = list(cols or df.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    one = F.lit(1).cast("long")
    small = counted.filter(F.col("_copies") <= copies_per_task).select(
        *cols, F.explode(F.sequence(one, F.col("_copies"))).alias(copy_col)
    )
    chunks = counted.filter(F.col("_copies") > copies_per_task).select(
        *cols,
        "_copies",
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / F.lit(copies_per_task)).cast("long"))
        ).alias("_chunk"),
    )
    spread = chunks.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_chunk", *cols
    )
    first = F.col("_chunk") * F.lit(copies_per_task) + one
    last = F.least((F.col("_chunk") + one) * F.lit(copies_per_task), F.col("_copies"))
    large = spread.select(*cols, F.explode(F.sequence(first, last)).alias(copy_col))
    return small.unionByName(large)


def _candidates(
    trips: DataFrame,
    branches: list[tuple[str, str]],
    time_name: str,
    prefix: str,
    keep: Sequence[str],
    sample: Callable[[DataFrame], DataFrame] = lambda candidates: candidates,
) -> DataFrame:
    """One row per trip and branch that ``sample`` keeps; cells are computed for those alone."""
    lat, lon = f"{prefix}_latitude", f"{prefix}_longitude"
    items = [
        F.struct(
            F.col(time_col).alias(time_name),
            F.col(f"{place}_latitude").alias(lat),
            F.col(f"{place}_longitude").alias(lon),
        )
        for time_col, place in branches
    ]
    exploded = trips.select(*keep, F.posexplode(F.array(*items)).alias("branch", "_c")).select(
        *keep,
        "branch",
        F.col("_c").getField(time_name).alias(time_name),
        F.col("_c").getField(lat).alias(lat),
        F.col("_c").getField(lon).alias(lon),
    )
    return with_geohash(sample(exploded), lat, lon, f"{prefix}_geohash")


def booking_candidates(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Four candidate requests per trip: (pickup, pickup), (dropoff, pickup), (pickup, dropoff), (dropoff, dropoff).

    Each pair is (time, place). Returns ``keep`` columns, ``branch`` (0-3),
    ``booking_time_epoch``, ``booking_latitude``, ``booking_longitude`` and
    ``booking_geohash`` (NULL for a bad point). Duplicates are kept.
    """
    return _candidates(trips, BOOKING_BRANCHES, "booking_time_epoch", "booking", keep)


def ping_candidates(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Three candidate pings per trip: (pickup, pickup), (dropoff, dropoff), (pickup, dropoff).

    Returns ``keep`` columns, ``branch`` (0-2), ``driver_last_ping``,
    ``driver_latitude``, ``driver_longitude`` and ``driver_geohash``.
    """
    return _candidates(trips, PING_BRANCHES, "driver_last_ping", "driver", keep)


def uniform_draw(seed: int, *key: Column | str) -> Column:
    """A uniform value in [0, 1) fixed by ``seed`` and the key columns.

    The 64-bit xxHash of the key is cut to its top 53 bits and scaled, which
    gives every double step of [0, 1) the same chance.
    """
    h = F.xxhash64(F.lit(seed).cast("long"), *[F.col(k) if isinstance(k, str) else k for k in key])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def sample_events(
    df: DataFrame,
    threshold: float,
    seed: int,
    key_cols: Sequence[Column | str],
    draw_col: str = "select_prob",
) -> DataFrame:
    """Bernoulli sample: draw ``select_prob`` per row and keep rows with a draw above ``threshold``.

    The draw depends only on ``seed`` and ``key_cols``, which must tell
    every row apart, so the sample does not depend on partitioning.
    """
    return df.withColumn(draw_col, uniform_draw(seed, *key_cols)).filter(F.col(draw_col) > F.lit(threshold))


def _id_from_draw(prefix: str, draw: str = "select_prob") -> Column:
    return F.concat(F.lit(prefix), F.floor(F.col(draw) * F.lit(ID_SCALE)).cast("long").cast("string"))


def numbered_trips(trips: DataFrame) -> DataFrame:
    """Typed trips with ``copy_no`` telling apart exact copies of a row."""
    return number_copies(trips.select(*TRIP_COLUMNS), TRIP_COLUMNS)


def sampled_booking_candidates(numbered: DataFrame, seed: int) -> DataFrame:
    """Booking candidates of numbered trips, kept when their draw is above 0.6."""
    keep = [*TRIP_COLUMNS, "copy_no"]
    return _candidates(
        numbered,
        BOOKING_BRANCHES,
        "booking_time_epoch",
        "booking",
        keep,
        lambda candidates: sample_events(candidates, BOOKING_KEEP_THRESHOLD, seed, [F.lit("B"), "branch", *keep]),
    )


def sampled_ping_candidates(numbered: DataFrame, seed: int) -> DataFrame:
    """Ping candidates of numbered trips, kept when their draw is above 0.5."""
    keep = [*TRIP_COLUMNS, "copy_no"]
    return _candidates(
        numbered,
        PING_BRANCHES,
        "driver_last_ping",
        "driver",
        keep,
        lambda candidates: sample_events(candidates, PING_KEEP_THRESHOLD, seed, [F.lit("D"), "branch", *keep]),
    )


def booking_requests(numbered: DataFrame, seed: int) -> DataFrame:
    """Sampled booking requests with ids made from the draw: ``B`` + floor(draw * 1e9).

    Unsorted; ``select_prob`` is kept so exports can break time ties with it.
    """
    return sampled_booking_candidates(numbered, seed).select(
        _id_from_draw("B").alias("booking_id"),
        "booking_time_epoch",
        "booking_latitude",
        "booking_longitude",
        "booking_geohash",
        "select_prob",
    )


def driver_pings(numbered: DataFrame, seed: int) -> DataFrame:
    """Sampled driver pings with ids ``D`` + floor(draw * 1e9) and ``driver_available``.

    The flag repeats the keep test, so it is 1 on every kept ping. Unsorted;
    ``select_prob`` is kept for tie-breaking.
    """
    return sampled_ping_candidates(numbered, seed).select(
        _id_from_draw("D").alias("driver_id"),
        F.when(F.col("select_prob") > F.lit(PING_KEEP_THRESHOLD), F.lit(1)).otherwise(F.lit(0)).alias("driver_available"),
        "driver_last_ping",
        "driver_latitude",
        "driver_longitude",
        "driver_geohash",
        "select_prob",
    )
