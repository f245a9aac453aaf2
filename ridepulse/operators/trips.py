"""Trip records: typing raw CSV rows, flattening decoded messages, validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.parsing import local_datetime_to_epoch_ms, text_to_double
from ridepulse.functions.staging import select_once
from ridepulse.sources.schemas import TRIP_CSV_COLUMNS

TRIP_COLUMNS = [
    "pickup_epoch",
    "dropoff_epoch",
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
    "trip_distance",
    "fare_amount",
    "total_amount",
]

TRIP_MEASURES = TRIP_COLUMNS[2:]


def typed_columns(tz: str) -> list[Column]:
    """The nine typed fields of a raw trip row."""
    return [
        local_datetime_to_epoch_ms(F.col("tpep_pickup_datetime"), tz).alias("pickup_epoch"),
        local_datetime_to_epoch_ms(F.col("tpep_dropoff_datetime"), tz).alias("dropoff_epoch"),
        *[text_to_double(F.col(c)).alias(c) for c in TRIP_MEASURES],
    ]


def normalize_trips(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Type raw trip rows without dropping any.

    ``tpep_pickup_datetime`` and ``tpep_dropoff_datetime`` (wall-clock time
    in ``tz``, ``yyyy-MM-dd HH:mm:ss``) become epoch milliseconds; the four
    coordinates and three amounts become doubles. Text that does not parse
    gives NULL. Other columns are dropped.
    """
    return select_once(raw, [], typed_columns(tz))


def flatten_trips(decoded: DataFrame) -> DataFrame:
    """Decoded trip messages as ``partition, offset, timestamp`` plus the nine payload fields."""
    return decoded.select(
        "partition", "offset", "timestamp", *[F.col("data").getField(c).alias(c) for c in TRIP_COLUMNS]
    )


def trip_tests(prefix: str = "") -> dict[str, Column]:
    """What a valid trip must pass, by name; ``prefix`` leads to its typed fields."""
    field = {c: F.col(prefix + c) for c in TRIP_COLUMNS}
    return {
        "time": field["dropoff_epoch"] > field["pickup_epoch"],
        "pickup": (field["pickup_latitude"] != 0.0) | (field["pickup_longitude"] != 0.0),
        "dropoff": (field["dropoff_latitude"] != 0.0) | (field["dropoff_longitude"] != 0.0),
    }


def is_valid_trip() -> Column:
    """Drop-off after pickup, and neither end at the exact point (0, 0).

    Evaluated with SQL NULL logic: a test that is unknown rejects the trip,
    while a NULL latitude next to a non-zero longitude passes. No range is
    checked.
    """
    tests = trip_tests()
    return tests["time"] & tests["pickup"] & tests["dropoff"]


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Keep valid trips (see :func:`is_valid_trip`); repeated rows stay."""
    return trips.filter(is_valid_trip())


def rejected_trips(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Raw trip rows that are not valid, as written, with ``reasons``: the names of the tests they fail.

    A test that NULLs leave unknown counts as failed, so these rows and the
    valid ones together make up ``raw``.
    """
    staged = select_once(raw, TRIP_CSV_COLUMNS, [F.struct(*typed_columns(tz)).alias("typed")])
    failed = [F.when(~F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in trip_tests("typed.").items()]
    return staged.select(*TRIP_CSV_COLUMNS, F.array_compact(F.array(*failed)).alias("reasons")).filter(F.size("reasons") > 0)
