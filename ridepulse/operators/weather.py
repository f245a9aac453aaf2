"""Weather observations: typing raw reports and hourly bounds of record time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.parsing import clock_hour, local_date_hour_to_epoch_ms, text_to_double
from ridepulse.functions.timebuckets import bucket_end_ms, bucket_start_ms, record_seconds

HOUR_MS = 3_600_000

WEATHER_MEASURES = ["condition", "dew_point", "humidity", "temperature", "wind_speed"]


def normalize_weather(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Type raw weather reports: hour bounds from date and 12-hour clock, measures to doubles.

    ``start_epoch`` is the top of the report's hour on ``date`` in ``tz``
    and ``end_epoch`` the hour's last millisecond (inclusive). Bad clock or
    date text gives NULL bounds; measure text that is not a number gives
    NULL; ``conditions`` is kept as written.
    """
    start = local_date_hour_to_epoch_ms(F.col("date"), clock_hour(F.col("time_est")), tz)
    return raw.select(
        start.alias("start_epoch"),
        (start + F.lit(HOUR_MS - 1)).alias("end_epoch"),
        text_to_double(F.col("temperature_f")).alias("temperature"),
        text_to_double(F.col("dew_point_f")).alias("dew_point"),
        text_to_double(F.col("humidity")).alias("humidity"),
        text_to_double(F.col("wind_speed_mph")).alias("wind_speed"),
        F.col("conditions").alias("condition"),
    )


def hourly_weather(
    decoded: DataFrame,
    time_col: str | Column = "timestamp",
    keep: Sequence[str] = ("partition", "offset"),
) -> DataFrame:
    """Each weather record with the bounds of the hour its record time falls in.

    ``start_ts`` / ``end_ts`` (exclusive) are in ms and come from the record
    time, never from the payload's epochs. No filter, aggregation or
    de-duplication: malformed records give rows of NULL measures.
    """
    t = record_seconds(time_col)
    return decoded.select(
        *keep,
        bucket_start_ms(t, 3600).alias("start_ts"),
        bucket_end_ms(t, 3600).alias("end_ts"),
        *[F.col("data").getField(c).alias(c) for c in WEATHER_MEASURES],
    )
