"""DuckDB fragments for the reference SQL of the jobs.

The jobs' reference SQL (a top-level ``*_SQL`` constant beside each job)
states what a job returns in a second engine, so tests can compare the two.
These helpers write the repetitive parts in DuckDB's dialect: decoding a
topic value the way the Spark decoder does, parsing raw text fields, and the
closed-form geohash.
"""

from __future__ import annotations

from ridepulse.functions.cells import GEOHASH_ALPHABET

# Unquoted NaN is not standard JSON; it is rewritten to this string first.
_NAN_MARK = "__nan__"


def _path(field: str) -> str:
    return f"'$.\"{field}\"'"


def json_field(field: str, sql_type: str) -> str:
    """A payload field decoded from ``j`` (the JSON text) when ``is_obj``; NULL if its value does not fit."""
    p = _path(field)
    jt = f"json_type(j, {p})"
    text = f"json_extract_string(j, {p})"
    if sql_type == "BIGINT":
        body = f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS BIGINT) END"
    elif sql_type == "DOUBLE":
        body = (
            f"CASE WHEN {jt} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST({text} AS DOUBLE) "
            f"WHEN {jt} = 'VARCHAR' AND {text} = '{_NAN_MARK}' THEN CAST('NaN' AS DOUBLE) END"
        )
    else:
        body = f"CASE WHEN {jt} = 'VARCHAR' THEN {text} END"
    return f"CASE WHEN is_obj THEN {body} END AS \"{field}\""


def is_json_object(value: str) -> str:
    """Whether bytes are one JSON object, with NaN allowed as a number."""
    raw = f"regexp_replace(decode({value}), ':(\\s*)NaN(\\s*)([,}}])', ':\\1\"{_NAN_MARK}\"\\2\\3', 'g')"
    return f"(json_valid({raw}) AND json_type(CASE WHEN json_valid({raw}) THEN {raw} END) = 'OBJECT')"


def decoded_topic(table: str, fields: list[tuple[str, str]]) -> str:
    """SELECT partition, offset, timestamp and the decoded payload fields of a topic table."""
    cols = ",\n    ".join(json_field(f, t) for f, t in fields)
    return f"""
  SELECT partition, "offset", "timestamp",
    {cols}
  FROM (
    SELECT partition, "offset", "timestamp", is_obj, CASE WHEN is_obj THEN raw END AS j
    FROM (
    SELECT partition, "offset", "timestamp", raw,
           coalesce(json_valid(raw), false) AND coalesce(json_type(CASE WHEN json_valid(raw) THEN raw END) = 'OBJECT', false) AS is_obj
    FROM (
      SELECT partition, "offset", "timestamp",
             regexp_replace(decode(value), ':(\\s*)NaN(\\s*)([,}}])', ':\\1"{_NAN_MARK}"\\2\\3', 'g') AS raw
      FROM {table}
    )
  ))"""


def record_seconds(ts: str) -> str:
    """Whole seconds since 1970 of a timestamp, rounded down."""
    return f"(epoch_us({ts}) // 1000000)"


def bucket_end_ms(seconds: str, width: int) -> str:
    return f"(({seconds}) - (({seconds}) % {width} + {width}) % {width} + {width}) * 1000"


def bucket_start_ms(seconds: str, width: int) -> str:
    return f"(({seconds}) - (({seconds}) % {width} + {width}) % {width}) * 1000"


def _cell_index(v: str, half: int, bits: int) -> str:
    cells = 1 << bits
    width = f"CAST({2.0 * half / cells!r} AS DOUBLE)"
    raw = f"least(floor(({v} + {half}) / {width}), {cells - 1})"
    return f"CAST(CASE WHEN {v} < {raw} * {width} - {half} THEN {raw} - 1 ELSE {raw} END AS BIGINT)"


def geohash(lat: str, lon: str, precision: int = 6) -> str:
    """The geohash cell of ``(lat, lon)``; NULL for NULL, NaN or out-of-range points."""
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    lon_i, lat_i = _cell_index(lon, 180, lon_bits), _cell_index(lat, 90, lat_bits)

    def bit(pos: int) -> str:
        if pos % 2 == 0:
            return f"(({lon_i} >> {lon_bits - 1 - pos // 2}) & 1)"
        return f"(({lat_i} >> {lat_bits - 1 - pos // 2}) & 1)"

    chars = []
    for d in range(precision):
        value = " + ".join(f"({bit(5 * d + k)} << {4 - k})" for k in range(5))
        chars.append(f"substr('{GEOHASH_ALPHABET}', CAST({value} AS INTEGER) + 1, 1)")
    valid = (
        f"{lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon}) "
        f"AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180"
    )
    return f"(CASE WHEN {valid} THEN concat({', '.join(chars)}) END)"


def text_to_double(x: str) -> str:
    """Text read as a double like a SQL cast; NULL when it is not a number."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"OR regexp_full_match(lower({x}), '\\s*[+-]?(nan|inf|infinity)\\s*') "
        f"THEN TRY_CAST(trim({x}) AS DOUBLE) END)"
    )


def datetime_to_epoch_ms(x: str) -> str:
    """Epoch ms of exact ``yyyy-MM-dd HH:mm:ss`` text read as UTC; NULL otherwise."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN epoch_ms(try_strptime({x}, '%Y-%m-%d %H:%M:%S')) END)"
    )


TRIP_FIELDS = [
    ("pickup_epoch", "BIGINT"),
    ("pickup_latitude", "DOUBLE"),
    ("pickup_longitude", "DOUBLE"),
    ("dropoff_epoch", "BIGINT"),
    ("dropoff_latitude", "DOUBLE"),
    ("dropoff_longitude", "DOUBLE"),
    ("trip_distance", "DOUBLE"),
    ("fare_amount", "DOUBLE"),
    ("total_amount", "DOUBLE"),
]
BOOKING_FIELDS = [
    ("booking_id", "VARCHAR"),
    ("booking_time_epoch", "BIGINT"),
    ("booking_latitude", "DOUBLE"),
    ("booking_longitude", "DOUBLE"),
]
PING_FIELDS = [
    ("driver_id", "VARCHAR"),
    ("driver_last_ping", "BIGINT"),
    ("driver_available", "BIGINT"),
    ("driver_latitude", "DOUBLE"),
    ("driver_longitude", "DOUBLE"),
]
SURGE_FIELDS = [("BOOKING_GEOHASH", "VARCHAR"), ("BOOKING_ID", "VARCHAR"), ("DRIVER_ID", "VARCHAR")]
WEATHER_FIELDS = [
    ("start_epoch", "BIGINT"),
    ("end_epoch", "BIGINT"),
    ("condition", "VARCHAR"),
    ("dew_point", "DOUBLE"),
    ("humidity", "DOUBLE"),
    ("temperature", "DOUBLE"),
    ("wind_speed", "DOUBLE"),
]

VALID_TRIP = (
    "dropoff_epoch > pickup_epoch AND (pickup_latitude <> 0 OR pickup_longitude <> 0) "
    "AND (dropoff_latitude <> 0 OR dropoff_longitude <> 0)"
)

TYPED_TRIPS = f"""
  SELECT {datetime_to_epoch_ms('tpep_pickup_datetime')} AS pickup_epoch,
         {datetime_to_epoch_ms('tpep_dropoff_datetime')} AS dropoff_epoch,
         {text_to_double('pickup_latitude')} AS pickup_latitude,
         {text_to_double('pickup_longitude')} AS pickup_longitude,
         {text_to_double('dropoff_latitude')} AS dropoff_latitude,
         {text_to_double('dropoff_longitude')} AS dropoff_longitude,
         {text_to_double('trip_distance')} AS trip_distance,
         {text_to_double('fare_amount')} AS fare_amount,
         {text_to_double('total_amount')} AS total_amount
  FROM trip_csv"""
