"""Strict text-to-value parsing for raw CSV fields.

Raw files arrive with every field as text. These expressions turn text into
typed values without ever failing a job: text that does not parse becomes
NULL. They are built from Spark SQL functions only, so they run inside
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as SQL reads it: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, surrounding white space.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Special floating-point words that SQL casts accept, in any case.
_SPECIAL = r"(?i)^\s*[+-]?(nan|inf|infinity)\s*$"
# yyyy-MM-dd HH:mm:ss with two-digit fields and nothing around it.
_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
# yyyy-MM-dd with nothing around it.
_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
# An optionally signed whole number with nothing around it.
_INTEGER = r"^[+-]?[0-9]{1,9}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_double(text: Column | str) -> Column:
    """Read text as a double the way a SQL cast does; NULL if it is not a number.

    White space around the number is ignored and an exponent is allowed;
    text such as ``N/A``, ``-`` or ``1,5`` gives NULL. The value is read
    straight to double, so ``1.1`` stays ``1.1``.
    """
    t = _col(text)
    return F.when(t.rlike(_NUMBER) | t.rlike(_SPECIAL), t.try_cast("double"))


def _group(t: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(t, pattern, idx).try_cast("int")


def local_datetime_to_epoch_ms(text: Column | str, tz: str = "UTC") -> Column:
    """Epoch ms of ``yyyy-MM-dd HH:mm:ss`` text read as wall-clock time in ``tz``.

    Only that exact shape with two-digit fields parses; anything else,
    including surrounding spaces, a one-digit hour, a ``T`` separator or an
    impossible date, gives NULL. The text is split once and every part is
    read from that split; the shape test only turns the result into NULL, so
    no part of the work sits in a conditional branch and code generation can
    share it.
    """
    t = _col(text)
    parts = F.split(t, "[- :]", 6)

    def part(i: int) -> Column:
        return F.get(parts, F.lit(i)).try_cast("int")

    ts = F.try_make_timestamp(
        part(0), part(1), part(2), part(3), part(4), part(5).cast("decimal(16,6)"), F.lit(tz)
    )
    return F.unix_millis(ts) + F.when(t.rlike(_DATETIME), F.lit(0))


def clock_hour(text: Column | str) -> Column:
    """Hour of day (0-23) of 12-hour clock text such as ``1:51 AM``.

    The hour is the whole number before the first ``:``; the suffix is the
    text between the first and the second space, in any case. ``AM`` keeps
    the hour (12 becomes 0); any other suffix, even an empty one, adds 12
    (12 stays 12). Minutes are dropped. NULL text, text without a space, a
    hour that is not a whole number, or a result outside 0-23 give NULL.
    """
    t = _col(text)
    head = F.substring_index(t, ":", 1)
    h = F.when(head.rlike(_INTEGER), head.cast("int"))
    suffix = F.get(F.split(t, " ", -1), F.lit(1))
    is_am = F.upper(suffix) == F.lit("AM")
    hour = (
        F.when(is_am, F.when(h == 12, F.lit(0)).otherwise(h))
        .otherwise(F.when(h == 12, F.lit(12)).otherwise(h + 12))
    )
    has_space = F.instr(t, " ") > 0
    return F.when(has_space & hour.between(0, 23), hour)


def local_date_hour_to_epoch_ms(date_text: Column | str, hour: Column, tz: str = "UTC") -> Column:
    """Epoch ms of ``hour``:00:00 on ``yyyy-MM-dd`` text, read as wall-clock time in ``tz``."""
    d = _col(date_text)
    ts = F.try_make_timestamp(
        _group(d, _DATE, 1),
        _group(d, _DATE, 2),
        _group(d, _DATE, 3),
        hour,
        F.lit(0),
        F.lit(0).cast("decimal(16,6)"),
        F.lit(tz),
    )
    return F.when(d.rlike(_DATE) & hour.isNotNull(), F.unix_millis(ts))
