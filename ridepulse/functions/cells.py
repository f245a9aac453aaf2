"""Geohash cells as plain Catalyst expressions.

A geohash cell is found by bisecting longitude and latitude alternately,
longitude first, and writing each group of five bits as one base-32 digit.
Instead of bisecting row by row in Python, the bisection is closed-form: the
index of a value among ``2**bits`` equal cells of ``[-h, h]`` is
``floor((v + h) / width)``, corrected downwards by one where floating-point
rounding of ``v + h`` pushed a value that lies just below a cell edge onto the
edge. Cell edges ``-h + k * width`` are exact binary fractions, so the
comparison in the correction is exact and matches bisection bit for bit.
The whole computation stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The standard geohash base-32 digits, in digit-value order 0..31.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

DEFAULT_PRECISION = 6


def _cell_index(value: Column, half_range: float, bits: int) -> Column:
    """Index of ``value`` among ``2**bits`` equal cells of ``[-half_range, half_range]``.

    A value on an edge belongs to the upper cell, the top edge to the last
    cell. The value is clamped to the range first, so the index is always
    in range and no arithmetic can overflow; points outside the range are
    turned into NULL cells by the caller.
    """
    cells = 1 << bits
    width = 2.0 * half_range / cells
    v = F.greatest(F.least(value, F.lit(half_range)), F.lit(-half_range))
    raw = F.least(F.floor((v + F.lit(half_range)) / F.lit(width)), F.lit(cells - 1))
    return F.when(v < raw * F.lit(width) - F.lit(half_range), raw - 1).otherwise(raw)


def _is_valid_point(lat: Column, lon: Column) -> Column:
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def _digits(lat_idx: Column, lon_idx: Column, lat_bits: int, lon_bits: int, precision: int) -> list[Column]:
    def bit(position: int) -> Column:
        # Even positions carry longitude bits, odd positions latitude bits,
        # each from the most significant down.
        if position % 2 == 0:
            return F.shiftright(lon_idx, lon_bits - 1 - position // 2).bitwiseAND(F.lit(1))
        return F.shiftright(lat_idx, lat_bits - 1 - position // 2).bitwiseAND(F.lit(1))

    alphabet = F.lit(GEOHASH_ALPHABET)
    digits = []
    for d in range(precision):
        value = None
        for k in range(5):
            term = F.shiftleft(bit(5 * d + k), 4 - k)
            value = term if value is None else value + term
        digits.append(F.substr(alphabet, (value + 1).cast("int"), F.lit(1)))
    return digits


def _bits(precision: int) -> tuple[int, int]:
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be between 1 and 12")
    total_bits = 5 * precision
    return total_bits // 2, (total_bits + 1) // 2


def geohash(lat: Column | str, lon: Column | str, precision: int = DEFAULT_PRECISION) -> Column:
    """Geohash cell of ``(lat, lon)`` as a lower-case string of ``precision`` digits.

    NULL when either coordinate is NULL or NaN, or the point is outside
    latitude [-90, 90] or longitude [-180, 180]. As one expression it suits
    small projections; :func:`with_geohash` computes the same cell more
    cheaply on large tables.
    """
    lat_bits, lon_bits = _bits(precision)
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    lon_idx = _cell_index(lon.cast("double"), 180.0, lon_bits)
    lat_idx = _cell_index(lat.cast("double"), 90.0, lat_bits)
    # The digits are computed on every row, outside any conditional, so that
    # code generation can share each cell index; the empty suffix is NULL for
    # invalid points, which makes the whole cell NULL.
    digits = _digits(lat_idx, lon_idx, lat_bits, lon_bits, precision)
    return F.concat(*digits, F.when(_is_valid_point(lat, lon), F.lit("")))


def with_geohash(
    df: DataFrame,
    lat: str | Column,
    lon: str | Column,
    out: str,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Tag every row of a table or stream with the geohash cell of its point.

    The two cell indices are computed once per row and handed on by a
    one-row generator. The optimizer does not push filters below a
    generator, so a later filter on the cell (such as the NULL-key filter a
    join adds) re-evaluates only cheap bit arithmetic on the two indices,
    never the floating-point part; the generated code stays small enough for
    the JIT compiler.
    """
    lat_bits, lon_bits = _bits(precision)
    lat = (F.col(lat) if isinstance(lat, str) else lat).cast("double")
    lon = (F.col(lon) if isinstance(lon, str) else lon).cast("double")
    valid = F.when(_is_valid_point(lat, lon), F.lit(True))
    indices = F.array(
        F.struct(
            _cell_index(lat, 90.0, lat_bits).alias("_lat_idx"),
            _cell_index(lon, 180.0, lon_bits).alias("_lon_idx"),
            valid.alias("_valid"),
        )
    )
    staged = df.select("*", F.inline(indices))
    digits = _digits(F.col("_lat_idx"), F.col("_lon_idx"), lat_bits, lon_bits, precision)
    cell = F.concat(*digits, F.when(F.col("_valid"), F.lit("")))
    return staged.withColumn(out, cell).drop("_lat_idx", "_lon_idx", "_valid")
