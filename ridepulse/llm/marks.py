"""Finding the few rows that a join is about before any row is moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18
"""Rows, of 64 bits each, in the bitmap of wanted keys."""


def marks(wanted: DataFrame, keys: list[str]) -> tuple[DataFrame, Column]:
    """A bitmap of fixed size over the hashes of the wanted keys, and whether a row's keys are marked in it.

    It goes to every task: at most ``SLOTS`` rows, however many keys there are.
    """
    place = F.xxhash64(*keys)
    slot, bit = F.pmod(place, F.lit(SLOTS)), F.shiftrightunsigned(place, 58).cast("int")
    found = wanted.groupBy(slot.alias("slot")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    return F.broadcast(found), (slot == F.col("slot")) & (F.getbit("bits", bit) == 1)


def likely(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` without most of those whose ``keys`` are not in ``wanted``."""
    return rows.join(*marks(wanted, keys)).select(rows.columns)


def parted(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: the likely ones, and all others, whose ``keys`` are surely not in ``wanted``.

    A join with ``wanted`` needs to move the first part only.
    """
    return likely(rows, wanted, keys), rows.join(*marks(wanted, keys), "left_anti")


def without(rows: DataFrame, unwanted: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` whose ``keys`` are not in ``unwanted``, which is computed once; rows with a NULL key stay."""
    unwanted = unwanted.select(keys).distinct().withColumn("is_unwanted", F.lit(True)).checkpoint()
    doubtful, others = parted(rows, unwanted, keys)
    # Not an anti join: the optimizer would do it first, for all rows.
    return others.union(doubtful.join(unwanted, keys, "left").filter("is_unwanted is null").select(rows.columns))
