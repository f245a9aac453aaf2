"""Exact medians per group, without bringing a group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, key: str, value: Column, step: float) -> DataFrame:
    """``key, median`` of the non-NULL values of each group: the middle one, or the mean of the two middle ones.

    Rows are first counted per value, then per bin of width ``step``. The bins
    tell which one or two hold the middle, and only their values are sorted. NaN
    is above every number. ``step`` should give a group some hundreds of bins;
    any width is right. Groups without values are left out. ``key`` may be a
    struct, whose NULL fields equal each other.
    """
    value = value.cast("double")
    bins = F.when(F.isnan("value"), F.lit(float("inf"))).otherwise(F.floor(F.col("value") / step).cast("double"))
    counts = rows.select(key, value.alias("value")).filter("value is not null").groupBy(key, "value").agg(F.count("*").alias("n")).withColumn("bin", bins)

    in_order, whole = Window.partitionBy(key).orderBy("bin"), Window.partitionBy(key)
    ranked = counts.groupBy(key, "bin").agg(F.sum("n").alias("n")).select(
        key, "bin", (F.sum("n").over(in_order) - F.col("n")).alias("before"), F.sum("n").over(whole).alias("total"), "n"
    )
    middle = {"low": F.floor((F.col("total") + 1) / 2), "high": F.floor(F.col("total") / 2) + 1}
    holding = ranked.withColumns(middle).filter("before < high and before + n >= low").drop("n", "total")

    inside = Window.partitionBy(key, "bin").orderBy("value")
    reached = F.col("before") + F.sum("n").over(inside)
    found = counts.join(holding, [key, "bin"]).withColumn("reached", reached)
    wanted = found.filter("reached >= low and reached - n < high")
    return wanted.groupBy(key).agg(((F.min("value") + F.max("value")) / 2).alias("median"))
