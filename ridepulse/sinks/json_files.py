"""JSON-lines exports in time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridepulse.operators.ordering import sort_by_time


def write_json(
    df: DataFrame,
    path: str,
    *,
    time_col: str | None = None,
    tie_cols: Sequence[str] | None = None,
    single_file: bool = False,
) -> None:
    """Replace the folder ``path`` with uncompressed JSON lines.

    With ``time_col`` the rows are written in ascending time order, NULLs
    first: parts are range-sorted, so reading the files in name order and
    their lines in order never sees the time decrease. ``single_file``
    writes one file, sorted by the one task that writes it. NULL fields are
    left out of their line.
    """
    if single_file:
        out = df.repartition(1)
        out = out.sortWithinPartitions(F.col(time_col).asc_nulls_first()) if time_col else out
    else:
        out = sort_by_time(df, time_col, tie_cols) if time_col else df
    out.write.mode("overwrite").option("compression", "none").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType, time_col: str | None = None) -> DataFrame:
    """Rows of a JSON-lines folder with a fixed schema, in time order when ``time_col`` is given."""
    df = spark.read.schema(schema).json(path)
    return sort_by_time(df, time_col) if time_col else df
