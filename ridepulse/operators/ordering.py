"""Global time order for exports.

A global sort range-partitions rows by the sort key. If many rows share one
time (or all have a NULL time), a sort on time alone would send them all to
one task; a tie-breaker column in the key lets the range partitioner split
such a run over several tasks. Ties may come out in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_time(df: DataFrame, time_col: str, tie_cols: Sequence[str] | None = None) -> DataFrame:
    """Ascending by ``time_col`` with NULLs first, ties split by a tie-breaker.

    With ``tie_cols`` the tie-breaker is a hash of those columns, which should
    tell rows apart. Without them each partition is first put in order of its
    rows' content and the place in it breaks ties: exact copies get different
    places, and a retried task gives each row the same ones again.
    """
    if tie_cols:
        tie = F.xxhash64(*tie_cols)
    else:
        df, tie = df.sortWithinPartitions(F.xxhash64(*df.columns)), F.monotonically_increasing_id()
    return df.orderBy(F.col(time_col).asc_nulls_first(), tie.asc())
