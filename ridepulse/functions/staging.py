"""Computing costly expressions once per row.

When a filter follows a projection, the optimizer pushes the filter below
it and substitutes the projected expressions into the filter, so a costly
expression (parsing text, for instance) runs once for the filter and again
for the projection. Expressions handed out by a generator are not
substituted: a filter on them stays above the generator. ``select_once``
wraps the expressions in a one-row generator for that reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(df: DataFrame, keep: Sequence[str], columns: Sequence[Column]) -> DataFrame:
    """``df.select(*keep, *columns)``, with ``columns`` (each aliased) computed exactly once per row."""
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))
