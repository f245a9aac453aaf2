"""Headered CSV scans that keep every field as text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Scan headered CSV with every column as text.

    Column names come from the header; no type is inferred and nothing is
    trimmed; an empty field is NULL. A quote inside a quoted field is doubled.
    Files whose fields hold line breaks need ``options={"multiLine": "true"}``,
    which reads each file in one task. Rows that do not parse are kept with
    what could be read. ``columns`` selects the columns later steps use, so
    the scan can prune the rest.
    """
    reader = (
        spark.read.format("csv")
        .option("header", "true")
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "false")
        .option("escape", '"')
    )
    if options:
        reader = reader.options(**options)
    df = reader.load(path if isinstance(path, str) else list(path))
    return df.select(*columns) if columns else df
