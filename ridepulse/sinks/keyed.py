"""Keyed result stores: a search index and an upsert table.

Streaming reports are written once per micro-batch and must survive a
retried batch. Every write here is keyed: search documents get an id made
from the key columns, so a rewrite replaces documents instead of adding
them, and table rows are upserted on their key.

Live targets use the connectors' data-source formats
(``org.elasticsearch.spark.sql`` for the index, ``phoenix`` for the table).
A target with a file format (Parquet by default) keeps the same semantics
on a shared folder: each batch id owns one partition of the folder, which a
retry overwrites, and reading takes the latest batch's row per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COL = "batch_id"
DOC_ID_COL = "doc_id"

INDEX_FORMAT = "org.elasticsearch.spark.sql"
TABLE_FORMAT = "phoenix"
FILE_FORMATS = {"parquet", "orc", "json"}


@dataclass(frozen=True)
class Target:
    """Where a keyed store lives: an index or table name and a data-source format.

    For file formats, ``path`` is the folder that holds the store.
    ``options`` go to the writer (for example ``es.nodes`` or ``zkUrl``).
    """

    name: str
    format: str = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_files(self) -> bool:
        return self.format in FILE_FORMATS


def document_id(key_cols: Sequence[str]) -> Column:
    """A document id made from key columns: a JSON array of their texts, NULL kept distinct."""
    return F.to_json(F.array(*[F.col(k).cast("string") for k in key_cols]))


def _write_batch(df: DataFrame, target: Target, batch_id: int) -> None:
    if target.path is None:
        raise ValueError(f"file target {target.name} needs a path")
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .format(target.format)
        .options(**target.options)
        .save(target.path)
    )


def write_index(df: DataFrame, target: Target, id_cols: Sequence[str], batch_id: int = 0) -> None:
    """Index rows as documents whose id is made from ``id_cols``; rewriting replaces documents."""
    docs = df.withColumn(DOC_ID_COL, document_id(id_cols))
    if target.is_files:
        _write_batch(docs, target, batch_id)
        return
    opts = {"es.resource": target.name, "es.mapping.id": DOC_ID_COL, "es.mapping.exclude": DOC_ID_COL}
    opts.update(target.options)
    docs.write.format(target.format).options(**opts).mode("append").save()


def upsert_table(df: DataFrame, target: Target, key_cols: Sequence[str], batch_id: int = 0) -> None:
    """Upsert rows into a table keyed on ``key_cols``; a retried batch id changes nothing."""
    if target.is_files:
        _write_batch(df, target, batch_id)
        return
    opts = {"table": target.name}
    opts.update(target.options)
    # The Phoenix connector turns every row into an UPSERT on the table's primary key.
    df.write.format(target.format).options(**opts).mode("overwrite").save()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def _stored(spark: SparkSession, target: Target, schema: StructType | None) -> DataFrame:
    """The rows of a file target with their batch id; empty (of ``schema``) when nothing is stored."""
    if target.path is None:
        raise ValueError(f"file target {target.name} needs a path")
    if schema is None:
        return spark.read.format(target.format).load(target.path)
    full = StructType([*schema.fields, StructField(BATCH_COL, LongType(), True)])
    if not path_exists(spark, target.path):
        return spark.createDataFrame([], full)
    return spark.read.format(target.format).schema(full).load(target.path)


def read_latest(
    spark: SparkSession, target: Target, key_cols: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """A keyed store as it stands: for a file target, the latest batch's row for every key.

    One ``max_by`` aggregation per key, partially aggregated before the
    shuffle. Returns the stored columns without the batch id. ``schema``
    (the stored rows' columns) lets an empty store read back as an empty
    table.
    """
    if not target.is_files:
        named = {"es.resource" if target.format == INDEX_FORMAT else "table": target.name}
        return spark.read.format(target.format).options(**named | dict(target.options)).load()
    stored = _stored(spark, target, schema)
    values = [c for c in stored.columns if c not in set(key_cols) and c != BATCH_COL]
    latest = stored.groupBy(*key_cols).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_row"))
    return latest.select(*key_cols, *[F.col("_row").getField(v).alias(v) for v in values])


def write_batch_rows(df: DataFrame, target: Target, batch_id: int) -> None:
    """Store a micro-batch's rows under its batch id in a file target; a retry replaces them."""
    _write_batch(df, target, batch_id)


def read_batches(spark: SparkSession, target: Target, schema: StructType | None = None) -> DataFrame:
    """Every row stored by :func:`write_batch_rows`, with its ``batch_id``."""
    return _stored(spark, target, schema)
