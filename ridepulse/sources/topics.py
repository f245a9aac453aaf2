"""Topic sources: read records from Kafka or from topic dumps, and decode them.

A topic record has the columns a Kafka source yields (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``).
The same reader serves a live Kafka topic and files holding those columns
(for backfills, replays and tests), as a table or as a stream. Decoding turns
the UTF-8 JSON value into a struct of a fixed schema.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from ridepulse.sources.schemas import TOPIC_RECORD_SCHEMA

RECORD_COLUMNS = ["partition", "offset", "timestamp", "key", "value"]


class DataLossError(RuntimeError):
    """Raised when a topic's offsets have gaps, so records would be skipped."""


@dataclass(frozen=True)
class TopicSource:
    """Where the records of one topic come from.

    With ``bootstrap_servers`` set, records come from Kafka topic ``topic``.
    Otherwise they come from files at ``path`` (format ``file_format``) that
    hold the topic-record columns; a streaming read of files takes a folder or
    a glob, and a single file is read through a glob that matches only it.
    """

    topic: str
    bootstrap_servers: str | None = None
    path: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def files(cls, path: str, topic: str | None = None, file_format: str = "parquet") -> TopicSource:
        return cls(topic=topic or path.rstrip("/").rsplit("/", 1)[-1], path=path, file_format=file_format)

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def _kafka_options(source: TopicSource, fail_on_data_loss: bool) -> dict[str, str]:
    opts = {
        "kafka.bootstrap.servers": source.bootstrap_servers,
        "subscribe": source.topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true" if fail_on_data_loss else "false",
    }
    opts.update(source.options)
    return opts


def _is_single_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def _stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders and globs as they are, a file as a glob."""
    if any(ch in path for ch in "*?[{") or not _is_single_file(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def offsets_have_gaps(records: DataFrame) -> bool:
    """True when some partition's offsets are not one unbroken run.

    One aggregate over two columns; its result has one row per topic
    partition, so only that small result reaches the driver.
    """
    spans = records.groupBy("partition").agg(
        F.count_distinct("offset").alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    return spans.filter(F.col("n") != F.col("hi") - F.col("lo") + F.lit(1)).limit(1).count() > 0


def fail_on_gaps(records: DataFrame, source: TopicSource) -> None:
    if offsets_have_gaps(records):
        raise DataLossError(f"topic {source.topic}: offsets have gaps at {source.path}")


def read_topic(
    spark: SparkSession,
    source: TopicSource,
    *,
    streaming: bool = False,
    fail_on_data_loss: bool = True,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Every record of a topic from its earliest offset.

    Returns ``partition, offset, timestamp, key, value``; values are the raw
    bytes. Kafka reads subscribe from the earliest offset and fail on lost
    offsets. A read of files checks that offsets have no gaps and fails rather
    than skip records; a stream checks the files that are there when it starts. ``max_per_trigger`` bounds a stream's micro-batch
    (offsets for Kafka, files for file sources).
    """
    if source.is_kafka:
        opts = _kafka_options(source, fail_on_data_loss)
        if streaming:
            if max_per_trigger:
                opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
            df = spark.readStream.format("kafka").options(**opts).load()
        else:
            opts.setdefault("endingOffsets", "latest")
            df = spark.read.format("kafka").options(**opts).load()
        return df.select(*RECORD_COLUMNS)

    if source.path is None:
        raise ValueError("a topic source needs either bootstrap_servers or path")
    if streaming:
        if fail_on_data_loss:
            stored = spark.read.format(source.file_format).schema(TOPIC_RECORD_SCHEMA).options(**source.options)
            fail_on_gaps(stored.load(source.path), source)
        reader = spark.readStream.format(source.file_format).schema(TOPIC_RECORD_SCHEMA).options(**source.options)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
        return reader.load(_stream_path(spark, source.path)).select(*RECORD_COLUMNS)

    df = spark.read.format(source.file_format).options(**source.options).load(source.path)
    df = df.select(*RECORD_COLUMNS)
    if fail_on_data_loss:
        fail_on_gaps(df, source)
    return df


END_MARK = "_end"


def one_object(text: Column, schema: StructType) -> Column:
    """JSON text parsed by ``schema``, NULL unless it is exactly one object.

    The text is parsed as the first element of a JSON array that a mark ends.
    Only one whole object leaves two elements, its own and the mark.
    """
    marked = StructType([*schema.fields, StructField(END_MARK, IntegerType())])
    whole = F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":1}}]'))
    return F.when(F.is_valid_utf8(text), F.from_json(whole, ArrayType(marked, True), {"allowSingleQuotes": "false"}))


def only_object(parsed: Column) -> Column:
    """What :func:`one_object` parsed, as a struct; NULL if it was not one object."""
    return F.when((F.size(parsed) == 2) & (parsed[1][END_MARK] == 1), parsed[0])


def is_malformed(value: Column) -> Column:
    """Whether a record's value is anything but one UTF-8 JSON object; ``NaN`` counts as a number, infinities don't.

    Quoted text is matched without backtracking, which would take stack for every character of it.
    """
    text = value.cast("string")
    unquoted = F.regexp_replace(text, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    infinite = (text.contains("INF") | text.contains("Infinity")) & unquoted.rlike("INF|Infinity")
    return only_object(one_object(text, StructType([]))).isNull() | infinite


def _may_be_mistyped(text: Column, first: Column, fields: list[StructField]) -> Column:
    """Whether a parsed field might come from JSON of another kind, as the parser puts numbers in text and ``"NaN"`` in doubles."""
    quoted_number = [text.contains(word) for word in ('NaN"', 'INF"', 'Infinity"')]
    unquoted_text = [F.substring(first[f.name], 1, 1).isin(*"-+0123456789tfNI{[") for f in fields if isinstance(f.dataType, StringType)]
    return reduce(or_, [F.coalesce(doubt, F.lit(False)) for doubt in quoted_number + unquoted_text])


def decode_fields(
    records: DataFrame, schema: StructType, keep: tuple[str, ...] = ("partition", "offset", "timestamp")
) -> DataFrame:
    """Topic records with their payload decoded into flat columns: ``keep`` plus one column per schema field.

    Each value is read as one UTF-8 JSON object. Names match case-sensitively
    and unknown names are ignored; a missing field, or one whose JSON value does
    not fit its type, is NULL: text fills only text fields and numbers only
    numeric ones. A value that is not exactly one JSON object (malformed,
    truncated, empty, ``null``, an array, or an object followed by more text)
    makes every field NULL.

    The JSON text is parsed once per record, and once more for the few whose
    values leave open whether they were quoted. The fields come out of a
    generator (``inline_outer`` over a one-element array), so filters on payload
    fields stay above the parse instead of being pushed below it with a second
    copy of the parse.
    """
    text, one = F.col("_text"), F.col("_one")
    staged = records.select(*keep, F.col("value").cast("string").alias("_text"))
    staged = staged.select(*keep, "_text", only_object(one_object(text, schema)).alias("_one"))
    loose = [f for f in schema.fields if isinstance(f.dataType, (StringType, DoubleType))]
    kinds = only_object(one_object(text, StructType([StructField(f.name, VariantType()) for f in loose])))

    def fitting(kind: Column, field: StructField) -> Column:
        quoted = F.schema_of_variant(kind[field.name]) == "STRING"
        return F.when(quoted if isinstance(field.dataType, StringType) else ~quoted, one[field.name])

    # In a lambda, as code for rare records would make the code for all others too large to be compiled well.
    checked = F.transform(
        F.array(kinds),
        lambda kind: F.struct(*[(fitting(kind, f) if f in loose else one[f.name]).alias(f.name) for f in schema.fields]),
    )
    plain = F.struct(*[one[f.name].alias(f.name) for f in schema.fields])
    return staged.select(*keep, F.inline_outer(F.when(_may_be_mistyped(text, one, loose), checked).otherwise(F.array(plain))))


def decode_messages(records: DataFrame, schema: StructType) -> DataFrame:
    """Topic records as ``partition, offset, timestamp, data`` with ``data`` decoded by ``schema``.

    One row per record, repeated and malformed records included.
    """
    flat = decode_fields(records, schema)
    return flat.select(
        "partition", "offset", "timestamp", F.struct(*[F.col(f.name) for f in schema.fields]).alias("data")
    )
