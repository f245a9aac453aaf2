"""Stored topic records as the steps in which a live job would have read them.

A replay runs a job once per step, each time from its checkpoint with only that
step's records to read, so a bucket is closed and a late record dropped exactly
as in the live job. The last step is a closing record: an empty message an hour
after all others, which moves the lateness bound past every bucket that is
still open. Its own bucket stays open and is never reported.

Running the steps again, from the first or from any other on, changes nothing:
the checkpoint knows what was read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.sources.schemas import TOPIC_RECORD_SCHEMA
from ridepulse.sources.topics import TopicSource


def closing_step(spark: SparkSession, records: DataFrame, folder: str, topic: str) -> TopicSource:
    """A source with one empty message an hour after the newest of ``records``; without records, none."""
    newest = records.agg(F.max("timestamp").alias("timestamp")).filter("timestamp is not null")
    later = newest.select(F.lit(topic).alias("topic"), (F.col("timestamp") + F.expr("INTERVAL 1 HOUR")).alias("timestamp"))
    columns = [F.col(f.name) if f.name in later.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TOPIC_RECORD_SCHEMA.fields]
    later.select(*columns).coalesce(1).write.mode("overwrite").parquet(f"{folder}/closing/{topic}")
    return TopicSource(topic=topic, path=f"{folder}/closing/{{{topic}}}")


def trigger_steps(spark: SparkSession, records: DataFrame, folder: str, topic: str, triggers: list[int], trigger_col: str = "batch_id") -> list[TopicSource]:
    """Store a topic's records by the trigger that read them; one source per trigger, then the closing one.

    A trigger without records gives a source without records, so topics that
    share ``triggers`` stay in step.
    """
    stored = f"{folder}/triggers/{topic}"
    names = [f.name for f in TOPIC_RECORD_SCHEMA.fields]
    records.select(*names, trigger_col).write.mode("overwrite").partitionBy(trigger_col).parquet(stored)
    steps = [TopicSource(topic=topic, path=f"{stored}/{trigger_col}={{{number}}}") for number in triggers]
    return [*steps, closing_step(spark, spark.read.parquet(stored), folder, topic)] if triggers else []
