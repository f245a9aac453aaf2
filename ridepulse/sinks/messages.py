"""Publishing rows as keyed JSON messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.sinks.keyed import Target, write_batch_rows


@dataclass(frozen=True)
class TopicTarget:
    """A topic to publish to: Kafka when ``bootstrap_servers`` is set, else files at ``path``."""

    topic: str
    bootstrap_servers: str | None = None
    path: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


def to_keyed_messages(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """One ``(key, value)`` message per row.

    ``key`` joins the key fields' text with commas, a NULL part written as
    empty text so that no row loses its message; ``value`` is a JSON object
    of the row's non-NULL fields.
    """
    key = F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key_cols])
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return df.select(key.alias("key"), value.alias("value"))


def publish_batch(messages: DataFrame, target: TopicTarget, batch_id: int) -> None:
    """Publish one micro-batch of ``timestamp, key, value``; in files, a retried batch replaces its own messages.

    Kafka stamps messages when they arrive, and keeps what it got, so there a
    batch that is retried after a failure may repeat messages.
    """
    if target.bootstrap_servers:
        opts = {"kafka.bootstrap.servers": target.bootstrap_servers, "topic": target.topic, **target.options}
        messages.select("key", "value").write.format("kafka").options(**opts).save()
        return
    write_batch_rows(messages, Target(target.topic, target.file_format, target.path, target.options), batch_id)


def publish_keyed(df: DataFrame, target: TopicTarget, key_cols: Sequence[str]) -> None:
    """Publish every row of ``df`` to a topic as a keyed JSON message.

    The write is distributed: every task sends its own rows. File targets
    are replaced as a whole, so publishing again leaves one copy.
    """
    messages = to_keyed_messages(df, key_cols)
    if target.bootstrap_servers:
        opts = {"kafka.bootstrap.servers": target.bootstrap_servers, "topic": target.topic}
        opts.update(target.options)
        messages.write.format("kafka").options(**opts).save()
        return
    if target.path is None:
        raise ValueError("a topic target needs either bootstrap_servers or path")
    messages.write.mode("overwrite").format(target.file_format).options(**target.options).save(target.path)
