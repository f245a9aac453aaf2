"""Sinks: JSON exports, keyed index and table writes, keyed messages."""

from ridepulse.sinks.json_files import read_json, write_json
from ridepulse.sinks.keyed import (
    Target,
    document_id,
    read_batches,
    read_latest,
    upsert_table,
    write_batch_rows,
    write_index,
)
from ridepulse.sinks.messages import TopicTarget, publish_keyed, to_keyed_messages

__all__ = [
    "Target",
    "TopicTarget",
    "document_id",
    "publish_keyed",
    "read_json",
    "read_batches",
    "read_latest",
    "to_keyed_messages",
    "upsert_table",
    "write_batch_rows",
    "write_index",
    "write_json",
]
