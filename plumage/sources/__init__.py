"""Readers for the landed raw tables, as batch or streaming DataFrames."""

from plumage.sources.tables import (
    kafka_messages,
    message_source,
    read_batches,
    read_messages,
    read_requests,
    request_stream,
    stream_messages,
    table_path,
)

__all__ = [
    "kafka_messages",
    "message_source",
    "read_batches",
    "read_messages",
    "read_requests",
    "request_stream",
    "stream_messages",
    "table_path",
]
