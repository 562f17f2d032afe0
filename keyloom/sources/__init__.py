"""Readers for keyed record logs: files, streams of files, and Kafka."""

from keyloom.sources.records import (
    RECORD_SCHEMA,
    distinct_records,
    read_kafka_records,
    read_record_stream,
    read_records,
    table_path,
)

__all__ = [
    "RECORD_SCHEMA",
    "distinct_records",
    "read_kafka_records",
    "read_record_stream",
    "read_records",
    "table_path",
]
