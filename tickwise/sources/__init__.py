"""Readers for stored tables and topics, and the folder sinks jobs write to."""

from tickwise.sources.tables import read_table
from tickwise.sources.topics import read_kafka_stream, read_topic, read_topic_stream

__all__ = ["read_table", "read_topic", "read_topic_stream", "read_kafka_stream"]
