"""Readers at the input edge of the jobs."""

from plover.sources.files import csv_scan, read_table, text_scan
from plover.sources.messages import (MESSAGE_SCHEMA, message_stream,
                                     message_stream_attrs, table_stream)

__all__ = ["MESSAGE_SCHEMA", "csv_scan", "message_stream", "message_stream_attrs",
           "read_table", "table_stream", "text_scan"]
