"""Structured Streaming exports: delimited records appended as batches complete."""

from rowscribe.streaming.export import read_record_index, start_export
from rowscribe.streaming.groups import read_group_records, start_group_export

__all__ = ["read_group_records", "read_record_index", "start_export", "start_group_export"]
