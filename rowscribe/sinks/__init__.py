"""Writers for rendered documents."""

from rowscribe.sinks.text import write_document, write_partitioned, write_single_file

__all__ = ["write_document", "write_partitioned", "write_single_file"]
