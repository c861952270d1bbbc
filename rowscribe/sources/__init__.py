"""Sources: tables read with declared schemas, and legacy byte texts."""

from rowscribe.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
