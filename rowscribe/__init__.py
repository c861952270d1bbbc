"""rowscribe: export Spark tables as delimited text documents, at scale.

Records are rendered by Spark column expressions that run with the query
feeding them: nested-path projection, printf formats and computed columns;
typed printing of numbers, booleans and timestamps; null tokens, line-break
normalisation, conditional quoting, any delimiter and record terminator;
ordered multi-table documents with header, footer, ``sep=`` hint and
byte-order mark; and charset conversion with an explicit policy for text
the target charset cannot hold.

    from rowscribe import Dialect, export
    doc = export(orders, extract=["o_orderkey", ("o_totalprice", "%.2f")],
                 header=["Order", "Total"], position="o_orderkey")
    doc.write("s3://bucket/exports/orders")
"""

from rowscribe.dialect import DEFAULT, Dialect
from rowscribe.errors import (
    CharsetError,
    DialectError,
    ExportError,
    FormatError,
    NestedCellError,
    NotTabularError,
    PathError,
    UnknownDatasetError,
    UnmappableError,
)
from rowscribe.operators.projection import python_cell
from rowscribe.plans.document import Document, export, export_groups, layout

__all__ = [
    "DEFAULT",
    "CharsetError",
    "Dialect",
    "DialectError",
    "Document",
    "ExportError",
    "FormatError",
    "NestedCellError",
    "NotTabularError",
    "PathError",
    "UnknownDatasetError",
    "UnmappableError",
    "export",
    "export_groups",
    "layout",
    "python_cell",
]
