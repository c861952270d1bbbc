"""Records: typed cells to one line of delimited text per row.

The stages run in a fixed order, which is observable: format, empty-row
filter, null token, line-break normalisation, quoting, joining, record
terminator.  So a null token holding a space is quoted, and a cell whose
line breaks became spaces may no longer need quotes.

The work is staged in separate projections (cell text, then quoting, then
joining) so that each quoting test reads a plain column instead of
repeating the expression that produced it.  All of it is built-in
expressions, fused by whole-stage code generation with the scan and any
filter of the query that feeds the export.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowscribe.dialect import Dialect
from rowscribe.functions.stringify import cell_text, charset_of_text, is_nested
from rowscribe.functions.text import (
    apply_eol,
    join_cells,
    normalise_newlines,
    quote,
    special_characters,
)
from rowscribe.errors import NestedCellError
from rowscribe.operators.projection import Cell

BODY = "_body"


def _specials(d: Dialect) -> list[str]:
    if not d.quoting:
        return []
    return special_characters(d.delimiter, d.enclosure, d.escape)


def token_text(d: Dialect) -> Column:
    """The null token after line-break normalisation and quoting (a literal)."""
    return quote(normalise_newlines(F.lit(d.null), d.newline), d.delimiter, d.enclosure, d.escape)


def or_token(text: Column, token: Column) -> Column:
    """``coalesce(text, token)``, written so that both branch conditions read
    ``text``.

    That makes ``text`` a common subexpression, which whole-stage code
    generation evaluates once, in a method of its own when it is long.  A
    record of many long cell expressions (doubles, printf templates) then
    keeps every generated method under the JIT's size limit; as one method
    it would run interpreted, several times slower.
    """
    return F.when(text.isNotNull(), text).when(text.isNull(), token)


def in_own_method(c: Column) -> Column:
    """``c`` itself, read by two branch conditions so that it becomes a common
    subexpression and, when long, gets a generated method of its own (see
    :func:`or_token`)."""
    return F.when(c.isNotNull(), c).when(c.isNull(), c)


def _fast(cell: Cell, d: Dialect) -> Column | None:
    """A cheaper finished-cell expression for types whose text never needs
    line-break or quoting work, or always needs the same quotes."""
    if cell.formatted:
        return None
    chars = charset_of_text(cell.dtype)
    specials = _specials(d)
    if chars is not None and not any(s in chars for s in specials):
        return or_token(cell_text(cell.column, cell.dtype, cell.name, d.data_encoding), token_text(d))
    if isinstance(cell.dtype, (T.TimestampType, T.TimestampNTZType)) and (
        not d.quoting or (" " in specials and not any(ch in d.enclosure for ch in "0123456789-: "))
    ):
        text = cell_text(cell.column, cell.dtype, cell.name, d.data_encoding)
        done = F.concat(F.lit(d.enclosure), text, F.lit(d.enclosure)) if d.quoting else text
        return or_token(done, token_text(d))
    return None


def render(df: DataFrame, cells: Sequence[Cell], dialect: Dialect, keep: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows of ``df`` to the ``keep`` columns (name to expression) plus the
    record body ``_body``.

    The body has no terminator; ``eol`` has already replaced each LF in it.
    An empty column spec yields no records.
    """
    d = dialect
    keep = dict(keep or {})
    kept = [c.alias(k) for k, c in keep.items()]
    if not cells:
        return df.where(F.lit(False)).select(*kept, F.lit("").alias(BODY))
    specials = _specials(d)
    raw, normalised, quoted = [], [], []
    for i, cell in enumerate(cells):
        name = f"_c{i}"
        fast = _fast(cell, d)
        if fast is not None:
            raw.append(fast.alias(name))
            normalised.append(F.col(name))
            quoted.append(F.col(name))
            continue
        text = cell.column if cell.formatted else cell_text(cell.column, cell.dtype, cell.name, d.data_encoding)
        raw.append(or_token(text, F.lit(d.null)).alias(name))
        normalised.append(in_own_method(normalise_newlines(F.col(name), d.newline)).alias(name))
        quoted.append(in_own_method(quote(F.col(name), d.delimiter, d.enclosure, d.escape, specials)).alias(name))
    keep_cols = [F.col(k) for k in keep]
    staged = df.select(*kept, *raw).select(*keep_cols, *normalised).select(*keep_cols, *quoted)
    body = apply_eol(join_cells([F.col(f"_c{i}") for i in range(len(cells))], d.delimiter), d.eol)
    return staged.select(*keep_cols, body.alias(BODY))


def render_array(df: DataFrame, cells_col: str, dialect: Dialect, keep: Mapping[str, Column] | None = None) -> DataFrame:
    """Positional rows: one array column holds the row's cells in order.

    Rows may differ in width.  A null or empty array yields no record; an
    array of one null cell yields an empty record (just the terminator).
    """
    d = dialect
    dtype = df.schema[cells_col].dataType
    if not isinstance(dtype, T.ArrayType) or is_nested(dtype.elementType):
        raise NestedCellError([cells_col])
    elem = dtype.elementType
    specials = _specials(d)

    def one(x: Column) -> Column:
        text = normalise_newlines(F.coalesce(cell_text(x, elem, cells_col, d.data_encoding), F.lit(d.null)), d.newline)
        return quote(text, d.delimiter, d.enclosure, d.escape, specials)

    arr = F.col(cells_col)
    rows = df.where(arr.isNotNull() & (F.size(arr) > 0))
    rendered = F.array_join(F.transform(arr, one), d.delimiter)
    kept = [c.alias(k) for k, c in (keep or {}).items()]
    return rows.select(*kept, apply_eol(rendered, d.eol).alias(BODY))
