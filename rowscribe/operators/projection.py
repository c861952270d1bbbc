"""Column specs: which cells a record holds, compiled to Spark Columns.

An entry of a column spec is one of

* ``"path"`` -- a column or dotted path (see :mod:`rowscribe.operators.paths`);
* ``("path", "%fmt")`` -- the value at the path through a printf template
  (:mod:`rowscribe.functions.printf`); ``("path",)`` or an empty format means
  no template; a mapping ``{"path": ..., "format": ...}`` is read the same way;
* a ``Column`` -- a computed cell over the record's columns;
* a callable ``f(record) -> Column`` -- a computed cell; ``record[path]``
  resolves a path with the same lenient rules.  For logic that has no
  Column form, wrap it with :func:`python_cell`.

Formats apply before the null token, so a formatted null prints the
template's zero (``0``, ``0.00``) or an empty string, never the token.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowscribe.errors import NestedCellError, PathError
from rowscribe.functions.printf import format_cell
from rowscribe.functions.stringify import is_nested
from rowscribe.operators.paths import Resolved, exact_names, failing_paths, resolve


@dataclass(frozen=True)
class Cell:
    name: str
    column: Column
    dtype: T.DataType
    formatted: bool = False


class Record:
    """What a computed-column function sees: path lookup on the current row."""

    def __init__(self, df: DataFrame, top: dict[str, str] | None):
        self.df = df
        self._top = top
        self._schema = df.schema

    def __getitem__(self, path: str) -> Column:
        return resolve(self._schema, path, self._top).column

    def resolve(self, path: str) -> Resolved:
        return resolve(self._schema, path, self._top)


def spec_entry(entry: Any) -> tuple[str, str | None] | None:
    """(path, format) of a path entry, or None for computed entries."""
    if isinstance(entry, Column):  # which seems to have every attribute
        return None
    if isinstance(entry, str):
        return entry, None
    if isinstance(entry, Mapping):
        return entry["path"], entry.get("format")
    if hasattr(entry, "asDict"):
        d = entry.asDict()
        return d["path"], d.get("format")
    if isinstance(entry, (tuple, list)) and entry and isinstance(entry[0], str):
        return entry[0], (entry[1] if len(entry) > 1 else None)
    return None


def spec_paths(extract: Sequence[Any]) -> list[str]:
    return [e[0] for e in (spec_entry(x) for x in extract) if e is not None]


def check_extract(schema: T.StructType, extract: Sequence[Any], strict: bool = False) -> None:
    """Plan-time checks: nested values as cells and, when strict, unknown paths."""
    paths = spec_paths(extract)
    if strict:
        bad = failing_paths(schema, paths)
        if bad:
            raise PathError(bad)
    nested = []
    for entry in extract:
        pe = spec_entry(entry)
        if pe is None:
            continue
        r = resolve(schema, pe[0])
        if not r.missing and is_nested(r.dtype):
            nested.append(pe[0])
    if nested:
        raise NestedCellError(nested)


def prepare(df: DataFrame) -> tuple[DataFrame, dict[str, str] | None]:
    """Give columns whose names collide ignoring case positional names."""
    top = exact_names(df.columns)
    if top is None:
        return df, None
    return df.toDF(*[top[c] for c in df.columns]), top


def compile_extract(
    df: DataFrame,
    extract: Sequence[Any],
    strict: bool = False,
    top: dict[str, str] | None = None,
    schema: T.StructType | None = None,
) -> list[Cell]:
    """Turn a column spec into cells, checking it against ``df``'s schema first."""
    schema = schema or df.schema
    check_extract(schema, extract, strict)
    cells: list[Cell] = []
    record = Record(df, top)
    for i, entry in enumerate(extract):
        pe = spec_entry(entry)
        if pe is not None:
            path, fmt = pe
            r = resolve(schema, path, top)
            if fmt:
                cells.append(Cell(path, format_cell(r.column, r.dtype, fmt, path), T.StringType(), True))
            else:
                cells.append(Cell(path, r.column, r.dtype))
            continue
        col = entry if isinstance(entry, Column) else None
        if col is None and callable(entry):
            col = entry(record)
        if not isinstance(col, Column):
            raise TypeError(f"column spec entry {i} is neither a path nor a Column nor a function")
        dtype = df.select(col.alias("_v")).schema["_v"].dataType
        if is_nested(dtype):
            raise NestedCellError([f"computed column {i}"])
        cells.append(Cell(f"computed column {i}", col, dtype))
    return cells


def passthrough_cells(df: DataFrame, skip: Sequence[str] = ()) -> list[Cell]:
    """Every top-level value of the row, in column order."""
    cells = []
    nested = []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        if is_nested(f.dataType):
            nested.append(f.name)
        cells.append(Cell(f.name, F.col("`" + f.name.replace("`", "``") + "`"), f.dataType))
    if nested:
        raise NestedCellError(nested)
    return cells


def python_cell(fn: Callable[[Any], Any], columns: Sequence[str], return_type: T.DataType = T.StringType()):
    """A computed column backed by Python, for logic with no Column form.

    ``fn`` receives a pandas DataFrame of ``columns`` for a batch of rows and
    returns a Series; it runs vectorised through Arrow, one batch at a time.
    Range-sorted exports sample their input first, so ``fn`` must be
    deterministic.
    """
    @F.pandas_udf(return_type)
    def _cell(s: pd.DataFrame) -> pd.Series:
        return pd.Series(fn(s))

    def build(record: Record) -> Column:
        return _cell(F.struct(*[record[c].alias(c) for c in columns]))

    return build
