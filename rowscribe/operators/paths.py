"""Dotted paths through nested records, resolved against a schema.

A path without a dot names a top-level column; each dot descends one step:

* into a struct by field name,
* into a map by key,
* into a list by a 0-based numeric index,
* into JSON object text held in a string column (the rest of the path is
  followed inside the JSON; members print as their JSON text),
* into a variant value.

Names match exactly, in case too (``item.Name`` and ``item.name`` are two
keys), although Spark's own column lookup ignores case.  A missing or null
step anywhere yields null and keeps the row, so records whose keys differ
from row to row export with empty cells.  Resolution happens on the driver
against ``df.schema``; what remains per row is plain field, key and index
access that Catalyst prunes and pushes like any other projection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INDEX = re.compile(r"^[0-9]+$")
_JSON_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


@dataclass(frozen=True)
class Resolved:
    path: str
    column: Column
    dtype: T.DataType
    missing: bool = False
    strict_failure: bool = False


def split_path(path: str) -> list[str]:
    return path.split(".") if "." in path else [path]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _json_path(segments: list[str]) -> str:
    out = "$"
    for seg in segments:
        if _INDEX.match(seg):
            out += f"[{seg}]"
        elif _JSON_NAME.match(seg):
            out += "." + seg
        else:
            out += "['" + seg.replace("'", "\\'") + "']"
    return out


def _unique_struct(col: Column, dtype: T.StructType) -> tuple[Column, T.StructType, dict[str, str]]:
    """Rename struct fields positionally when names collide ignoring case, so
    an exact-case name can be looked up without ambiguity."""
    names = dtype.fieldNames()
    if len({n.lower() for n in names}) == len(names):
        return col, dtype, {n: n for n in names}
    renamed = T.StructType(
        [T.StructField(f"f{i}", f.dataType, f.nullable) for i, f in enumerate(dtype.fields)]
    )
    return col.cast(renamed), renamed, {n: f"f{i}" for i, n in enumerate(names)}


def _missing(path: str, strict_failure: bool) -> Resolved:
    return Resolved(path, F.lit(None).cast("string"), T.NullType(), True, strict_failure)


def resolve(schema: T.StructType, path: str, top: dict[str, str] | None = None) -> Resolved:
    """Resolve ``path`` against ``schema``.

    ``top`` maps exact top-level names to the column names to use, for
    frames whose names collide ignoring case (see :func:`exact_names`).
    """
    segments = split_path(path)
    fields = {f.name: f for f in schema.fields}
    first = segments[0]
    if first not in fields:
        return _missing(path, True)
    name = (top or {}).get(first, first)
    col: Column = F.col(_quoted(name))
    dtype = fields[first].dataType
    rest = segments[1:]
    while rest:
        seg = rest[0]
        if isinstance(dtype, T.StructType):
            col, dtype, names = _unique_struct(col, dtype)
            exact = dict(zip(names.keys(), dtype.fields))
            if seg not in exact:
                return _missing(path, True)
            col = col.getField(names[seg])
            dtype = exact[seg].dataType
        elif isinstance(dtype, T.MapType):
            key_type = dtype.keyType
            if isinstance(key_type, (T.StringType, T.CharType, T.VarcharType)):
                key = F.lit(seg)
            elif isinstance(key_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)) and re.match(
                r"^-?[0-9]+$", seg
            ):
                key = F.lit(int(seg)).cast(key_type)
            else:
                return _missing(path, False)
            col = F.try_element_at(col, key)
            dtype = dtype.valueType
        elif isinstance(dtype, T.ArrayType):
            if not _INDEX.match(seg):
                return _missing(path, True)
            col = F.try_element_at(col, F.lit(int(seg) + 1))
            dtype = dtype.elementType
        elif isinstance(dtype, (T.StringType, T.CharType, T.VarcharType)):
            col = F.get_json_object(col, _json_path(rest))
            dtype = T.StringType()
            rest = []
            continue
        elif isinstance(dtype, T.VariantType):
            col = F.try_variant_get(col, _json_path(rest), "string")
            dtype = T.StringType()
            rest = []
            continue
        else:
            return _missing(path, True)
        rest = rest[1:]
    return Resolved(path, col, dtype)


def failing_paths(schema: T.StructType, paths: list[str]) -> list[str]:
    """Strict check: paths whose first segment is no top-level column, or
    whose later segment names a missing struct field (map keys and list
    indexes never fail), in the order given."""
    return [p for p in paths if resolve(schema, p).strict_failure]


def exact_names(columns: list[str]) -> dict[str, str] | None:
    """If column names collide ignoring case, safe positional names for the
    colliding ones (others keep their names)."""
    lowered = [c.lower() for c in columns]
    if len(set(lowered)) == len(columns):
        return None
    return {c: (f"_col{i}" if lowered.count(c.lower()) > 1 else c) for i, c in enumerate(columns)}


def _continuation(dtype: T.DataType) -> str:
    """Regex for what may follow a value of ``dtype`` in a valid path."""
    if isinstance(dtype, T.StructType):
        children = "|".join(re.escape(f.name) + _continuation(f.dataType) for f in dtype.fields)
        return rf"(\.({children}))?" if children else ""
    if isinstance(dtype, T.MapType):
        return r"(\.[^.]*" + _continuation(dtype.valueType) + ")?"
    if isinstance(dtype, T.ArrayType):
        return r"(\.[0-9]+" + _continuation(dtype.elementType) + ")?"
    if isinstance(dtype, (T.StringType, T.CharType, T.VarcharType, T.VariantType)):
        return r"(\..*)?"
    return ""


def valid_path_regex(schema: T.StructType) -> str:
    """A Java regex matching exactly the paths :func:`failing_paths` accepts,
    so a table of column specs can be checked by a Spark job."""
    tops = "|".join(re.escape(f.name) + _continuation(f.dataType) for f in schema.fields)
    return rf"^({tops})$"
