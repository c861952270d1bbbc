"""DuckDB SQL that states what an export returns, for checking the Spark
jobs against an independent engine.

The builders write the same rules (typed printing, null token, line
breaks, quoting, terminator) in DuckDB's SQL over views named like the
tables, producing rows of (section, dataset, position, line).  DuckDB has
no look-behind, so the escape rule doubles every enclosure and then undoes
the doubling directly after a backslash; for floats it prints with
``%.14g`` and rewrites the exponent form.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SqlDialect:
    delimiter: str = ","
    enclosure: str = '"'
    newline: str = "\n"
    eol: str = "\n"
    null: str = ""
    escape: bool = True


def lit(text: str) -> str:
    """A DuckDB string literal; control characters via chr()."""
    parts = []
    buf = []
    for ch in text:
        if ch in "\t\n\r":
            if buf:
                parts.append("'" + "".join(buf).replace("'", "''") + "'")
                buf = []
            parts.append(f"chr({ord(ch)})")
        else:
            buf.append(ch)
    if buf or not parts:
        parts.append("'" + "".join(buf).replace("'", "''") + "'")
    return "(" + " || ".join(parts) + ")"


def float_text(c: str) -> str:
    g = f"printf('%.14g', {c})"
    sci = f"regexp_replace(regexp_replace({g}, '^(-?[0-9])e', '\\1.0e'), 'e([+-])0*([0-9]+)$', 'E\\1\\2')"
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN isnan({c}) THEN 'NAN' WHEN {c} = 'inf'::DOUBLE THEN 'INF' "
        f"WHEN {c} = '-inf'::DOUBLE THEN '-INF' ELSE {sci} END"
    )


def fixed_text(c: str, digits: int) -> str:
    """printf %.Nf: half-up from the value's decimal form; null reads 0."""
    v = f"coalesce({c}, 0)"
    rounded = f"printf('%.{digits}f', round(CAST(CAST({v} AS VARCHAR) AS DECIMAL(38,12)), {digits}))"
    return f"CASE WHEN signbit({v}) AND {rounded} NOT LIKE '-%' THEN '-' || {rounded} ELSE {rounded} END"


def typed(c: str, kind: str) -> str:
    if kind == "str":
        return c
    if kind == "int":
        return f"CAST({c} AS VARCHAR)"
    if kind == "ts":
        return f"strftime({c}, '%Y-%m-%d %H:%M:%S')"
    if kind == "bool":
        return f"CASE WHEN {c} THEN '1' WHEN NOT {c} THEN '' END"
    if kind == "double":
        return float_text(c)
    if kind == "text":
        return c
    raise ValueError(kind)


def normalise(x: str, d: SqlDialect) -> str:
    unified = f"replace(replace({x}, chr(13) || chr(10), chr(10)), chr(13), chr(10))"
    if d.newline == "\n":
        return unified
    return f"replace({unified}, chr(10), {lit(d.newline)})"


def quote(x: str, d: SqlDialect) -> str:
    if d.enclosure == "":
        return x
    specials = [" ", d.delimiter, "\n", d.enclosure, "\t", "\r"] + (["\\"] if d.escape else [])
    test = " OR ".join(f"contains({x}, {lit(s)})" for s in dict.fromkeys(specials))
    q = lit(d.enclosure)
    doubled = f"replace({x}, {q}, {lit(d.enclosure * 2)})"
    if d.escape:
        doubled = f"replace({doubled}, {lit(chr(92) + d.enclosure * 2)}, {lit(chr(92) + d.enclosure)})"
    return f"CASE WHEN {test} THEN {q} || {doubled} || {q} ELSE {x} END"


def cell(expr: str, kind: str, d: SqlDialect) -> str:
    """A finished cell: typed text (formatted cells arrive as text), null
    token, line breaks, quoting."""
    return quote(normalise(f"coalesce({typed(expr, kind)}, {lit(d.null)})", d), d)


def record(cells: list[tuple[str, str]], d: SqlDialect) -> str:
    joined = "concat_ws(" + lit(d.delimiter) + ", " + ", ".join(cell(e, k, d) for e, k in cells) + ")"
    if d.eol != "\n":
        joined = f"replace({joined}, chr(10), {lit(d.eol)})"
    return f"{joined} || {lit(d.eol)}"


def data_rows(source: str, cells: list[tuple[str, str]], position: str, d: SqlDialect, dataset: int = 1) -> str:
    return (
        f"SELECT 2::INTEGER AS section, {dataset}::INTEGER AS dataset, CAST({position} AS BIGINT) AS position, "
        f"{record(cells, d)} AS line FROM {source}"
    )


def edge_row(section: int, values: list[str], d: SqlDialect, source: str | None = None, prefix: str = "") -> str:
    """A header (1) or footer (3) row of literal SQL expressions."""
    cells = [(v, "text") for v in values]
    src = f" FROM {source}" if source else ""
    line = record(cells, d)
    if prefix:
        line = f"{lit(prefix)} || {line}"
    return f"SELECT {section}::INTEGER AS section, 0::INTEGER AS dataset, 0::BIGINT AS position, {line} AS line{src}"


def hint_row(text: str, d: SqlDialect, when_any: str, prefix: str = "") -> str:
    """The sep= line (section 0), present only when ``when_any`` has rows."""
    line = f"{lit(prefix + text)} || {lit(d.eol)}"
    return (
        f"SELECT 0::INTEGER AS section, 0::INTEGER AS dataset, 0::BIGINT AS position, {line} AS line "
        f"WHERE EXISTS (SELECT 1 FROM {when_any})"
    )


def first_row_bom(source: str, source_key: str, key: str = "position") -> str:
    """Prefix expression putting U+FEFF on the row with the lowest key."""
    return f"CASE WHEN {key} = (SELECT min({source_key}) FROM {source}) THEN chr(65279) ELSE '' END"


def positional_rows(source: str, d: SqlDialect, columns: str = "sheet_id, row_no") -> str:
    """Rows of ordered cells (column ``cells``); rows without cells skipped."""
    joined = f"array_to_string(list_transform(cells, lambda x: {cell('x', 'str', d)}), {lit(d.delimiter)})"
    if d.eol != "\n":
        joined = f"replace({joined}, chr(10), {lit(d.eol)})"
    return (
        f"SELECT {columns}, {joined} || {lit(d.eol)} AS line FROM {source} "
        f"WHERE cells IS NOT NULL AND len(cells) > 0"
    )


def json_member(c: str, path: str) -> str:
    return f"CASE WHEN json_valid({c}) THEN json_extract_string({c}, '{path}') END"


def document(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)
