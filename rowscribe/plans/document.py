"""Documents: datasets, header, footer and separator hint as positioned lines.

A document is a lazy DataFrame of records,

    section  int     0 separator hint, 1 header, 2 data, 3 footer
    dataset  int     1-based index of the dataset in the selection; 0 outside data
    position bigint  the row's key (or rank) inside its dataset; 0 outside data
    line     string  exact record text, terminator included

Ordering rows by (section, dataset, position) and concatenating ``line``
gives the document, whatever the partitioning.  Nothing passes through the
driver: datasets are rendered by column expressions, appended with
``union``, and the few document-level facts (is there any record, which
record is first) are scalar subqueries that Spark evaluates with partial
aggregation.

The byte-order mark and the ``sep=`` hint are written once per document
and only when the document has at least one record; the mark precedes
everything, the hint comes first after it.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowscribe.dialect import DEFAULT, Dialect
from rowscribe.errors import NotTabularError, UnknownDatasetError
from rowscribe.functions import charsets as cs
from rowscribe.functions.text import apply_eol
from rowscribe.operators.lines import BODY, render, render_array
from rowscribe.operators.projection import compile_extract, passthrough_cells, prepare
from rowscribe.plans.ordering import with_rank
from rowscribe.plans.partitions import in_tasks

SECTION_HINT, SECTION_HEADER, SECTION_DATA, SECTION_FOOTER = 0, 1, 2, 3
KEY = ("section", "dataset", "position")
TEXT = "_text"

Position = str | Column | Callable[[DataFrame], Column] | None


def _key_cols(section: int, dataset: int, position: Column) -> list[Column]:
    return [
        F.lit(section).cast("int").alias("section"),
        F.lit(dataset).cast("int").alias("dataset"),
        position.cast("long").alias("position"),
    ]


def _position_expr(df: DataFrame, position: Position) -> Column:
    if position is None:
        return F.lit(None).cast("long")
    if isinstance(position, str):
        return F.col("`" + position + "`")
    if isinstance(position, Column):
        return position
    return position(df)


@dataclass
class Document:
    """A rendered document; see the module docstring for its line layout."""

    spark: SparkSession
    body: DataFrame
    dialect: Dialect
    ordered: bool
    keep: tuple[str, ...] = ()
    keep_types: dict[str, T.DataType] = field(default_factory=dict)
    has_header: bool = False
    raw: bool = False
    # Records already lie in document order across partitions: positions are
    # ranks from a range-partitioned sort, so writing needs no second sort.
    ranked: bool = False
    # The carried column ``keep[0]`` tells several documents apart, each with
    # its own hint, header, footer and mark among the records.
    grouped: bool = False

    # -- lines -------------------------------------------------------------
    def _nulls(self) -> list[Column]:
        return [F.lit(None).cast(self.keep_types[k]).alias(k) for k in self.keep]

    def _filtered_body(self) -> DataFrame:
        d = self.dialect
        if d.on_unmappable != "drop" or d.charset in cs.UNICODE:
            return self.body
        if cs.needs_java_charsets(d.charset):
            with cs.java_charsets(self.spark, replace_errors=True):
                return self.body.where(~cs.unmappable(F.col(BODY), d.charset))
        return self.body.where(~cs.unmappable(F.col(BODY), d.charset))

    @property
    def separate_bom(self) -> bool:
        """True when files get the mark as their own first file: no hint or
        header comes first that it could be written with."""
        d = self.dialect
        return d.writes_bom and not self.raw and d.hint is None and not self.has_header

    def text(self, mark: bool = True) -> DataFrame:
        """Records without terminators (column ``_text``), hint included, and
        with ``mark`` the byte-order mark too."""
        d = self.dialect
        body = self._filtered_body()
        cols = [*KEY, *self.keep]
        parts = []
        hint = None if self.raw else d.hint
        if hint is not None:
            h = self.spark.range(0, 1, 1, 1).select(
                *_key_cols(SECTION_HINT, 0, F.lit(0)), *self._nulls(), apply_eol(F.lit(hint), d.eol).alias(BODY)
            )
            if not self.has_header:
                h = h.where(body.exists())
            parts.append(h)
        parts.append(body.select(*cols, BODY))
        doc = parts[0]
        for p in parts[1:]:
            doc = doc.unionByName(p)
        text = F.col(BODY)
        if mark and d.writes_bom and not self.raw:
            target = None
            if hint is not None:
                target = F.col("section") == SECTION_HINT
            elif self.has_header:
                target = F.col("section") == SECTION_HEADER
            elif self.ordered:
                # of records that share the first position, the one whose text sorts first
                key = F.struct(*[F.col(k) for k in KEY])
                leading = key == body.select(F.min(key)).scalar()
                target = leading & (text == body.where(leading).select(F.min(BODY)).scalar())
            if target is not None:
                text = F.when(target, F.concat(F.lit(cs.BOM_CHAR), text)).otherwise(text)
        return doc.select(*cols, text.alias(TEXT))

    @property
    def terminator(self) -> str:
        return "" if self.raw else self.dialect.eol

    @property
    def lines(self) -> DataFrame:
        """Records with their terminators: (section, dataset, position, *keep, line)."""
        t = self.text()
        return t.select(*KEY, *self.keep, F.concat(F.col(TEXT), F.lit(self.terminator)).alias("line"))

    def _encode(self, df: DataFrame, text: Column, alias: str) -> DataFrame:
        return encode_text(df, text, alias, self.dialect, drop=TEXT)

    @property
    def encoded(self) -> DataFrame:
        """Records as bytes in the target charset: (..., data binary)."""
        t = self.text()
        return self._encode(t, F.concat(F.col(TEXT), F.lit(self.terminator)), "data")

    def hex_lines(self) -> DataFrame:
        """Records as upper-case hex of their bytes: (..., line_hex)."""
        e = self.encoded
        return e.select(*[c for c in e.columns if c != "data"], F.hex("data").alias("line_hex"))

    def unmappable_records(self) -> DataFrame:
        """Keys of data records the target charset cannot encode."""
        d = self.dialect
        if d.charset in cs.UNICODE:
            return self.body.where(F.lit(False)).select(*KEY, *self.keep)
        if cs.needs_java_charsets(d.charset):
            with cs.java_charsets(self.spark, replace_errors=True):
                return self.body.where(cs.unmappable(F.col(BODY), d.charset)).select(*KEY, *self.keep)
        return self.body.where(cs.unmappable(F.col(BODY), d.charset)).select(*KEY, *self.keep)

    # -- sinks -------------------------------------------------------------
    def write(self, path: str) -> str:
        from rowscribe.sinks.text import write_document

        return write_document(self, path)

    def write_single_file(self, path: str) -> str:
        from rowscribe.sinks.text import write_single_file

        return write_single_file(self, path)

    def write_partitioned(self, path: str, by: str) -> str:
        from rowscribe.sinks.text import write_partitioned

        return write_partitioned(self, path, by)


# -- building documents --------------------------------------------------


def encode_text(df: DataFrame, text: Column, alias: str, dialect: Dialect, drop: str | None = None) -> DataFrame:
    """``df`` with ``text`` encoded in the dialect's charset as column
    ``alias``; characters the charset lacks fail the job or become ``?``
    by the dialect's policy.  Column ``drop`` is left out."""
    d = dialect
    charset = d.charset
    cols = [c for c in df.columns if c != drop]
    if charset == "UTF-8":
        return df.select(*cols, F.encode(text, "UTF-8").alias(alias))
    if charset in cs.SINGLE_BYTE_MAX:
        src = cs.replace_unmappable(text, charset) if d.on_unmappable == "replace" else text
        return df.select(*cols, F.encode(src, charset).alias(alias))
    if not cs.needs_java_charsets(charset):
        return df.select(*cols, F.encode(text, charset).alias(alias))
    with cs.java_charsets(df.sparkSession, replace_errors=d.on_unmappable != "error"):
        return df.select(*cols, F.encode(text, charset).alias(alias))


def source_charset(spark: SparkSession, dialect: Dialect) -> contextlib.AbstractContextManager:
    """Where binary cells are decoded: allows every supported source charset;
    bytes that are invalid in it fail the job."""
    if cs.needs_java_charsets(dialect.data_encoding):
        return cs.java_charsets(spark, replace_errors=False)
    return contextlib.nullcontext()


def literal_row(spark: SparkSession, cells: Sequence[Any]) -> DataFrame:
    """A one-row, one-partition frame holding literal cells in order."""
    return spark.range(0, 1, 1, 1).select(*[F.lit(v).alias(f"_h{i}") for i, v in enumerate(cells)])


def _edge_lines(
    spark: SparkSession, row: Sequence[Any] | DataFrame, section: int, dialect: Dialect, keep_nulls: dict[str, Column]
) -> DataFrame:
    df = row if isinstance(row, DataFrame) else literal_row(spark, row)
    cells = passthrough_cells(df)
    keep = {"section": F.lit(section).cast("int"), "dataset": F.lit(0).cast("int"), "position": F.lit(0).cast("long")}
    keep.update(keep_nulls)
    return render(df, cells, dialect, keep)


def select_datasets(data: DataFrame | Mapping[str, Any], select: str | Sequence[str] | bool | None) -> list[tuple[str, DataFrame]]:
    """Pick datasets from a catalog by name, by list (repeats allowed) or all.

    Checked before any job: names must exist (exact case) and name tables.
    """
    if isinstance(data, DataFrame):
        if select not in (None, True):
            names = [select] if isinstance(select, str) else list(select)
            if names != ["data"] and names:
                raise UnknownDatasetError([n for n in names if n != "data"])
        return [("data", data)]
    catalog = dict(data)
    if select is True or select is None:
        names = list(catalog)
    elif isinstance(select, str):
        names = [select]
    else:
        names = list(select)
    missing = [n for n in names if n not in catalog]
    if missing:
        raise UnknownDatasetError(missing)
    out = []
    for n in names:
        value = catalog[n]
        if not isinstance(value, DataFrame):
            raise NotTabularError(n)
        out.append((n, value))
    return out


def _check_cells(df: DataFrame, spec: Sequence[Any] | None, dialect: Dialect, strict: bool) -> None:
    """Raise here what rendering these cells would raise."""
    with source_charset(df.sparkSession, dialect):
        if spec is not None:
            safe, top = prepare(df)
            compile_extract(safe, spec, strict, top, df.schema)
        elif not (len(df.columns) == 1 and isinstance(df.schema[0].dataType, T.ArrayType)):
            passthrough_cells(df)


def export(
    data: DataFrame | Mapping[str, Any],
    *,
    select: str | Sequence[str] | bool | None = None,
    extract: Sequence[Any] | Mapping[str, Sequence[Any]] | None = None,
    header: Sequence[Any] | DataFrame | None = None,
    footer: Sequence[Any] | DataFrame | None = None,
    dialect: Dialect = DEFAULT,
    position: Position | Mapping[str, Position] = None,
    order_by: Sequence[Column | str] | Mapping[str, Sequence[Column | str]] | None = None,
    keep: Sequence[str] = (),
    cells: str | None = None,
    strict: bool = False,
    tasks: int | None = None,
) -> Document:
    """Plan the export of one or more datasets as one delimited document.

    data      a DataFrame, or a catalog: an insertion-ordered mapping of names
              to DataFrames
    select    a name, a list of names (in document order, repeats allowed) or
              True for every dataset in catalog order
    extract   the column spec shared by all datasets; a mapping gives each
              dataset's own by its name; None, also for datasets that a mapping
              leaves out, exports every value of each row in column order
    header, footer  one literal row each (a list of cells), or a one-row
              DataFrame such as an aggregate of the data
    position  the key that orders each dataset's records: a column name, a
              Column or a function of the DataFrame; a mapping gives one per
              dataset name; None leaves the records unordered
    order_by  instead of ``position``, number records 1.. in this order; a
              mapping gives each dataset's own order by its name
    keep      columns carried through to the lines (null outside data)
    cells     name of an array column holding positional cells (rows of any
              width; rows with no cells are skipped)
    strict    fail on paths that name no column or struct field
    tasks     deal each dataset to this many tasks before rendering it; None
              renders it as it is read (see :func:`in_tasks`)

    Options, names, charsets and paths are all checked here, before any job
    runs, so a bad export writes nothing.
    """
    dialect = dialect.validate()
    datasets = select_datasets(data, select)
    spark = datasets[0][1].sparkSession
    orders = order_by if isinstance(order_by, Mapping) else {name: order_by for name, _ in datasets}
    if order_by is not None and (missing := [name for name, _ in datasets if name not in orders]):
        raise ValueError(f"no order given for {', '.join(missing)}")
    ordered = order_by is not None or position is not None
    keep = tuple(keep)
    keep_types: dict[str, T.DataType] = {}
    specs = {name: extract.get(name) if isinstance(extract, Mapping) else extract for name, _ in datasets}
    if order_by is not None and cells is None:  # ranking runs jobs
        for name, df in datasets:
            _check_cells(df, specs[name], dialect, strict)
    bodies = []
    for index, (name, df) in enumerate(datasets, start=1):
        spec = specs[name]
        if order_by is not None:
            df = with_rank(df, list(orders[name]), name="_rank")
            pos = F.col("_rank")
        else:
            df = in_tasks(df, tasks)
            p = position.get(name) if isinstance(position, Mapping) else position
            pos = _position_expr(df, p)
        for k in keep:
            keep_types.setdefault(k, df.schema[k].dataType)
        key = {
            "section": F.lit(SECTION_DATA).cast("int"),
            "dataset": F.lit(index).cast("int"),
            "position": pos.cast("long"),
        }
        key.update({k: F.col("`" + k + "`") for k in keep})
        source_schema = df.schema
        keyed = df.select("*", *[v.alias(f"__k{i}") for i, v in enumerate(key.values())])
        key_ref = {k: F.col(f"__k{i}") for i, k in enumerate(key)}
        single_array = spec is None and len(df.columns) == 1 and isinstance(df.schema[0].dataType, T.ArrayType)
        if cells is not None or single_array:
            with source_charset(spark, dialect):
                body = render_array(keyed, cells or df.columns[0], dialect, key_ref)
        elif spec is None:
            skip = ["_rank"] if order_by is not None else []
            with source_charset(spark, dialect):
                body = render(keyed, passthrough_cells(df, skip), dialect, key_ref)
        else:
            safe, top = prepare(keyed)
            compiled = compile_extract(safe, spec, strict, top, source_schema)
            with source_charset(spark, dialect):
                body = render(safe, compiled, dialect, key_ref)
        bodies.append(body)
    nulls = {k: F.lit(None).cast(keep_types[k]) for k in keep}
    parts = []
    if header is not None:
        parts.append(_edge_lines(spark, header, SECTION_HEADER, dialect, nulls))
    parts.extend(bodies)
    if footer is not None:
        parts.append(_edge_lines(spark, footer, SECTION_FOOTER, dialect, nulls))
    body = parts[0]
    for p in parts[1:]:
        body = body.unionByName(p)
    return Document(
        spark, body, dialect, ordered, keep, keep_types, has_header=header is not None, ranked=order_by is not None
    )


def export_groups(
    df: DataFrame,
    by: str,
    *,
    extract: Sequence[Any],
    order_by: Sequence[Column | str] = (),
    position: str | None = None,
    header: Sequence[Any] | None = None,
    footer: Sequence[Column] | None = None,
    dialect: Dialect = DEFAULT,
    strict: bool = False,
) -> Document:
    """Plan one document for each value of column ``by``.

    Each has its own byte-order mark, hint and header, its records numbered
    1.. in the order of ``order_by``, and a footer of aggregates over its rows.
    The column ``position``, if given, takes the place of these numbers, and
    rows need no ranking then.  The lines carry ``by``; ``write_partitioned``
    writes a folder for each value.

    All rows are ranked in one range-partitioned sort, so a value that most of
    them share is spread over many tasks.
    """
    d = dialect.validate()
    if position and d.writes_bom and header is None and d.hint is None:
        raise ValueError("records with positions of their own need a header or hint to carry a byte-order mark")
    ranked = df.withColumn("_place", F.lit(1)) if position else with_rank(df, [by, *order_by], name="_place")
    totals = [c.alias(f"_f{i}") for i, c in enumerate(footer or ())]
    groups = ranked.groupBy(F.col(by).alias("_group")).agg(F.min("_place").alias("_first"), *totals)
    plain = d.with_options(bom=False, set_separator=False)
    rows, place = df, position
    if not position:
        rows = ranked.join(groups.select("_group", "_first"), F.col(by).eqNullSafe(F.col("_group")))
        place = F.col("_place") - F.col("_first") + 1
    body = export(rows, extract=extract, position=place, keep=[by], dialect=plain, strict=strict).body

    def edge(section: int, cells: list[Column]) -> DataFrame:
        row = groups.select("_group", *cells)
        keys = dict(zip(KEY, _key_cols(section, 0, F.lit(0)), strict=True))
        return render(row, passthrough_cells(row, ["_group"]), plain, {**keys, by: F.col("_group")})

    lead = SECTION_DATA
    if header is not None:
        lead = SECTION_HEADER
        body = body.unionByName(edge(SECTION_HEADER, [F.lit(v).alias(f"_h{i}") for i, v in enumerate(header)]))
    if footer is not None:
        body = body.unionByName(edge(SECTION_FOOTER, [F.col(f"_f{i}") for i in range(len(totals))]))
    if d.hint is not None:
        lead = SECTION_HINT
        hint = apply_eol(F.lit(d.hint), d.eol).alias(BODY)
        body = body.unionByName(groups.select(*_key_cols(SECTION_HINT, 0, F.lit(0)), F.col("_group").alias(by), hint))
    if d.writes_bom:
        first = (F.col("section") == lead) & (F.col("position") <= 1)
        body = body.withColumn(BODY, F.when(first, F.concat(F.lit(cs.BOM_CHAR), BODY)).otherwise(F.col(BODY)))
    return Document(df.sparkSession, body, plain, True, (by,), {by: df.schema[by].dataType}, grouped=True)


def layout(
    df: DataFrame,
    fn: Callable[[DataFrame], DataFrame],
    dialect: Dialect = DEFAULT,
) -> Document:
    """A document whose lines user code writes directly, bypassing the column
    spec and the dialect's cell rules.

    ``fn`` returns a DataFrame with a ``line`` column holding each record's
    exact text, terminator included, and optionally ``section``, ``dataset``
    and ``position`` (defaults 2, 1 and 0).  Charset and byte-order mark do
    not apply; the text is written as UTF-8.
    """
    out = fn(df)
    cols = out.columns
    body = out.select(
        (F.col("section") if "section" in cols else F.lit(SECTION_DATA)).cast("int").alias("section"),
        (F.col("dataset") if "dataset" in cols else F.lit(1)).cast("int").alias("dataset"),
        (F.col("position") if "position" in cols else F.lit(0)).cast("long").alias("position"),
        F.col("line").cast("string").alias(BODY),
    )
    return Document(df.sparkSession, body, dialect.with_options(bom=False, set_separator=False, csv_encoding="UTF-8"), True, raw=True)
