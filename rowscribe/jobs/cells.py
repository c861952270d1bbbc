"""Jobs that pin how single cells print: types, null tokens, line breaks,
quoting and the record dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscribe.dialect import Dialect
from rowscribe.jobs.common import lines, table
from rowscribe.jobs.sql import SqlDialect as _D
from rowscribe.jobs.sql import data_rows as _rows
from rowscribe.jobs.sql import document as _doc
from rowscribe.jobs.sql import edge_row as _edge
from rowscribe.jobs.sql import fixed_text as _fixed
from rowscribe.jobs.sql import hint_row as _hint
from rowscribe.jobs.sql import positional_rows as _positional
from rowscribe.plans.document import export


def _articles(spark: SparkSession, folder: str, extract, dialect: Dialect = Dialect()) -> DataFrame:
    return lines(export(table(spark, folder, "articles"), extract=extract, position="id", dialect=dialect))


def _authors(spark: SparkSession, folder: str, extract, dialect: Dialect = Dialect()) -> DataFrame:
    return lines(export(table(spark, folder, "authors"), extract=extract, position="id", dialect=dialect))


def typed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every article column printed by its type: integers, timestamps,
    doubles and booleans."""
    return _articles(spark, folder, ["id", "created", "modified", "rating", "views", "featured"])


def float_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Doubles with 14 significant digits, including odd magnitudes."""
    return _articles(spark, folder, ["id", "rating"])


def boolean_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Booleans print 1 or empty while a NULL token marks real nulls."""
    return _articles(spark, folder, ["id", "featured"], Dialect(null="NULL"))


def timestamp_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Nested timestamps with fractions of a second, fraction dropped."""
    doc = export(table(spark, folder, "user_records"), extract=["rec_id", "account.created"], keep=["rec_id"])
    return doc.lines.select("rec_id", "line")


def null_token(spark: SparkSession, folder: str) -> DataFrame:
    """Positional rows with NULL for null cells; empty strings stay empty."""
    doc = export(
        table(spark, folder, "sheet_rows"), cells="cells", keep=["sheet_id", "row_no"], dialect=Dialect(null="NULL")
    )
    return doc.lines.select("sheet_id", "row_no", "line")


def quoted_null_token(spark: SparkSession, folder: str) -> DataFrame:
    """A null token holding a space is quoted like any data cell."""
    return _authors(spark, folder, ["id", "name", "email"], Dialect(null="n a"))


def zero_null_token(spark: SparkSession, folder: str) -> DataFrame:
    """0 as the null token is honoured."""
    return _articles(spark, folder, ["id", "author_id", "title"], Dialect(null="0"))


def formatted_null(spark: SparkSession, folder: str) -> DataFrame:
    """Formats apply before the null token: a null rating prints 0.0."""
    return _articles(spark, folder, ["id", ("rating", "%.1f"), "title"], Dialect(null="NULL"))


def normalise_newlines(spark: SparkSession, folder: str) -> DataFrame:
    """Every CRLF, lone CR and LF inside bodies becomes one LF."""
    return _articles(spark, folder, ["id", "body"])


def newline_to_crlf(spark: SparkSession, folder: str) -> DataFrame:
    """Line breaks inside cells become CRLF, each break once."""
    return _articles(spark, folder, ["id", "body"], Dialect(newline="\r\n"))


def quote_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly the cells that need quotes are quoted."""
    return _authors(spark, folder, ["id", "name"])


def single_quote_enclosure(spark: SparkSession, folder: str) -> DataFrame:
    """Apostrophes as the enclosure; double quotes are then ordinary."""
    return _articles(spark, folder, ["id", "title"], Dialect(enclosure="'"))


def unquoted_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Empty enclosure: nothing is quoted or escaped."""
    return _articles(spark, folder, ["id", "title", "body"], Dialect(enclosure=""))


def custom_delimiter(spark: SparkSession, folder: str) -> DataFrame:
    """Tab-separated: tab, not comma, forces quoting."""
    return _authors(spark, folder, ["id", "name", "email"], Dialect(delimiter="\t"))


def multi_char_delimiter_unquoted(spark: SparkSession, folder: str) -> DataFrame:
    """A three-character delimiter, allowed because quoting is off."""
    return _authors(spark, folder, ["id", "name", "email", "created"], Dialect(delimiter=" | ", enclosure=""))


def custom_eol(spark: SparkSession, folder: str) -> DataFrame:
    """Records end with CRLF; LF inside records becomes CRLF too."""
    return _authors(spark, folder, ["id", "name"], Dialect(eol="\r\n"))


def eol_inside_cells(spark: SparkSession, folder: str) -> DataFrame:
    """~ ends records and replaces line breaks inside quoted cells."""
    return _articles(spark, folder, ["id", "body"], Dialect(eol="~"))


def backslash_before_quote(spark: SparkSession, folder: str) -> DataFrame:
    """A double quote directly after a backslash is not doubled."""
    return _articles(spark, folder, ["id", "title"])


def plain_quote_doubling(spark: SparkSession, folder: str) -> DataFrame:
    """Escape off: every inner quote doubled, so CSV readers recover cells."""
    return _articles(spark, folder, ["id", "title", "body"], Dialect(escape=None))


def formatted_columns(spark: SparkSession, folder: str) -> DataFrame:
    """printf templates: padded ids, two-decimal ratings, hex views, cut titles."""
    return _articles(
        spark,
        folder,
        [("id", "%08d"), ("rating", "%.2f"), ("views", "%x"), ("title", "%.10s"), ("title", "[%s]")],
    )


def pick_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen top-level columns in a chosen order, one of them twice."""
    return _articles(spark, folder, ["title", "id", "title"])


def passthrough_rows(spark: SparkSession, folder: str) -> DataFrame:
    """No column spec: every value of each row in column order."""
    return lines(export(table(spark, folder, "authors"), position="id"))


def skip_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Positional rows of any width; rows without cells are left out."""
    doc = export(table(spark, folder, "sheet_rows"), cells="cells", keep=["sheet_id", "row_no"])
    return doc.lines.select("sheet_id", "row_no", "line")


def header_row(spark: SparkSession, folder: str) -> DataFrame:
    """One literal header before all data."""
    doc = export(table(spark, folder, "authors"), extract=["id", "name"], header=["Author ID", "Name"], position="id")
    return lines(doc)


def footer_row(spark: SparkSession, folder: str) -> DataFrame:
    """One literal footer after all data."""
    doc = export(table(spark, folder, "authors"), extract=["id", "name"], footer=["All rows", 1], position="id")
    return lines(doc)


def bom_before_header(spark: SparkSession, folder: str) -> DataFrame:
    """The byte-order mark comes first, then the header, then data."""
    doc = export(
        table(spark, folder, "authors"), extract=["id", "name"], header=["column1"], position="id", dialect=Dialect(bom=True)
    )
    return lines(doc)


def separator_hint(spark: SparkSession, folder: str) -> DataFrame:
    """sep=; as the first line, after only the byte-order mark."""
    d = Dialect(delimiter=";", set_separator=True, bom=True)
    return _articles(spark, folder, ["id", "title"], d)


def separator_hint_literal(spark: SparkSession, folder: str) -> DataFrame:
    """sep= with a literal value given by the caller."""
    return _authors(spark, folder, ["id", "name", "email"], Dialect(delimiter="|", set_separator="|"))



# DuckDB statements of what these jobs return (see rowscribe.jobs.sql).

_ARTICLE_TYPES = {"id": "int", "author_id": "int", "title": "str", "body": "str", "created": "ts", "modified": "ts",
                  "rating": "double", "views": "int", "featured": "bool"}
_AUTHOR_TYPES = {"id": "int", "name": "str", "email": "str", "created": "ts"}


def _articles_sql(cols, d=_D()):
    return _rows("articles", [(c, _ARTICLE_TYPES[c]) for c in cols], "id", d)


def _authors_sql(cols, d=_D()):
    return _rows("authors", [(c, _AUTHOR_TYPES[c]) for c in cols], "id", d)


TYPED_CELLS_SQL = _articles_sql(["id", "created", "modified", "rating", "views", "featured"])
FLOAT_CELLS_SQL = _articles_sql(["id", "rating"])
BOOLEAN_CELLS_SQL = _articles_sql(["id", "featured"], _D(null="NULL"))
QUOTED_NULL_TOKEN_SQL = _authors_sql(["id", "name", "email"], _D(null="n a"))
ZERO_NULL_TOKEN_SQL = _articles_sql(["id", "author_id", "title"], _D(null="0"))
FORMATTED_NULL_SQL = _rows(
    "articles", [("id", "int"), (_fixed("rating", 1), "text"), ("title", "str")], "id", _D(null="NULL")
)
NORMALISE_NEWLINES_SQL = _articles_sql(["id", "body"])
NEWLINE_TO_CRLF_SQL = _articles_sql(["id", "body"], _D(newline="\r\n"))
QUOTE_CELLS_SQL = _authors_sql(["id", "name"])
SINGLE_QUOTE_ENCLOSURE_SQL = _articles_sql(["id", "title"], _D(enclosure="'"))
UNQUOTED_CELLS_SQL = _articles_sql(["id", "title", "body"], _D(enclosure=""))
CUSTOM_DELIMITER_SQL = _authors_sql(["id", "name", "email"], _D(delimiter="\t"))
MULTI_CHAR_DELIMITER_UNQUOTED_SQL = _authors_sql(["id", "name", "email", "created"], _D(delimiter=" | ", enclosure=""))
CUSTOM_EOL_SQL = _authors_sql(["id", "name"], _D(eol="\r\n"))
EOL_INSIDE_CELLS_SQL = _articles_sql(["id", "body"], _D(eol="~"))
BACKSLASH_BEFORE_QUOTE_SQL = _articles_sql(["id", "title"])
PLAIN_QUOTE_DOUBLING_SQL = _articles_sql(["id", "title", "body"], _D(escape=False))
FORMATTED_COLUMNS_SQL = _rows(
    "articles",
    [
        ("printf('%08d', id)", "text"),
        (_fixed("rating", 2), "text"),
        ("lower(printf('%x', views))", "text"),
        ("substring(coalesce(title, ''), 1, 10)", "text"),
        ("'[' || coalesce(title, '') || ']'", "text"),
    ],
    "id",
    _D(),
)
PICK_COLUMNS_SQL = _articles_sql(["title", "id", "title"])
PASSTHROUGH_ROWS_SQL = _authors_sql(["id", "name", "email", "created"])
HEADER_ROW_SQL = _doc([_edge(1, ["'Author ID'", "'Name'"], _D()), _authors_sql(["id", "name"])])
FOOTER_ROW_SQL = _doc([_authors_sql(["id", "name"]), _edge(3, ["'All rows'", "'1'"], _D())])
BOM_BEFORE_HEADER_SQL = _doc([_edge(1, ["'column1'"], _D(), prefix="\ufeff"), _authors_sql(["id", "name"])])
SEPARATOR_HINT_SQL = _doc([
    _hint("sep=;", _D(), "articles", prefix="\ufeff"),
    _articles_sql(["id", "title"], _D(delimiter=";")),
])
SEPARATOR_HINT_LITERAL_SQL = _doc([
    _hint("sep=|", _D(), "authors"),
    _authors_sql(["id", "name", "email"], _D(delimiter="|")),
])
NULL_TOKEN_SQL = _positional("sheet_rows", _D(null="NULL"))
SKIP_EMPTY_ROWS_SQL = _positional("sheet_rows", _D())
