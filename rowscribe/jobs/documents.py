"""Jobs that assemble documents: dataset selection from a catalog, ordered
unions, header, footer and hint, ordering, custom layouts and the written
document folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscribe.dialect import Dialect
from rowscribe.errors import UnknownDatasetError
from rowscribe.jobs import sql
from rowscribe.jobs.common import LINE_COLUMNS, lines, output_dir, rejections, table
from rowscribe.plans.document import export, layout
from rowscribe.sinks.text import document_size, same_document


def ordered_union_all(spark: SparkSession, folder: str) -> DataFrame:
    """articles, authors, articles appended in list order, one spec for all."""
    catalog = {"articles": table(spark, folder, "articles"), "authors": table(spark, folder, "authors")}
    doc = export(catalog, select=["articles", "authors", "articles"], extract=["id", "created"], position="id")
    return lines(doc)


def select_named_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Only the dataset selected by name is exported."""
    catalog = {"authors": table(spark, folder, "authors"), "articles": table(spark, folder, "articles")}
    return lines(export(catalog, select="authors", position="id"))


def select_all_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Every dataset of the catalog, in registration order."""
    catalog = {
        "authors": table(spark, folder, "authors"),
        "articles": table(spark, folder, "articles"),
        "legacy_texts": table(spark, folder, "legacy_texts").select("text_id", "source", "charset"),
    }
    first = {name: df.columns[0] for name, df in catalog.items()}
    return lines(export(catalog, select=True, position=first))


def reject_unknown_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Selecting a name missing from the catalog fails the whole export."""
    catalog = {"articles": table(spark, folder, "articles")}
    try:
        export(catalog, select=["articles", "posts_archive"], position="id")
    except UnknownDatasetError as e:
        return rejections(spark, e.names, column="dataset")
    return rejections(spark, [], column="dataset")


def export_region_nation_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Three differently shaped tables as one document, in order."""
    catalog = {n: table(spark, folder, n) for n in ("region", "nation", "supplier")}
    first = {name: df.columns[0] for name, df in catalog.items()}
    return lines(export(catalog, select=True, position=first))


def export_authors_and_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Authors first, then articles, every column in table order."""
    catalog = {"authors": table(spark, folder, "authors"), "articles": table(spark, folder, "articles")}
    return lines(export(catalog, select=True, position="id"))


def empty_document(spark: SparkSession, folder: str) -> DataFrame:
    """A selection with no rows: zero bytes, no byte-order mark, no hint."""
    rows = table(spark, folder, "articles").where(F.col("published") == "X")
    doc = export(rows, extract=["id", "title"], position="id", dialect=Dialect(bom=True, set_separator=True))
    path = doc.write(output_dir(spark, "empty_document"))
    if document_size(spark, path):
        raise AssertionError("an export without records wrote bytes")
    return lines(doc)


def write_document_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Write articles as a folder of text files, byte-order mark once."""
    doc = export(table(spark, folder, "articles"), extract=["id", "title"], position="id", dialect=Dialect(bom=True))
    doc.write(output_dir(spark, "write_document_folder"))
    return lines(doc)


def ordered_export_by_created(spark: SparkSession, folder: str) -> DataFrame:
    """Articles oldest first, ties broken by id; position is the rank."""
    rows = table(spark, folder, "articles").select("id", "created", "title")
    doc = export(rows, extract=["id", "created", "title"], order_by=["created", "id"])
    doc.write(output_dir(spark, "ordered_export_by_created"))
    return lines(doc)


def export_sheets_separately(spark: SparkSession, folder: str) -> DataFrame:
    """One document per sheet, rows in row-number order."""
    doc = export(table(spark, folder, "sheet_rows"), cells="cells", position="row_no", keep=["sheet_id", "row_no"])
    doc.write_partitioned(output_dir(spark, "export_sheets_separately"), by="sheet_id")
    return doc.lines.select("sheet_id", "row_no", "line")


def _fixed_width_index(df: DataFrame) -> DataFrame:
    """A report layout: id right-aligned in 10 characters, a space, the
    title cut or padded to 40 characters, LF."""
    title = F.coalesce(F.regexp_replace("title", "[\r\n\t]", " "), F.lit(""))
    line = F.concat(
        F.lpad(F.col("id").cast("string"), 10, " "),
        F.lit(" "),
        F.rpad(title, 40, " "),
        F.lit("\n"),
    )
    return df.select(F.col("id").alias("position"), line.alias("line"))


def custom_layout(spark: SparkSession, folder: str) -> DataFrame:
    """User code writes the lines: a fixed-width article index."""
    doc = layout(table(spark, folder, "articles"), _fixed_width_index)
    return lines(doc)


def _constant_template(df: DataFrame) -> DataFrame:
    """A template that prints one constant line whatever the data."""
    return df.agg(F.lit("TEST OUTPUT\n").alias("line"))


def export_template_layout(spark: SparkSession, folder: str) -> DataFrame:
    """A layout that ignores its rows: exactly one TEST OUTPUT line."""
    return lines(layout(table(spark, folder, "articles"), _constant_template))


def export_twice_same_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """The same export twice in one session writes identical documents."""
    d = Dialect(delimiter=";", set_separator=True, bom=True)
    docs = [export(table(spark, folder, "authors"), extract=["id", "name"], position="id", dialect=d) for _ in range(2)]
    paths = [doc.write(output_dir(spark, f"export_twice_same_bytes_{i}")) for i, doc in enumerate(docs)]
    if not same_document(spark, *paths):
        raise AssertionError("a second run of the same export wrote different bytes")
    return docs[1].lines.select(*LINE_COLUMNS)


# DuckDB statements of what these jobs return (see rowscribe.jobs.sql).

_D = sql.SqlDialect
_AUTHORS = [("id", "int"), ("name", "str"), ("email", "str"), ("created", "ts")]
_ARTICLES = [("id", "int"), ("author_id", "int"), ("title", "str"), ("body", "str"), ("published", "str"),
             ("created", "ts"), ("modified", "ts"), ("rating", "double"), ("views", "int"), ("featured", "bool")]

ORDERED_UNION_ALL_SQL = sql.document([
    sql.data_rows("articles", [("id", "int"), ("created", "ts")], "id", _D(), dataset=1),
    sql.data_rows("authors", [("id", "int"), ("created", "ts")], "id", _D(), dataset=2),
    sql.data_rows("articles", [("id", "int"), ("created", "ts")], "id", _D(), dataset=3),
])
SELECT_NAMED_DATASET_SQL = sql.data_rows("authors", _AUTHORS, "id", _D())
SELECT_ALL_DATASETS_SQL = sql.document([
    sql.data_rows("authors", _AUTHORS, "id", _D(), dataset=1),
    sql.data_rows("articles", _ARTICLES, "id", _D(), dataset=2),
    sql.data_rows("legacy_texts", [("text_id", "int"), ("source", "str"), ("charset", "str")], "text_id", _D(), dataset=3),
])
EXPORT_REGION_NATION_SUPPLIER_SQL = sql.document([
    sql.data_rows("region", [("r_regionkey", "int"), ("r_name", "str")], "r_regionkey", _D(), dataset=1),
    sql.data_rows("nation", [("n_nationkey", "int"), ("n_name", "str"), ("n_regionkey", "int")], "n_nationkey", _D(), dataset=2),
    sql.data_rows(
        "supplier", [("s_suppkey", "int"), ("s_name", "str"), ("s_nationkey", "int"), ("s_acctbal", "double")],
        "s_suppkey", _D(), dataset=3,
    ),
])
EXPORT_AUTHORS_AND_ARTICLES_SQL = sql.document([
    sql.data_rows("authors", _AUTHORS, "id", _D(), dataset=1),
    sql.data_rows("articles", _ARTICLES, "id", _D(), dataset=2),
])
ORDERED_EXPORT_BY_CREATED_SQL = sql.data_rows(
    "articles", [("id", "int"), ("created", "ts"), ("title", "str")], "row_number() OVER (ORDER BY created, id)", _D()
)
WRITE_DOCUMENT_FOLDER_SQL = (
    "SELECT section, dataset, position, "
    + sql.first_row_bom("articles", "id")
    + " || line AS line FROM ("
    + sql.data_rows("articles", [("id", "int"), ("title", "str")], "id", _D())
    + ")"
)
EXPORT_TEMPLATE_LAYOUT_SQL = (
    "SELECT 2::INTEGER AS section, 1::INTEGER AS dataset, 0::BIGINT AS position, 'TEST OUTPUT' || chr(10) AS line"
)
EXPORT_SHEETS_SEPARATELY_SQL = sql.positional_rows("sheet_rows", _D())
