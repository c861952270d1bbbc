"""Export jobs over the order-processing and content tables, and the
application's own association exports: joins feeding nested records,
throughput exports and documented dialects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscribe.dialect import Dialect
from rowscribe.jobs import sql
from rowscribe.jobs.common import lines, output_dir, table
from rowscribe.plans.associations import nest_one
from rowscribe.plans.document import export


def export_orders_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its customer's name nested in, price to two
    decimals, under a header; written as an ordered folder."""
    doc = orders_with_customer(spark, folder)
    doc.write(output_dir(spark, "export_orders_with_customer"))
    return lines(doc)


def orders_with_customer(spark: SparkSession, folder: str):
    orders = table(spark, folder, "orders")
    customer = table(spark, folder, "customer").select("c_custkey", "c_name")
    rows = nest_one(orders, customer, "o_custkey", "c_custkey", "customer")
    return export(
        rows,
        extract=["o_orderkey", "customer.c_name", ("o_totalprice", "%.2f"), "o_orderdate"],
        header=["Order", "Customer", "Total", "Date"],
        position="o_orderkey",
    )


def export_lineitem_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """The whole line-item table, every column, unordered: the throughput job."""
    doc = export(table(spark, folder, "lineitem"))
    doc.write(output_dir(spark, "export_lineitem_bulk"))
    return doc.lines.select("section", "dataset", "line")


# Document order of the ordered line-item export, before the tie-breaking columns.
LINEITEM_ORDER = ["l_orderkey", "l_linenumber"]


def export_lineitem_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """The whole line-item table, every column, in order key and line number
    order, each record's position its 1-based rank.

    The remaining columns break ties, so repeated keys and repeated rows
    still give one document whatever the partitioning, and a hot order key
    can still be split between range partitions.  Beside the unordered bulk
    export this prices ordering: one range-partitioned sort.
    """
    li = table(spark, folder, "lineitem")
    doc = export(li, order_by=LINEITEM_ORDER + [c for c in li.columns if c not in LINEITEM_ORDER])
    doc.write(output_dir(spark, "export_lineitem_ordered"))
    return lines(doc)


def export_pages_html(spark: SparkSession, folder: str) -> DataFrame:
    """Raw web pages with markup full of quotes, commas and line breaks."""
    return lines(export(table(spark, folder, "pages"), position="page_id"))


def export_conversations_tilde(spark: SparkSession, folder: str) -> DataFrame:
    """Conversation turns with ~ ending records and replacing inner breaks."""
    doc = export(table(spark, folder, "conversations"), dialect=Dialect(eol="~"))
    return doc.lines.select("section", "dataset", "line")


def export_embedding_elements(spark: SparkSession, folder: str) -> DataFrame:
    """The first three embedding components and the label, by list index."""
    doc = export(
        table(spark, folder, "embeddings"),
        extract=["vec_id", "embedding.0", "embedding.1", "embedding.2", "label"],
        position="vec_id",
    )
    return lines(doc)


def export_events_props_field(spark: SparkSession, folder: str) -> DataFrame:
    """Events with the k member pulled out of their JSON props."""
    doc = export(table(spark, folder, "events"), extract=["event_id", "ts", "event_type", "value", "props.k"])
    return doc.lines.select("section", "dataset", "line")


def export_documents_with_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their labels; NULL where a document has none."""
    documents = table(spark, folder, "documents").select("doc_id", "lang")
    labels = table(spark, folder, "labels")
    rows = nest_one(documents, labels, "doc_id", "doc_id", "label")
    doc = export(
        rows, extract=["doc_id", "lang", "label.quality", "label.toxic"], position="doc_id", dialect=Dialect(null="NULL")
    )
    return lines(doc)


def export_customer_semicolon(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with ; between cells and a sep=; first line."""
    doc = export(
        table(spark, folder, "customer"),
        extract=["c_custkey", "c_name", "c_acctbal", "c_mktsegment"],
        position="c_custkey",
        dialect=Dialect(delimiter=";", set_separator=True),
    )
    return lines(doc)


def articles_with_authors(spark: SparkSession, folder: str):
    articles = table(spark, folder, "articles")
    authors = table(spark, folder, "authors").select("id", "name")
    rows = nest_one(articles, authors, "author_id", "id", "author")
    return export(rows, extract=["title", "body", "author.name"], position="id", strict=True)


def export_articles_with_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Every article with its author's name; the association export at table
    scale, written as an ordered folder."""
    doc = articles_with_authors(spark, folder)
    doc.write(output_dir(spark, "export_articles_with_authors"))
    return lines(doc)


def export_article_index(spark: SparkSession, folder: str) -> DataFrame:
    """The posts index: id, title, created under a header."""
    doc = export(
        table(spark, folder, "articles"),
        extract=["id", "title", "created"],
        header=["Post ID", "Title", "Created"],
        position="id",
    )
    doc.write(output_dir(spark, "export_article_index"))
    return lines(doc)


def export_articles_with_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Articles under a header, then a footer of totals computed by Spark
    over the whole table: the article count and the sum of views."""
    articles = table(spark, folder, "articles")
    totals = articles.agg(
        F.lit("Totals").alias("label"), F.count(F.lit(1)).alias("articles"), F.sum("views").alias("views")
    )
    doc = export(
        articles, extract=["id", "title", "views"], header=["id", "title", "views"], footer=totals, position="id"
    )
    doc.write(output_dir(spark, "export_articles_with_totals"))
    return lines(doc)


def export_articles_custom_dialect(spark: SparkSession, folder: str) -> DataFrame:
    """Tab delimiter, a literal backslash-r-backslash-n for inner breaks,
    ~ record ends and a byte-order mark."""
    d = Dialect(delimiter="\t", newline="\\r\\n", eol="~", bom=True)
    return lines(export(table(spark, folder, "articles"), extract=["id", "title", "body"], position="id", dialect=d))


def export_articles_single_file(spark: SparkSession, folder: str) -> DataFrame:
    """Articles saved to exactly one file, with a literal backslash-r-
    backslash-n for inner breaks."""
    d = Dialect(newline="\\r\\n")
    doc = export(table(spark, folder, "articles"), extract=["id", "title", "body"], position="id", dialect=d)
    doc.write_single_file(output_dir(spark, "export_articles_single_file") + ".csv")
    return lines(doc)


def export_authors_with_article_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each author with the number of articles written and their total
    views, as an ordered document under a header.

    Articles are aggregated per author before the join (partial aggregation
    on the map side, so an author with a large share of articles costs one
    row per partition in the shuffle), then joined to the author table.
    """
    per_author = (
        table(spark, folder, "articles")
        .where(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("articles"), F.sum("views").alias("views"))
    )
    authors = table(spark, folder, "authors").select("id", "name")
    rows = nest_one(authors, per_author, "id", "author_id", "stats")
    doc = export(
        rows,
        extract=["id", "name", "stats.articles", "stats.views"],
        header=["Author ID", "Name", "Articles", "Views"],
        position="id",
        dialect=Dialect(null="0"),
    )
    doc.write(output_dir(spark, "export_authors_with_article_counts"))
    return lines(doc)


def export_orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """One document per order status, each listing its orders by key with
    the price to two decimals; a status holding most orders is spread over
    several range partitions."""
    orders = table(spark, folder, "orders")
    doc = export(
        orders,
        extract=["o_orderkey", ("o_totalprice", "%.2f"), "o_orderdate", "o_orderpriority"],
        position="o_orderkey",
        keep=["o_orderstatus"],
    )
    doc.write_partitioned(output_dir(spark, "export_orders_by_status"), by="o_orderstatus")
    return doc.lines.select("o_orderstatus", "position", "line")


# DuckDB statements of what these jobs return (see rowscribe.jobs.sql).

_D = sql.SqlDialect

EXPORT_ORDERS_WITH_CUSTOMER_SQL = sql.document([
    sql.edge_row(1, ["'Order'", "'Customer'", "'Total'", "'Date'"], _D()),
    sql.data_rows(
        "orders o LEFT JOIN customer c ON c.c_custkey = o.o_custkey",
        [("o.o_orderkey", "int"), ("c.c_name", "str"), (sql.fixed_text("o.o_totalprice", 2), "text"), ("o.o_orderdate", "ts")],
        "o.o_orderkey",
        _D(),
    ),
])
EXPORT_PAGES_HTML_SQL = sql.data_rows("pages", [("page_id", "int"), ("url", "str"), ("html", "str")], "page_id", _D())
EXPORT_DOCUMENTS_WITH_LABELS_SQL = sql.data_rows(
    "documents d LEFT JOIN labels l ON l.doc_id = d.doc_id",
    [("d.doc_id", "int"), ("d.lang", "str"), ("l.quality", "int"), ("l.toxic", "int")],
    "d.doc_id",
    _D(null="NULL"),
)
EXPORT_CUSTOMER_SEMICOLON_SQL = sql.document([
    sql.hint_row("sep=;", _D(), "customer"),
    sql.data_rows(
        "customer",
        [("c_custkey", "int"), ("c_name", "str"), ("c_acctbal", "double"), ("c_mktsegment", "str")],
        "c_custkey",
        _D(delimiter=";"),
    ),
])
EXPORT_ARTICLES_WITH_AUTHORS_SQL = sql.data_rows(
    "articles a LEFT JOIN authors u ON u.id = a.author_id",
    [("a.title", "str"), ("a.body", "str"), ("u.name", "str")],
    "a.id",
    _D(),
)
EXPORT_ARTICLE_INDEX_SQL = sql.document([
    sql.edge_row(1, ["'Post ID'", "'Title'", "'Created'"], _D()),
    sql.data_rows("articles", [("id", "int"), ("title", "str"), ("created", "ts")], "id", _D()),
])
EXPORT_ARTICLES_WITH_TOTALS_SQL = sql.document([
    sql.edge_row(1, ["'id'", "'title'", "'views'"], _D()),
    sql.data_rows("articles", [("id", "int"), ("title", "str"), ("views", "int")], "id", _D()),
    sql.edge_row(3, ["'Totals'", "CAST(count(*) AS VARCHAR)", "CAST(sum(views) AS VARCHAR)"], _D(), source="articles"),
])
EXPORT_ARTICLES_CUSTOM_DIALECT_SQL = (
    "SELECT section, dataset, position, "
    + sql.first_row_bom("articles", "id")
    + " || line AS line FROM ("
    + sql.data_rows(
        "articles", [("id", "int"), ("title", "str"), ("body", "str")], "id", _D(delimiter="\t", newline="\\r\\n", eol="~")
    )
    + ")"
)
EXPORT_ARTICLES_SINGLE_FILE_SQL = sql.data_rows(
    "articles", [("id", "int"), ("title", "str"), ("body", "str")], "id", _D(newline="\\r\\n")
)
_LINEITEM = [("l_orderkey", "int"), ("l_partkey", "int"), ("l_suppkey", "int"), ("l_linenumber", "int"),
             ("l_quantity", "double"), ("l_extendedprice", "double"), ("l_discount", "double"), ("l_tax", "double"),
             ("l_returnflag", "str"), ("l_linestatus", "str"), ("l_shipdate", "ts")]
EXPORT_LINEITEM_BULK_SQL = f"SELECT 2::INTEGER AS section, 1::INTEGER AS dataset, {sql.record(_LINEITEM, _D())} AS line FROM lineitem"
_LINEITEM_RANK = ", ".join(
    f"{c} NULLS FIRST" for c in LINEITEM_ORDER + [c for c, _ in _LINEITEM if c not in LINEITEM_ORDER]
)
EXPORT_LINEITEM_ORDERED_SQL = sql.data_rows("lineitem", _LINEITEM, f"row_number() OVER (ORDER BY {_LINEITEM_RANK})", _D())
EXPORT_CONVERSATIONS_TILDE_SQL = (
    "SELECT 2::INTEGER AS section, 1::INTEGER AS dataset, "
    + sql.record([("conv_id", "int"), ("turn", "int"), ("role", "str"), ("text", "str")], _D(eol="~"))
    + " AS line FROM conversations"
)
EXPORT_EVENTS_PROPS_FIELD_SQL = (
    "SELECT 2::INTEGER AS section, 1::INTEGER AS dataset, "
    + sql.record(
        [("event_id", "int"), ("ts", "ts"), ("event_type", "str"), ("value", "double"), (sql.json_member("props", "$.k"), "str")],
        _D(),
    )
    + " AS line FROM events"
)
EXPORT_EMBEDDING_ELEMENTS_SQL = sql.data_rows(
    "embeddings",
    [("vec_id", "int"), ("CAST(embedding[1] AS DOUBLE)", "double"), ("CAST(embedding[2] AS DOUBLE)", "double"),
     ("CAST(embedding[3] AS DOUBLE)", "double"), ("label", "int")],
    "vec_id",
    _D(),
)
EXPORT_AUTHORS_WITH_ARTICLE_COUNTS_SQL = sql.document([
    sql.edge_row(1, ["'Author ID'", "'Name'", "'Articles'", "'Views'"], _D()),
    sql.data_rows(
        "authors u LEFT JOIN (SELECT author_id, count(*) AS n, sum(views) AS v FROM articles "
        "WHERE author_id IS NOT NULL GROUP BY author_id) s ON s.author_id = u.id",
        [("u.id", "int"), ("u.name", "str"), ("s.n", "int"), ("s.v", "int")],
        "u.id",
        _D(null="0"),
    ),
])
EXPORT_ORDERS_BY_STATUS_SQL = (
    "SELECT o_orderstatus, o_orderkey AS position, "
    + sql.record(
        [("o_orderkey", "int"), (sql.fixed_text("o_totalprice", 2), "text"), ("o_orderdate", "ts"), ("o_orderpriority", "str")],
        _D(),
    )
    + " AS line FROM orders"
)


def export_wide_text_table(spark: SparkSession, folder: str) -> DataFrame:
    """The address book as it is, 26 columns wide, written as a folder of text files."""
    doc = export(table(spark, folder, "contacts"), position="id")
    doc.write(output_dir(spark, "export_wide_text_table"))
    return lines(doc)


def export_item_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Open-ended item attributes as a table: a header of all keys found, then one record per row."""
    records = table(spark, folder, "user_records")
    keys = [r.key for r in records.select(F.explode(F.map_keys("item")).alias("key")).distinct().collect()]
    keys.sort()
    cells = [F.col("rec_id"), *(F.try_element_at("item", F.lit(k)).alias(f"item{i}") for i, k in enumerate(keys))]
    doc = export(records.select(*cells), header=["rec_id", *keys], keep=["rec_id"])
    return doc.lines.select("section", F.coalesce("rec_id", F.lit(0)).cast("long").alias("rec_id"), "line")
