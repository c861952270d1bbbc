"""Jobs that deliver tables to others: reports, archives, dumps and converted messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowscribe.dialect import Dialect
from rowscribe.jobs.common import lines, output_dir, table
from rowscribe.plans.associations import nest_one
from rowscribe.plans.document import export, export_groups
from rowscribe.plans.ordering import cut_lineage, with_total_before
from rowscribe.plans.repertoires import charset_losses
from rowscribe.sinks.text import document_size
from rowscribe.sources.legacy import decode_declared

DUMPED = ("authors", "articles", "contacts", "customer", "orders", "lineitem")
#: Charsets that messages are delivered in.
RECEIVED = ("UTF-8", "UTF-16LE", "Windows-1250", "Windows-1251", "ISO-8859-15")

#: Charsets that readers of an export may ask for.
JUDGED = ("ISO-8859-1", "ISO-8859-15", "Windows-1250", "Windows-1251", "Windows-1252", "Shift_JIS")


def archive_articles_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """One document per month of articles, each with a mark, hint, header and footer of totals."""
    articles = table(spark, folder, "articles").select("id", "title", "created", "views")
    doc = export_groups(
        articles.withColumn("month", F.date_format("created", "yyyy-MM")),
        "month",
        extract=["id", "title", "created", "views"],
        order_by=["created", "id"],
        header=["id", "title", "created", "views"],
        footer=[F.lit("Totals"), F.count(F.lit(1)), F.sum("views")],
        dialect=Dialect(bom=True, set_separator=True),
    )
    doc.write_partitioned(output_dir(spark, "archive_articles_by_month"), by="month")
    return doc.lines.select("month", "section", "position", "line")


def export_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The newest authors, then the most viewed articles, in one document."""
    doc = export(
        {
            "authors": table(spark, folder, "authors").select("id", "name", "created"),
            "articles": table(spark, folder, "articles").select("id", "title", "views"),
        },
        order_by={"authors": [F.desc("created"), "id"], "articles": [F.desc("views"), "id"]},
    )
    doc.write(output_dir(spark, "export_activity_report"))
    return lines(doc)


def export_authors_with_latest_articles(spark: SparkSession, folder: str, latest: int = 3) -> DataFrame:
    """Every author with the titles of their latest articles, read from a nested list.

    Each task keeps an author's latest few before rows are shuffled, so one
    with very many articles costs no more than others.
    """
    newest = Window.partitionBy("author_id").orderBy(F.desc("created"), F.desc("id"))
    articles = table(spark, folder, "articles").where("author_id is not null").select("author_id", "id", "title", "created")
    top = articles.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= latest)
    titles = F.transform(F.array_sort(F.collect_list(F.struct("place", "title"))), lambda a: a.title)
    listed = top.groupBy("author_id").agg(titles.alias("titles"))
    authors = nest_one(table(spark, folder, "authors").select("id", "name"), listed, "id", "author_id", "latest")
    doc = export(authors, extract=["id", "name", *(f"latest.titles.{i}" for i in range(latest))], position="id")
    doc.write(output_dir(spark, "export_authors_with_latest_articles"))
    return lines(doc)


def export_sales_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every line item with its order, customer, customer's nation, part and supplier."""
    nation = table(spark, folder, "nation").groupBy("n_nationkey").agg(F.min("n_name").alias("n_name"))
    customer = table(spark, folder, "customer").select("c_custkey", "c_name", "c_nationkey")
    orders = table(spark, folder, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    items = table(spark, folder, "lineitem").select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice"
    )
    customer = nest_one(customer, nation, "c_nationkey", "n_nationkey", "nation")
    orders = nest_one(orders, customer, "o_custkey", "c_custkey", "customer")
    items = nest_one(items, orders, "l_orderkey", "o_orderkey", "order")
    items = nest_one(items, table(spark, folder, "part").select("p_partkey", "p_name"), "l_partkey", "p_partkey", "part")
    items = nest_one(items, table(spark, folder, "supplier").select("s_suppkey", "s_name"), "l_suppkey", "s_suppkey", "supplier")
    doc = export(
        items,
        extract=[
            "l_orderkey", "l_linenumber", "order.o_orderdate", "order.customer.c_name", "order.customer.nation.n_name",
            "part.p_name", "supplier.s_name", "l_quantity", "l_extendedprice",
        ],
        strict=True,
    )
    doc.write(output_dir(spark, "export_sales_ledger"))
    return doc.lines.select("line")


def dump_tables_with_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Whole tables as a document each, and a manifest of their columns, records and bytes.

    The bytes are those of the files written, so the receiver can compare them
    with what arrived.
    """
    out = output_dir(spark, "dump_tables_with_manifest")
    found = []
    for name in DUMPED:
        rows = table(spark, folder, name)
        export(rows, header=rows.columns).write(f"{out}/{name}")
        size = F.lit(document_size(spark, f"{out}/{name}")).cast("long").alias("bytes")
        count = F.count(F.lit(1)).alias("records")
        found.append(rows.agg(count).select(F.lit(name).alias("dataset"), F.lit(len(rows.columns)).alias("columns"), "records", size))
    manifest = reduce(DataFrame.unionByName, found)
    export(manifest, header=manifest.columns).write(f"{out}/manifest")
    return manifest


def deliver_feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages converted from their senders' charsets to a document in each receiving one.

    Rows that can't be read, or that ask for another charset, go to a table
    beside the documents.
    """
    texts = decode_declared(table(spark, folder, "feed_messages"), "subject", "data_encoding", "subject_text", "subject_valid")
    texts = decode_declared(texts, "body", "data_encoding", "body_text", "body_valid").drop("subject", "body")
    receiver = F.upper("csv_encoding")
    known = F.coalesce(receiver.isin([c.upper() for c in RECEIVED]), F.lit(False))
    read = texts.withColumn("charset", F.when(known & F.col("subject_valid") & F.col("body_valid"), receiver))
    read = cut_lineage(read)
    out = output_dir(spark, "deliver_feed_messages")
    read.where("charset is null").select("message_id", "data_encoding", "csv_encoding").write.parquet(f"{out}/quarantine")
    delivered = []
    for name in sorted(r.charset for r in read.where("charset is not null").select("charset").distinct().collect()):
        doc = export(
            read.where(F.col("charset") == name),
            extract=["message_id", "subject_text", "body_text"],
            header=["message_id", "subject", "body"],
            position="message_id",
            dialect=Dialect(bom=True, csv_encoding=name, on_unmappable="replace"),
        )
        doc.write(f"{out}/{name}")
        columns = [F.lit(name).alias("charset"), "section", F.col("position").alias("message_id"), "line_hex"]
        delivered.append(doc.hex_lines().select(*columns))
    if not delivered:
        return spark.createDataFrame([], "charset string, section int, message_id bigint, line_hex string")
    return reduce(DataFrame.unionByName, delivered)


def export_articles_in_volumes(spark: SparkSession, folder: str, size: int = 1_000_000) -> DataFrame:
    """All articles by id in numbered volumes of about ``size`` bytes, each with a header of its own.

    A record belongs to the volume in which it begins, so none is cut.  Only
    ids and lengths are summed up over the whole table.
    """
    articles = table(spark, folder, "articles").select("id", "title", "body")
    printed = export(articles, position="id").lines
    lengths = printed.select(F.col("position").alias("id"), F.octet_length("line").alias("bytes"))
    volume = F.floor(F.col("before") / size) + 1
    volumes = with_total_before(lengths, ["id"], "bytes", "before").select("id", volume.alias("volume"))
    columns = articles.columns
    doc = export_groups(articles.join(volumes, "id"), "volume", extract=columns, position="id", header=columns)
    doc.write_partitioned(output_dir(spark, "export_articles_in_volumes"), by="volume")
    return doc.lines.select("volume", "section", "position", "line")


def export_personal_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What is held on each author as a document of their own: profile, articles, account records."""
    authors = table(spark, folder, "authors")
    articles, records = table(spark, folder, "articles"), table(spark, folder, "user_records")
    known = authors.select(F.col("id").alias("author_id"))
    held = {
        "authors": authors.withColumn("author_id", F.col("id")),
        "articles": articles.join(known, "author_id", "left_semi"),
        "user_records": records.withColumn("author_id", F.col("account.id")).join(known, "author_id", "left_semi"),
    }
    doc = export(
        held,
        extract={
            "authors": authors.columns,
            "articles": articles.columns,
            "user_records": ["rec_id", "account.username", "account.created", "item.name", "item.type", "extra"],
        },
        position={"authors": "id", "articles": "id", "user_records": "rec_id"},
        keep=["author_id"],
    )
    doc.write_partitioned(output_dir(spark, "export_personal_archives"), by="author_id")
    return doc.lines.select("author_id", "dataset", F.col("position").alias("record_id"), "line")


def export_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Line items and sales by region, nation and year, with subtotals, and the grand total at the end.

    Line items are summed up by order, orders by customer and year, before
    they are joined to the next table.  Nations and regions count once however
    often their tables list them.
    """
    price = F.coalesce(F.col("l_extendedprice").cast("decimal(18,2)"), F.lit(0))
    items = table(spark, folder, "lineitem").groupBy("l_orderkey").agg(F.count("*").alias("items"), F.sum(price).alias("sales"))
    orders = table(spark, folder, "orders").select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("year"))
    sums = [F.sum("items").alias("items"), F.sum("sales").alias("sales")]
    items = items.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left").groupBy("o_custkey", "year").agg(*sums)
    nations = table(spark, folder, "nation").dropDuplicates(["n_nationkey"])
    regions = table(spark, folder, "region").dropDuplicates(["r_regionkey"])
    items = items.join(table(spark, folder, "customer"), F.col("o_custkey") == F.col("c_custkey"), "left")
    items = items.join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
    items = items.join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left")
    report = items.rollup("r_name", "n_name", "year").agg(*sums, *(F.grouping(c).alias(f"all_{c}") for c in ("r_name", "n_name", "year")))
    every_region, every_nation, every_year = (F.col(f"all_{c}") == 1 for c in ("r_name", "n_name", "year"))
    cells = report.select(
        "*",
        F.when(every_region, "Totals").otherwise(F.col("r_name")).alias("region"),
        F.when(every_nation & ~every_region, "Totals").otherwise(F.col("n_name")).alias("nation"),
        F.when(every_year & ~every_nation, "Totals").otherwise(F.col("year").cast("string")).alias("period"),
    )
    order = [c for name in ("r_name", "n_name", "year") for c in (f"all_{name}", F.asc_nulls_first(name))]
    doc = export(cells, extract=["region", "nation", "period", "items", "sales"], order_by=order)
    doc.write(output_dir(spark, "export_sales_report"))
    return doc.lines.select("position", "line")


def find_usable_charsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per text column and charset, how many cells would lose characters in an export, and which."""
    return charset_losses({name: table(spark, folder, name) for name in ("authors", "articles", "contacts")}, JUDGED)
