"""Jobs over keyed records: dotted paths through structs, maps, lists and
JSON text; computed cells; and the plan-time checks of column specs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscribe.errors import NestedCellError, PathError
from rowscribe.jobs import sql
from rowscribe.jobs.common import rejections, table
from rowscribe.operators.projection import check_extract
from rowscribe.plans.document import export


def _records(spark: SparkSession, folder: str, extract, strict: bool = False) -> DataFrame:
    doc = export(table(spark, folder, "user_records"), extract=extract, keep=["rec_id"], strict=strict)
    return doc.lines.select("rec_id", "line")


def nested_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Struct fields, map keys (exact case) and 0-based list indexes."""
    return _records(spark, folder, ["account.username", "account.created", "item.name", "tags.0", "tags.2"])


def optional_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that differ from row to row; %d applies before emptiness."""
    return _records(spark, folder, [("account.id", "%d"), "account.username", "item.name", "item.type"])


def json_text_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Paths that continue into JSON object text."""
    return _records(spark, folder, ["rec_id", "extra.ref.code", "extra.ref.n", "extra.flags.0"])


def computed_column(spark: SparkSession, folder: str) -> DataFrame:
    """A cell computed from the whole record: my- joined to the item name."""
    return _records(
        spark,
        folder,
        [
            "account.username",
            "account.created",
            lambda rec: F.concat(F.lit("my-"), F.coalesce(rec["item.name"], F.lit(""))),
        ],
    )


def lenient_missing_path(spark: SparkSession, folder: str) -> DataFrame:
    """A misspelt path yields an empty cell in every record."""
    return _records(spark, folder, ["rec_id", "acount.username", "item.name"])


def strict_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Strict checking names each path that matches no column or field."""
    df = table(spark, folder, "user_records")
    spec = ["rec_id", "acount.username", "item.name", "item.Name", "tags.5", "account.nickname"]
    try:
        check_extract(df.schema, spec, strict=True)
    except PathError as e:
        return rejections(spark, e.paths)
    return rejections(spark, [])


def reject_nested_cell(spark: SparkSession, folder: str) -> DataFrame:
    """A spec printing a whole struct or list is refused, naming the paths."""
    df = table(spark, folder, "user_records")
    try:
        check_extract(df.schema, ["rec_id", "account", "tags"])
    except NestedCellError as e:
        return rejections(spark, e.paths)
    return rejections(spark, [])


# DuckDB statements of what these jobs return (see rowscribe.jobs.sql).


def _records_sql(cells) -> str:
    return f"SELECT rec_id, {sql.record(cells, sql.SqlDialect())} AS line FROM user_records"


NESTED_PATHS_SQL = _records_sql([
    ("account.username", "str"), ("account.created", "ts"), ("item['name']", "str"), ("tags[1]", "str"), ("tags[3]", "str"),
])
OPTIONAL_FIELDS_SQL = _records_sql([
    ("printf('%d', coalesce(account.id, 0))", "text"), ("account.username", "str"), ("item['name']", "str"),
    ("item['type']", "str"),
])
COMPUTED_COLUMN_SQL = _records_sql([
    ("account.username", "str"), ("account.created", "ts"), ("'my-' || coalesce(item['name'], '')", "text"),
])
JSON_TEXT_PATHS_SQL = _records_sql([
    ("rec_id", "int"), (sql.json_member("extra", "$.ref.code"), "str"), (sql.json_member("extra", "$.ref.n"), "str"),
    (sql.json_member("extra", "$.flags[0]"), "str"),
])
LENIENT_MISSING_PATH_SQL = _records_sql([("rec_id", "int"), ("NULL", "str"), ("item['name']", "str")])
TIMESTAMP_CELLS_SQL = _records_sql([("rec_id", "int"), ("account.created", "ts")])
