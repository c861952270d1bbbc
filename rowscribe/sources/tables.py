"""Tables read with declared schemas.

Reading with a declared schema skips inference, pins every column's type
(so the export's printing rules are fixed before any job runs) and still
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS = {
    # the blog application's records
    "articles": "id bigint, author_id bigint, title string, body string, published string, "
    "created timestamp_ntz, modified timestamp_ntz, rating double, views bigint, featured boolean",
    "authors": "id bigint, name string, email string, created timestamp_ntz",
    "user_records": "rec_id bigint, account struct<id:bigint,username:string,created:timestamp_ntz>, "
    "item map<string,string>, tags array<string>, extra string",
    "sheet_rows": "sheet_id bigint, row_no bigint, cells array<string>",
    "legacy_texts": "text_id bigint, source string, charset string, raw binary",
    "export_specs": "spec_id bigint, dataset string, delimiter string, enclosure string, newline string, "
    "eol string, null_token string, bom boolean, set_separator string, csv_encoding string, "
    "data_encoding string, header array<string>, footer array<string>, "
    "extract array<struct<path:string,format:string>>",
    # order-processing and content tables
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
    "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
    "l_shipdate timestamp_ntz",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
}


def schema_of(spark: SparkSession, name: str) -> T.StructType:
    """The declared schema of table ``name``."""
    return spark.createDataFrame([], SCHEMAS[name]).schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
