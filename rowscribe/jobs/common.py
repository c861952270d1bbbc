"""Helpers shared by the export jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rowscribe.plans.document import KEY, Document
from rowscribe.sources.tables import read_table

LINE_COLUMNS = list(KEY) + ["line"]
HEX_COLUMNS = list(KEY) + ["line_hex"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def output_dir(spark: SparkSession, job: str) -> str:
    """Where a job writes its document: ``rowscribe.output.dir`` if set,
    else a folder under the cluster's checkpoint folder or SQL warehouse."""
    base = (
        spark.conf.get("rowscribe.output.dir", None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{base.rstrip('/')}/rowscribe-exports/{job}-{uuid.uuid4().hex}"


def lines(doc: Document) -> DataFrame:
    return doc.lines.select(*LINE_COLUMNS)


def hex_lines(doc: Document) -> DataFrame:
    return doc.hex_lines().select(*HEX_COLUMNS)


def rejections(spark: SparkSession, names: list[str], column: str = "name") -> DataFrame:
    """One row per rejected name, in the order found: (name, rejected)."""
    rows = [(n, True, i) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, f"{column} string, rejected boolean, _order int")
    return df.orderBy("_order").drop("_order")
