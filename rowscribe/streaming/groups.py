"""Continuous exports into one document per value of a column.

A document is a folder ``<by>=<value>`` whose files, in the order of their
paths, are its header, the records of each micro-batch and its footer:

    day=2024-05-01/part=0-header/...
    day=2024-05-01/part=1-batch-000000000007/...
    day=2024-05-01/part=2-footer/...

A batch adds its records to the documents they belong to, however late they
come, and replaces the footers of these documents alone.  The counts behind
the footers are kept for each batch, so a batch that is run again after a
failure starts from the counts before it and replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowscribe.dialect import DEFAULT, Dialect
from rowscribe.plans.document import SECTION_DATA, SECTION_FOOTER, SECTION_HEADER, TEXT, export
from rowscribe.sinks.text import _payload

PARTS = {SECTION_HEADER: "0-header", SECTION_DATA: "1-batch-{:012d}", SECTION_FOOTER: "2-footer"}


def start_group_export(
    stream: DataFrame,
    by: str,
    out_dir: str,
    checkpoint_dir: str,
    *,
    extract: Sequence[Any],
    header: Sequence[Any],
    footer: Sequence[Column],
    dialect: Dialect = DEFAULT,
    available_now: bool = True,
) -> StreamingQuery:
    """Start exporting ``stream`` into documents under ``out_dir``/documents; returns the running query.

    ``footer`` holds the cells of the last record; the column ``n`` is the
    number of the document's records so far.  ``out_dir``/records has the
    same records as a table, for :func:`read_group_records`.
    """
    if dialect.bom or dialect.hint is not None:
        raise ValueError("streamed documents begin with their header: byte-order mark and sep= hint do not apply")
    records = export(stream, extract=extract, dialect=dialect, keep=[by])

    def replace_parts(rows: DataFrame):
        """A writer that replaces the parts that ``rows`` have, and no others."""
        # a hash too, so that a document with most of the records is written by many tasks
        dealt = rows.repartitionByRange(by, "part", F.xxhash64(*rows.columns))
        return dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by, "part")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            own = batch.groupBy(by).agg(F.count("*").alias("n"))
            counts = own
            if batch_id > 0:
                counts = own.union(spark.read.schema(own.schema).parquet(f"{out_dir}/counts/{batch_id - 1}"))
            counts.groupBy(by).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{out_dir}/counts/{batch_id}")
            counts = spark.read.schema(own.schema).parquet(f"{out_dir}/counts/{batch_id}")
            touched = counts.join(own.select(F.col(by).alias("_own")), F.col(by).eqNullSafe(F.col("_own")), "left_semi")
            rows = batch.select(by, F.lit(SECTION_DATA).alias("section"), TEXT)
            for section, cells in ((SECTION_HEADER, [F.lit(h) for h in header]), (SECTION_FOOTER, list(footer))):
                edge = export(touched, extract=cells, dialect=dialect, keep=[by]).text()
                rows = rows.union(edge.select(by, F.lit(section), TEXT))
            part = F.create_map(*(F.lit(x) for s, name in PARTS.items() for x in (s, name.format(batch_id))))[F.col("section")]
            rows = rows.withColumn("part", part)
            payload, separator, charset = _payload(records, rows)
            writer = replace_parts(payload.select(by, "part", "value")).option("lineSep", separator)
            if charset != "UTF-8":
                writer = writer.option("encoding", charset)
            writer.text(f"{out_dir}/documents")
            replace_parts(rows).parquet(f"{out_dir}/records")
        finally:
            batch.unpersist()

    writer = records.text().writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_group_records(spark: SparkSession, out_dir: str, by: str, dialect: Dialect = DEFAULT) -> DataFrame:
    """The records of all documents as they stand: (by, section, line)."""
    schema = f"section int, {TEXT} string, `{by}` string, part string"
    return spark.read.schema(schema).parquet(f"{out_dir}/records").select(by, "section", F.concat(TEXT, F.lit(dialect.eol)).alias("line"))
