"""Streaming export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowscribe.dialect import DEFAULT, Dialect
from rowscribe.jobs.common import output_dir
from rowscribe.plans.document import KEY
from rowscribe.sources.tables import SCHEMAS
from rowscribe.streaming.export import encode_records, read_record_index, start_export, stream_source
from rowscribe.streaming.groups import read_group_records, start_group_export

# Dialect of the continuous Shift_JIS export: CRLF record ends, ? for
# characters Shift_JIS lacks.
SHIFT_JIS_STREAM = Dialect(eol="\r\n", csv_encoding="Shift_JIS", on_unmappable="replace")


def start_article_stream(source: DataFrame, base: str) -> StreamingQuery:
    """Export a stream of articles (id, title, created) into ``base``/out,
    with its checkpoint in ``base``/checkpoint."""
    return start_export(
        source,
        f"{base}/out",
        f"{base}/checkpoint",
        extract=["id", "title", "created"],
        position="id",
        record_index=f"{base}/records",
    )


def run_article_stream(spark: SparkSession, source: DataFrame, base: str) -> DataFrame:
    """As above, but waits for the available input and returns the records
    written so far."""
    start_article_stream(source, base).awaitTermination()
    return read_record_index(spark, f"{base}/records")


def stream_export_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles read as a stream and appended to the output as batches complete."""
    source = stream_source(spark, folder, SCHEMAS["articles"], name_glob="articles.parquet")
    return run_article_stream(spark, source, output_dir(spark, "stream_export_articles"))


def stream_export_user_records(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed records streamed into delimited output; repeats kept."""
    base = output_dir(spark, "stream_export_user_records")
    source = stream_source(spark, folder, SCHEMAS["user_records"], name_glob="user_records.parquet")
    q = start_export(
        source,
        f"{base}/out",
        f"{base}/checkpoint",
        extract=["rec_id", "account.username", "item.name"],
        keep=["rec_id"],
        record_index=f"{base}/records",
    )
    q.awaitTermination()
    return read_record_index(spark, f"{base}/records", DEFAULT, keep=["rec_id"]).select("rec_id", "line")


def stream_export_shift_jis(spark: SparkSession, folder: str) -> DataFrame:
    """Articles streamed into Shift_JIS with CRLF record ends.

    Each micro-batch encodes whole records, terminators included, before
    they are written; returns each record written so far as the hex of its
    bytes: (section, dataset, position, line_hex).
    """
    base = output_dir(spark, "stream_export_shift_jis")
    source = stream_source(spark, folder, SCHEMAS["articles"], name_glob="articles.parquet")
    q = start_export(
        source,
        f"{base}/out",
        f"{base}/checkpoint",
        extract=["id", "title"],
        position="id",
        dialect=SHIFT_JIS_STREAM,
        record_index=f"{base}/records",
    )
    q.awaitTermination()
    records = read_record_index(spark, f"{base}/records", SHIFT_JIS_STREAM)
    return encode_records(records, SHIFT_JIS_STREAM).select(*KEY, F.hex("data").alias("line_hex"))


def run_event_stream(spark: SparkSession, source: DataFrame, base: str) -> DataFrame:
    """Export a stream of events into a document per day under ``base``;
    waits for the available input and returns all records written so far."""
    columns = source.columns
    start_group_export(
        source.withColumn("day", F.date_format("ts", "yyyy-MM-dd")),
        "day",
        base,
        f"{base}/checkpoint",
        extract=columns,
        header=columns,
        footer=[F.lit("Totals"), F.col("n")],
    ).awaitTermination()
    return read_group_records(spark, base, "day")


def stream_event_log_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Events written as they arrive, a document per day with a header and a total that late events correct."""
    source = stream_source(spark, folder, SCHEMAS["events"], name_glob="events.parquet")
    return run_event_stream(spark, source, output_dir(spark, "stream_event_log_by_day"))
