"""Continuous exports with Structured Streaming.

A streaming DataFrame is rendered with the same column expressions as a
batch export; each micro-batch is appended to the output folder as its own
sub-folder of text files (``batch=<id>``).  Progress lives in the stream's
checkpoint: after a stop, a restart from the same checkpoint replays the
last unfinished batch with the same id and the same input, and its write
replaces that batch's sub-folder, so records are never lost, repeated or
left partial.  Records delivered twice by the source are written twice, as
in a batch export.

A stream has no first or last record, so header, footer, ``sep=`` hint and
byte-order mark do not apply.  Optionally each batch's records are also
kept in a Parquet record index (with their keys) for auditing what was
written.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowscribe.dialect import DEFAULT, Dialect
from rowscribe.plans.document import KEY, TEXT, encode_text, export


def start_export(
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    *,
    extract: Sequence[Any] | None = None,
    dialect: Dialect = DEFAULT,
    position=None,
    keep: Sequence[str] = (),
    cells: str | None = None,
    record_index: str | None = None,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start exporting ``stream``; returns the running query."""
    from rowscribe.sinks.text import _payload

    if dialect.bom or dialect.hint is not None:
        raise ValueError("a stream has no first record: byte-order mark and sep= hint do not apply")
    doc = export(stream, extract=extract, dialect=dialect, position=position, keep=keep, cells=cells)
    text = doc.text()
    eol_dialect = doc

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch={batch_id:012d}"
        batch.persist()
        try:
            payload, sep, charset = _payload(eol_dialect, batch)
            writer = payload.select("value").write.mode("overwrite").option("lineSep", sep)
            if charset != "UTF-8":
                writer = writer.option("encoding", charset)
            writer.text(f"{out_dir.rstrip('/')}/{tag}")
            if record_index is not None:
                batch.write.mode("overwrite").parquet(f"{record_index.rstrip('/')}/{tag}")
        finally:
            batch.unpersist()

    writer = text.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_record_index(spark: SparkSession, record_index: str, dialect: Dialect = DEFAULT, keep: Sequence[str] = ()) -> DataFrame:
    """The records written so far: (section, dataset, position, *keep, line)."""
    df = spark.read.parquet(record_index)
    return df.select(*KEY, *keep, F.concat(F.col(TEXT), F.lit(dialect.eol)).alias("line"))


def encode_records(records: DataFrame, dialect: Dialect) -> DataFrame:
    """Records read back from the index (with ``line``) as the bytes written
    for them: ``line`` replaced by ``data`` in the dialect's charset."""
    return encode_text(records, F.col("line"), "data", dialect, drop="line")


def stream_source(
    spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int | None = None, name_glob: str | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder``, read as a stream.

    ``name_glob`` limits which file names count; a table of that name that is a
    folder of files is read whole.
    """
    if name_glob:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name_glob}")
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isDirectory(path):
            folder, name_glob = f"{folder}/{name_glob}", None
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(folder)
