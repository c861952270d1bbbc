"""Write documents as folders of ordered text files, one file, or one
document per group.

A document folder holds part files whose concatenation in name order is the
document.  Ordered documents are range-sorted by (section, dataset,
position), so part files come out in document order with no single-task
step; documents numbered by rank are already range-sorted and are written
as they lie.  Unordered documents keep their partitions as they are, in any
number; hint and header are written as a file that sorts first and the footer
as one that sorts last.

Each record is written with Spark's text sink.  For charsets other than
UTF-8 the record is encoded first and its bytes handed to the sink
unchanged; the sink's ``encoding`` option encodes the record terminator.
Writes replace an existing folder (Spark's overwrite mode) and commit
through Spark's output committer, so a failed run leaves no data files and
a rerun writes the same bytes.

One document per group can mean one small file for each row of a table.  On
mounted folders Spark's sink starts a process or two for each file, to set its
permissions, so there the tasks write these files themselves.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowscribe.errors import DialectError, UnmappableError
from rowscribe.functions import charsets as cs
from rowscribe.plans.document import KEY, SECTION_DATA, TEXT, Document
from rowscribe.plans.ordering import range_partitions

#: Files that come before and after Spark's own in name order.
BOM_FILE, HEAD_FILE, END_FILE = "part-0-bom", "part-0-head", "part-z-end"
#: Characters that Spark writes as %XX in the names of partition folders.
ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


# -- Hadoop file system access -------------------------------------------


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, p: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(p)


def _fs(spark: SparkSession, p: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, p).getFileSystem(conf)


def part_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Visible files of a folder in name order, with their sizes."""
    fs = _fs(spark, folder)
    out = []
    for st in fs.listStatus(_path(spark, folder)):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append((st.getPath().toString(), st.getLen()))
    return sorted(out, key=lambda x: x[0].rsplit("/", 1)[-1])


def _write_bytes(spark: SparkSession, p: str, data: bytes) -> None:
    fs = _fs(spark, p)
    fs.setWriteChecksum(False)
    out = fs.create(_path(spark, p), True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def _supports_concat(spark: SparkSession, p: str) -> bool:
    """Whether the file system at ``p`` joins files without copying them."""
    return _fs(spark, p).getScheme() in ("hdfs", "viewfs")


def _concat(spark: SparkSession, sources: list[str], dest: str) -> None:
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs = _fs(spark, dest)
    fs.setWriteChecksum(False)
    out = fs.create(_path(spark, dest), False)
    try:
        for src in sources:
            stream = _fs(spark, src).open(_path(spark, src))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
            finally:
                stream.close()
    finally:
        out.close()


def _replace(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` onto ``dst`` in one rename, replacing an existing file."""
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(_path(spark, dst).toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(_path(spark, src), _path(spark, dst), opts)


def _delete_own(spark: SparkSession, p: str) -> None:
    """Delete a scratch path this module created in the same run."""
    fs = _fs(spark, p)
    fs.delete(_path(spark, p), True)


def _sibling(path: str, tag: str) -> str:
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/.{name}.{tag}-{uuid.uuid4().hex}" if head else f".{name}.{tag}-{uuid.uuid4().hex}"


# -- payloads ------------------------------------------------------------


def _payload(doc: Document, t: DataFrame) -> tuple[DataFrame, str, str]:
    """(frame of records without terminators as one column, line separator,
    charset of the separator)."""
    d = doc.dialect
    if doc.raw:
        body = F.when(
            F.col(TEXT).endswith("\n"), F.expr(f"substring({TEXT}, 1, length({TEXT}) - 1)")
        ).otherwise(F.raise_error(F.lit("a layout line must end with LF to be written")))
        return t.select(*[c for c in t.columns if c != TEXT], body.alias("value")), "\n", "UTF-8"
    if d.eol == "":
        raise DialectError(["an empty record terminator cannot be written as text files"])
    if d.charset == "UTF-8":
        return t.select(*[c for c in t.columns if c != TEXT], F.col(TEXT).alias("value")), d.eol, "UTF-8"
    enc = doc._encode(t, F.col(TEXT), "data")
    return enc.select(*[c for c in enc.columns if c != "data"], F.col("data").cast("string").alias("value")), d.eol, d.charset


def _run(write, doc: Document):
    try:
        return write()
    except Exception as ex:
        if "MALFORMED_CHARACTER_CODING" in str(ex) or "UnmappableCharacter" in str(ex):
            raise UnmappableError(doc.dialect.charset, doc.unmappable_records()) from ex
        raise


def _bom_bytes(doc: Document) -> bytes:
    return cs.BOMS[doc.dialect.charset]


def _range_sorted(t: DataFrame, order: list[Column]) -> DataFrame:
    """``t`` range-partitioned and sorted by ``order``."""
    range_partitions(t.sparkSession)
    return t.orderBy(*order)


# -- writers -------------------------------------------------------------


def write_document(doc: Document, path: str) -> str:
    """Write the document as a folder of text files; returns ``path``."""
    spark = doc.spark
    t = doc.text(mark=not doc.separate_bom)
    edges = []
    if not doc.ordered:
        t = t.where(F.col("section") == SECTION_DATA)
        # at most a hint, a header and a footer
        edges = _run(lambda: doc.encoded.where(F.col("section") != SECTION_DATA).orderBy("section").collect(), doc)
    if doc.ordered and not doc.ranked:
        # The record's hash breaks ties: records sharing a position (repeated
        # keys) may then be split between range partitions.
        t = _range_sorted(t, [F.col(k) for k in KEY] + [F.xxhash64(F.col(TEXT))])
    payload, sep, charset = _payload(doc, t)
    writer = payload.select("value").write.mode("overwrite").option("lineSep", sep)
    if charset != "UTF-8":
        writer = writer.option("encoding", charset)
    _run(lambda: writer.text(path), doc)
    if doc.separate_bom and any(size for _, size in part_files(spark, path)):
        _write_bytes(spark, f"{path.rstrip('/')}/{BOM_FILE}", _bom_bytes(doc))
    for name, own in ((HEAD_FILE, [r for r in edges if r.section < SECTION_DATA]), (END_FILE, [r for r in edges if r.section > SECTION_DATA])):
        if own:
            _write_bytes(spark, f"{path.rstrip('/')}/{name}", b"".join(bytes(r.data) for r in own))
    return path


def _join_in_place(spark: SparkSession, parts: list[tuple[str, int]]) -> str | None:
    """Join the non-empty parts into the first one with the file system's own
    ``concat`` (HDFS moves blocks, no bytes are copied); the joined file's
    path, or None where the file system cannot."""
    full = [p for p, size in parts if size > 0]
    if not full:
        return None
    try:
        fs = _fs(spark, full[0])
        if len(full) > 1:
            srcs = spark.sparkContext._gateway.new_array(_jvm(spark).org.apache.hadoop.fs.Path, len(full) - 1)
            for i, p in enumerate(full[1:]):
                srcs[i] = _path(spark, p)
            fs.concat(_path(spark, full[0]), srcs)
        return full[0]
    except Exception:
        return None


def write_single_file(doc: Document, path: str) -> str:
    """Write the document as exactly one file at ``path``.

    The parts are written in parallel to a scratch folder beside the target.
    Where the file system joins files itself (HDFS), the parts are joined in
    place; elsewhere they are copied in order into a scratch file.  One
    rename then moves the result onto the target, so the target never holds
    a partial document.
    """
    spark = doc.spark
    parts_dir = _sibling(path, "parts")
    tmp_file = _sibling(path, "tmp")
    try:
        write_document(doc, parts_dir)
        parts = part_files(spark, parts_dir)
        joined = _join_in_place(spark, parts) if _supports_concat(spark, parts_dir) else None
        if joined is not None:
            _replace(spark, joined, path)
        else:
            _concat(spark, [p for p, _ in parts], tmp_file)
            _replace(spark, tmp_file, path)
    finally:
        for own in (parts_dir, tmp_file):
            if _fs(spark, own).exists(_path(spark, own)):
                _delete_own(spark, own)
    return path


def write_partitioned(doc: Document, path: str, by: str) -> str:
    """Write one document per value of the carried column ``by``.

    Each value gets its own folder (``by=value``) whose part files in name
    order hold that document's records in position order.  A large group is
    spread over several range partitions, so no group funnels through one
    task.  Documents with a header, footer, hint or byte-order mark each are
    planned by ``export_groups``.
    """
    d, spark = doc.dialect, doc.spark
    if doc.has_header or d.hint is not None or d.writes_bom:
        raise ValueError("plan documents with a header, hint or byte-order mark each by export_groups")
    order = [F.col(by), *[F.col(k) for k in KEY]]
    t = doc.text() if doc.grouped else doc.text().where(F.col("section") == SECTION_DATA)
    t = _range_sorted(t, order + [F.xxhash64(F.col(TEXT))])
    payload, sep, charset = _payload(doc, t)
    if _fs(spark, path).getScheme() == "file":
        return _write_mounted(doc, t, path, by)
    writer = payload.select(by, "value").write.mode("overwrite").partitionBy(by).option("lineSep", sep)
    if charset != "UTF-8":
        writer = writer.option("encoding", charset)
    _run(lambda: writer.text(path), doc)
    return path


def _folder_name(by: str, value: str | None) -> str:
    """The name that Spark gives to the folder of a partition."""
    name, value = (ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", part or "") for part in (by, value))
    return f"{name}={value or '__HIVE_DEFAULT_PARTITION__'}"


def _write_mounted(doc: Document, t: DataFrame, path: str, by: str) -> str:
    """Write the sorted records ``t`` to a folder for each value of ``by``, on a file system that all machines mount.

    Each attempt of a task writes to a file of its own and moves it to its
    place when it is whole.  All documents are made in a scratch folder beside
    the target, which takes the target's place at the end.
    """
    spark = doc.spark
    fs, scratch = _fs(spark, path), _sibling(path, "parts")
    local = fs.makeQualified(_path(spark, scratch)).toUri().getPath()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        unfinished = f"{local}/unfinished/{task.taskAttemptId()}"
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for n, (value, own) in enumerate(groupby(rows, itemgetter(0))):
            with open(unfinished, "wb") as file:
                file.writelines(data for _, data in own)
            folder = f"{local}/documents/{_folder_name(by, value)}"
            os.makedirs(folder, exist_ok=True)
            os.replace(unfinished, f"{folder}/part-{task.partitionId():05d}-{n:09d}.txt")
        yield from ()

    records = doc._encode(t, F.concat(F.col(TEXT), F.lit(doc.terminator)), "data")
    records = records.select(F.col(by).cast("string"), "data")
    try:
        for own in ("documents", "unfinished"):
            fs.mkdirs(_path(spark, f"{scratch}/{own}"))
        _run(lambda: records.mapInArrow(write, "written long").collect(), doc)
        _write_bytes(spark, f"{scratch}/documents/_SUCCESS", b"")
        if fs.exists(_path(spark, path)):  # Spark empties it as it does before any overwrite
            none = spark.createDataFrame([], "k int, value string").write.mode("overwrite").partitionBy("k")
            none.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(path)
        _replace(spark, f"{scratch}/documents", path)
    finally:
        _delete_own(spark, scratch)
    return path


def read_document(spark: SparkSession, path: str) -> bytes:
    """The document's bytes: the folder's files concatenated in name order.

    For checking small documents; large ones should be read with Spark.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content").collect()
    files.sort(key=lambda r: r["path"].rsplit("/", 1)[-1])
    return b"".join(bytes(r["content"]) for r in files)


def document_size(spark: SparkSession, path: str) -> int:
    """Total bytes of a written document (file metadata only)."""
    return sum(size for _, size in part_files(spark, path))


def same_document(spark: SparkSession, a: str, b: str) -> bool:
    """Whether two document folders hold the same text, wherever it is cut into files.

    Compares the number of physical lines and sums of their hashes, plain and
    weighted by line number, so lines in another order differ too.
    """

    def signature(path: str) -> tuple:
        rows = spark.read.option("lineSep", "\n").text(path).select(
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("at"),
            F.pmod(F.xxhash64("value"), F.lit(1 << 31)).cast("decimal(38,0)").alias("hash"),
        )
        parts = rows.groupBy("file", "block").agg(
            F.count("*").alias("n"), F.min("at").alias("first"), F.sum("hash").alias("plain"),
            F.sum(F.col("hash") * F.col("at").bitwiseAND(F.lit((1 << 33) - 1)).cast("decimal(20,0)")).alias("weighted"),
        )
        before = F.coalesce(F.sum("n").over(Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        shift = (before - F.col("first").bitwiseAND(F.lit((1 << 33) - 1))).cast("decimal(20,0)")
        placed = parts.select("n", "plain", (F.col("weighted") + F.col("plain") * shift).alias("weighted"))
        return tuple(placed.agg(F.sum("n"), F.sum("plain"), F.sum("weighted")).first())

    return document_size(spark, a) == document_size(spark, b) and signature(a) == signature(b)
