"""Jobs that convert charsets: output transcoding with an unmappable-text
policy, byte-order marks, and decoding of legacy source bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowscribe.dialect import Dialect
from rowscribe.errors import CharsetError
from rowscribe.jobs.common import hex_lines, lines, output_dir, rejections, table
from rowscribe.plans.document import export
from rowscribe.sources.legacy import decode_declared


#: Charsets that the systems behind the legacy texts write.
LEGACY_CHARSETS = ("Shift_JIS", "ISO-8859-1", "Windows-1252", "UTF-16LE", "UTF-8")


def _article_hex(spark, folder, extract, dialect) -> DataFrame:
    return hex_lines(export(table(spark, folder, "articles"), extract=extract, position="id", dialect=dialect))


def transcode_output(spark: SparkSession, folder: str) -> DataFrame:
    """Whole records, delimiters and terminators included, in UTF-16BE."""
    return _article_hex(spark, folder, ["id", "title"], Dialect(csv_encoding="UTF-16BE"))


def unmappable_error(spark: SparkSession, folder: str) -> DataFrame:
    """Refuse a Latin-1 export holding characters Latin-1 lacks; report them.

    Returns the positions of the records that cannot be encoded.  When there
    are none the document is written and the result is empty.
    """
    doc = export(
        table(spark, folder, "articles"),
        extract=["id", "title"],
        position="id",
        dialect=Dialect(csv_encoding="ISO-8859-1", on_unmappable="error"),
    )
    bad = doc.unmappable_records().select("position")
    if bad.isEmpty():
        doc.write(output_dir(spark, "unmappable_error"))
    return bad


def unmappable_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Latin-1 with ? for each character it cannot hold."""
    return _article_hex(spark, folder, ["id", "title"], Dialect(csv_encoding="ISO-8859-1", on_unmappable="replace"))


def unmappable_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Latin-1, leaving out records it cannot hold."""
    return _article_hex(spark, folder, ["id", "title"], Dialect(csv_encoding="ISO-8859-1", on_unmappable="drop"))


def bom_once(spark: SparkSession, folder: str) -> DataFrame:
    """A UTF-8 byte-order mark once, on the first record only."""
    return _article_hex(spark, folder, ["id", "title"], Dialect(bom=True))


def bom_utf32le(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-32LE with its byte-order mark; the charset name in any case."""
    doc = export(
        table(spark, folder, "authors"), extract=["id", "name"], position="id", dialect=Dialect(bom=True, csv_encoding="utf-32le")
    )
    return hex_lines(doc)


def bom_without_mark(spark: SparkSession, folder: str) -> DataFrame:
    """A byte-order mark asked for in a charset that has none: nothing."""
    d = Dialect(bom=True, csv_encoding="ISO-8859-1", on_unmappable="replace")
    return hex_lines(export(table(spark, folder, "authors"), extract=["id", "email"], position="id", dialect=d))


def reject_unknown_charset(spark: SparkSession, folder: str) -> DataFrame:
    """An unsupported target charset fails before anything is written."""
    try:
        export(table(spark, folder, "articles"), extract=["id"], position="id", dialect=Dialect(csv_encoding="EBCDIC-X9"))
    except CharsetError as e:
        return rejections(spark, e.names)
    return rejections(spark, [])


def _legacy(spark: SparkSession, folder: str) -> DataFrame:
    return decode_declared(table(spark, folder, "legacy_texts"), charsets=LEGACY_CHARSETS)


def decode_input(spark: SparkSession, folder: str) -> DataFrame:
    """Latin-1 source bytes read as text before rendering."""
    rows = _legacy(spark, folder).where(F.lower("charset") == "iso-8859-1")
    return lines(export(rows, extract=["text_id", "text"], position="text_id"))


def decode_shift_jis(spark: SparkSession, folder: str) -> DataFrame:
    """Shift_JIS source bytes: valid rows rendered, invalid ones flagged."""
    rows = _legacy(spark, folder).where(F.lower("charset") == "shift_jis")
    doc = export(rows, extract=["text_id", "text"], keep=["text_id", "valid"])
    out = doc.lines
    return out.select(
        "text_id", "valid", F.when(F.col("valid"), F.col("line")).otherwise(F.lit("")).alias("line")
    )


def export_legacy_texts_utf8(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every legacy text by its declared charset and export UTF-8.

    Rows whose bytes are invalid in their charset, or whose charset is
    unknown, are written to a quarantine table (text_id, charset) instead.
    """
    decoded = _legacy(spark, folder)
    out = output_dir(spark, "export_legacy_texts_utf8")
    decoded.where(~F.col("valid")).select("text_id", "charset").write.mode("overwrite").parquet(f"{out}/quarantine")
    doc = export(decoded.where(F.col("valid")), extract=["text_id", "source", "text"], position="text_id")
    doc.write(f"{out}/document")
    return lines(doc)


def export_user_records_shift_jis(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed records through paths into Shift_JIS, apostrophe quotes, n/a nulls."""
    d = Dialect(enclosure="'", null="n/a", csv_encoding="Shift_JIS", on_unmappable="replace")
    doc = export(
        table(spark, folder, "user_records"), extract=["account.username", "tags.0", "tags.2"], keep=["rec_id"], dialect=d
    )
    return doc.hex_lines().select("rec_id", "line_hex")


def export_sheets_utf16_hint(spark: SparkSession, folder: str) -> DataFrame:
    """Positional rows: bar delimiter, spaces for inner breaks, CRLF records,
    sep=| hint, UTF-16LE with byte-order mark."""
    d = Dialect(delimiter="|", newline=" ", eol="\r\n", set_separator="|", csv_encoding="UTF-16LE", bom=True)
    doc = export(table(spark, folder, "sheet_rows"), cells="cells", keep=["sheet_id", "row_no"], dialect=d)
    out = doc.hex_lines()
    return out.select(
        F.coalesce("sheet_id", F.lit(0)).cast("long").alias("sheet_id"),
        F.coalesce("row_no", F.lit(0)).cast("long").alias("row_no"),
        "line_hex",
    )


def export_articles_latin1_formats(spark: SparkSession, folder: str) -> DataFrame:
    """printf formats, 0 as null token and a header, encoded as Latin-1."""
    d = Dialect(null="0", csv_encoding="ISO-8859-1")
    doc = export(
        table(spark, folder, "articles"),
        extract=["id", ("rating", "%.2f"), ("views", "%08d")],
        header=["id", "rating", "views"],
        position="id",
        dialect=d,
    )
    return lines(doc)


def export_articles_shift_jis(spark: SparkSession, folder: str) -> DataFrame:
    """Article ids and titles in Shift_JIS, ? for characters it lacks."""
    return _article_hex(spark, folder, ["id", "title"], Dialect(csv_encoding="Shift_JIS", on_unmappable="replace"))


def export_articles_windows_1252(spark: SparkSession, folder: str) -> DataFrame:
    """Article ids, titles and bodies in Windows-1252, ? for characters it
    lacks; unlike Latin-1 it holds the euro sign and curly quotes."""
    return _article_hex(spark, folder, ["id", "title", "body"], Dialect(csv_encoding="windows-1252", on_unmappable="replace"))


def export_articles_utf16le_bom(spark: SparkSession, folder: str) -> DataFrame:
    """Article ids and bodies as UTF-16LE with a byte-order mark."""
    return _article_hex(spark, folder, ["id", "body"], Dialect(csv_encoding="UTF-16LE", bom=True))


def export_documents_utf16le(spark: SparkSession, folder: str) -> DataFrame:
    """Document ids and texts as UTF-16LE with one byte-order mark."""
    doc = export(
        table(spark, folder, "documents"),
        extract=["doc_id", "text"],
        position="doc_id",
        dialect=Dialect(csv_encoding="UTF-16LE", bom=True),
    )
    return hex_lines(doc)


