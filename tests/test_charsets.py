"""Charset jobs against brute force: the bytes are the rendered text encoded
by Python's codecs, the mark sits on the first record only, and decoding
validity matches a strict Python decode."""

import os

import pytest
from pyspark.sql import functions as F

from rowscribe import Dialect, export
from rowscribe.functions.charsets import repertoire
from rowscribe.jobs import charsets
from rowscribe.sinks.text import read_document
from rowscribe.sources.legacy import decode_declared
from rowscribe.sources.tables import read_table

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def by_position(df, column):
    return {r["position"]: r[column] for r in df.collect()}


def text_lines(spark, folder, table, extract, position, **dialect):
    doc = export(read_table(spark, folder, table), extract=extract, position=position, dialect=Dialect(**dialect))
    return by_position(doc.lines, "line")


@pytest.mark.parametrize(
    "job,table,extract,position,codec,dialect,bom",
    [
        (charsets.transcode_output, "articles", ["id", "title"], "id", "utf-16-be", {}, b""),
        (charsets.bom_once, "articles", ["id", "title"], "id", "utf-8", {}, b"\xef\xbb\xbf"),
        (charsets.bom_utf32le, "authors", ["id", "name"], "id", "utf-32-le", {}, b"\xff\xfe\x00\x00"),
        (charsets.export_documents_utf16le, "documents", ["doc_id", "text"], "doc_id", "utf-16-le", {}, b"\xff\xfe"),
        (charsets.export_articles_utf16le_bom, "articles", ["id", "body"], "id", "utf-16-le", {}, b"\xff\xfe"),
    ],
)
def test_unicode_targets(spark, folder, job, table, extract, position, codec, dialect, bom):
    got = by_position(job(spark, folder), "line_hex")
    text = text_lines(spark, folder, table, extract, position, **dialect)
    first = min(text)
    for pos, line in text.items():
        want = (bom if pos == first else b"") + line.encode(codec)
        assert got[pos] == want.hex().upper(), pos


def latin1_replace(s):
    return "".join(ch if ord(ch) <= 0xFF else "?" for ch in s).encode("latin-1")


def test_latin1_replace_and_drop(spark, folder):
    text = text_lines(spark, folder, "articles", ["id", "title"], "id")
    replaced = by_position(charsets.unmappable_replace(spark, folder), "line_hex")
    dropped = by_position(charsets.unmappable_drop(spark, folder), "line_hex")
    assert set(replaced) == set(text)
    for pos, line in text.items():
        assert replaced[pos] == latin1_replace(line).hex().upper()
        if all(ord(c) <= 0xFF for c in line):
            assert dropped[pos] == line.encode("latin-1").hex().upper()
        else:
            assert pos not in dropped


def test_latin1_error_reports_rows(spark, folder):
    text = text_lines(spark, folder, "articles", ["id", "title"], "id")
    bad = {r.position for r in charsets.unmappable_error(spark, folder).collect()}
    assert bad == {p for p, line in text.items() if any(ord(c) > 0xFF for c in line)}


def test_latin1_without_mark(spark, folder):
    text = text_lines(spark, folder, "authors", ["id", "email"], "id")
    got = by_position(charsets.bom_without_mark(spark, folder), "line_hex")
    for pos, line in text.items():
        assert got[pos] == latin1_replace(line).hex().upper()


# Mappings that differ between common Shift_JIS tables; left open.
OPEN_SJIS = set("\u2014\u2015\u2225\uff5e\u301c\u00a5\u203e")


def sjis_replace(s):
    out = b""
    for ch in s:
        try:
            out += ch.encode("shift_jis")
        except UnicodeEncodeError:
            out += b"?"
    return out


def test_shift_jis_titles(spark, folder):
    text = text_lines(spark, folder, "articles", ["id", "title"], "id")
    got = by_position(charsets.export_articles_shift_jis(spark, folder), "line_hex")
    for pos, line in text.items():
        if OPEN_SJIS & set(line):
            continue
        assert got[pos] == sjis_replace(line).hex().upper(), (pos, line)


STRICT_CODECS = {"shift_jis": "shift_jis", "iso-8859-1": "latin-1", "windows-1252": "cp1252", "utf-16le": "utf-16-le", "utf-8": "utf-8"}


def test_declared_charset_decoding(spark, folder):
    rows = decode_declared(read_table(spark, folder, "legacy_texts")).collect()
    assert rows
    for r in rows:
        codec = STRICT_CODECS.get(r.charset.lower())
        if r.raw is None:
            assert r.valid and r.text is None
            continue
        try:
            want = bytes(r.raw).decode(codec) if codec else None
        except UnicodeDecodeError:
            want = None
        if want is not None and OPEN_SJIS & set(want):
            continue
        assert r.valid == (want is not None), (r.text_id, r.charset)
        if want is not None:
            assert r.text == want


def test_decode_shift_jis_job(spark, folder):
    out = {r.text_id: r for r in charsets.decode_shift_jis(spark, folder).collect()}
    raw = read_table(spark, folder, "legacy_texts").where(F.lower("charset") == "shift_jis").collect()
    assert set(out) == {r.text_id for r in raw}
    for r in raw:
        got = out[r.text_id]
        if not got.valid:
            assert got.line == ""
        else:
            assert got.line.startswith(f"{r.text_id},") and got.line.endswith("\n")


def test_unknown_charset_rejected(spark, folder):
    rows = charsets.reject_unknown_charset(spark, folder).collect()
    assert [(r.name, r.rejected) for r in rows] == [("EBCDIC-X9", True)]


def test_sheets_utf16_hint(spark, folder):
    rows = charsets.export_sheets_utf16_hint(spark, folder).collect()
    hints = [r for r in rows if r.sheet_id == 0 and r.row_no == 0]
    assert len(hints) == 1
    assert bytes.fromhex(hints[0].line_hex) == b"\xff\xfe" + "sep=|\r\n".encode("utf-16-le")
    for r in rows:
        if r is hints[0]:
            continue
        data = bytes.fromhex(r.line_hex)
        assert not data.startswith(b"\xff\xfe")
        text = data.decode("utf-16-le")
        assert text.endswith("\r\n") and "\n" not in text[:-2] and "\r" not in text[:-2]


def cp1252_replace(s):
    return s.encode("cp1252", errors="replace")


def test_windows_1252_articles(spark, folder):
    text = text_lines(spark, folder, "articles", ["id", "title", "body"], "id")
    got = by_position(charsets.export_articles_windows_1252(spark, folder), "line_hex")
    assert set(got) == set(text)
    for pos, line in text.items():
        assert got[pos] == cp1252_replace(line).hex().upper(), (pos, line)


def test_windows_1252_holds_what_latin1_lacks(spark):
    # made-up rows for the test: euro sign, curly quotes, a dash, CJK, an emoji
    df = spark.createDataFrame([(1, "5€ “quoted” – x"), (2, "日本 \U0001f600")], "id long, t string")
    doc = export(df, extract=["id", "t"], position="id", dialect=Dialect(csv_encoding="windows-1252", on_unmappable="replace"))
    got = by_position(doc.hex_lines(), "line_hex")
    assert bytes.fromhex(got[1]) == b'1,"5\x80 \x93quoted\x94 \x96 x"\n'
    assert bytes.fromhex(got[2]) == b'2,"?? ?"\n'


@pytest.mark.parametrize(
    "charset,text",
    [
        ("gbk", "中文,价格"), ("GB18030", "中文😀é"), ("gb2312", "中文"), ("Big5", "繁體中文"), ("EUC-KR", "한국어"), ("euc-jp", "日本語"),
        ("ISO-8859-2", "Łódź"), ("ISO-8859-7", "Ελλάδα"), ("Windows-1253", "Ελλάδα"), ("KOI8-R", "Привет"), ("IBM850", "é½"),
    ],
)
def test_regional_charsets_both_ways(spark, out_dir, charset, text):
    rows = spark.createDataFrame([(1, text), (2, "plain")], "id int, v string")
    doc = export(rows, extract=["id", "v"], position="id", dialect=Dialect(csv_encoding=charset, eol="\r\n"))
    doc.write(out_dir + "/doc")
    cell = f'"{text}"' if "," in text else text
    assert read_document(spark, out_dir + "/doc") == f"1,{cell}\r\n2,plain\r\n".encode(charset)
    raw = spark.createDataFrame([(bytearray(text.encode(charset)),)], "raw binary")
    assert export(raw, extract=["raw"], dialect=Dialect(data_encoding=charset)).lines.first().line == cell + "\n"


@pytest.mark.parametrize("charset", ["GBK", "Big5", "EUC-KR", "ISO-8859-2"])
def test_regional_charsets_lack_characters(spark, charset):
    rows = spark.createDataFrame([(1, "a😀b"), (2, "ab")], "id int, v string")
    plan = lambda policy: export(rows, extract=["v"], position="id", dialect=Dialect(csv_encoding=charset, on_unmappable=policy))
    assert by_position(plan("replace").hex_lines(), "line_hex") == {1: b"a?b\n".hex().upper(), 2: b"ab\n".hex().upper()}
    assert set(by_position(plan("drop").lines, "line")) == {2}
    assert [r.position for r in plan("error").unmappable_records().collect()] == [1]


def test_repertoires_of_east_asian_charsets(spark):
    assert set("中€") <= set(repertoire("GBK")) and "😀" not in repertoire("GBK")
    assert set("한글") <= set(repertoire("EUC-KR")) and "é" not in repertoire("EUC-KR")
    assert repertoire("GB2312") == "".join(c for c in map(chr, range(0x80, 0x10000)) if c.encode("gb2312", "ignore"))


def test_rows_may_declare_only_the_named_charsets(spark):
    rows = spark.createDataFrame([("GBK", bytearray("中".encode("gbk"))), ("utf-8", bytearray(b"a")), ("us-ascii", None)], "charset string, raw binary")
    found = {r.charset: (r.text, r.valid) for r in decode_declared(rows, charsets=["gbk", "UTF-8"]).collect()}
    assert found == {"GBK": ("中", True), "utf-8": ("a", True), "us-ascii": (None, False)}
