"""Charset names, byte-order marks, encoding and decoding as Column expressions.

Spark's ``encode``/``decode`` accept a short allow-list of charsets by default.
The other supported ones (such as UTF-32LE, Windows-1252 or GBK) and the
replace-on-error behaviour need two legacy SQL flags.  Those flags are read
when an expression is analysed, so :func:`java_charsets` turns them on only
while a DataFrame is being built and restores the caller's values after;
the built plan keeps its behaviour through later transformations and writes.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rowscribe.errors import CharsetError

# Charsets that documents can be written in and read from.
UNICODE_CHARSETS = ("UTF-8", "UTF-16LE", "UTF-16BE", "UTF-32LE", "UTF-32BE", "GB18030")
ONE_BYTE_CHARSETS = (
    "US-ASCII", "ISO-8859-1", "ISO-8859-2", "ISO-8859-3", "ISO-8859-4", "ISO-8859-5", "ISO-8859-6", "ISO-8859-7",
    "ISO-8859-8", "ISO-8859-9", "ISO-8859-13", "ISO-8859-15", "Windows-1250", "Windows-1251", "Windows-1252",
    "Windows-1253", "Windows-1254", "Windows-1255", "Windows-1256", "Windows-1257", "Windows-1258", "KOI8-R", "KOI8-U",
    "IBM437", "IBM850",
)
EAST_ASIAN_CHARSETS = ("Shift_JIS", "EUC-JP", "GB2312", "GBK", "Big5", "EUC-KR")

# The same, keyed by lower-case name (names match in any case).
CHARSETS = {name.lower(): name for name in UNICODE_CHARSETS + ONE_BYTE_CHARSETS + EAST_ASIAN_CHARSETS}

# Byte-order marks of the charsets that have one.  Each is U+FEFF encoded in
# that charset, which is how the mark is added: the character is prefixed to
# the first line before the line is encoded.
BOMS = {
    "UTF-8": bytes([0xEF, 0xBB, 0xBF]),
    "UTF-16LE": bytes([0xFF, 0xFE]),
    "UTF-16BE": bytes([0xFE, 0xFF]),
    "UTF-32LE": bytes([0xFF, 0xFE, 0x00, 0x00]),
    "UTF-32BE": bytes([0x00, 0x00, 0xFE, 0xFF]),
}
BOM_CHAR = "\ufeff"

# Charsets that hold every Unicode code point.
UNICODE = set(UNICODE_CHARSETS)

# Highest code point of the charsets that map code points one to one to bytes.
SINGLE_BYTE_MAX = {"ISO-8859-1": 0xFF, "US-ASCII": 0x7F}

# Characters that tables of Shift_JIS map to the same bytes, some one way and
# some the other; here it holds the first and not the second.
SHIFT_JIS_HELD = "\u00a2\u00a3\u00a5\u00ac\u2014\u2015\u2016\u203e\u2212\u301c"
SHIFT_JIS_LACKS = "\u2225\uff0d\uff5e\uffe0\uffe1\uffe2"

# Charsets Spark encodes without the legacy flags.
_BUILT_IN = {"UTF-8", "UTF-16LE", "UTF-16BE", "ISO-8859-1", "US-ASCII"}

_LEGACY_FLAGS = ("spark.sql.legacy.javaCharsets", "spark.sql.legacy.codingErrorAction")


def canonical_charset(name: str) -> str:
    """Return the canonical name of a supported charset, matched in any case."""
    found = CHARSETS.get(str(name).lower()) if name is not None else None
    if found is None:
        raise CharsetError([str(name)])
    return found


def is_known_charset(name: str | None) -> bool:
    return name is not None and str(name).lower() in CHARSETS


def has_bom(charset: str) -> bool:
    return canonical_charset(charset) in BOMS


def repertoire(charset: str) -> str:
    """Every character beyond ASCII that a charset holds, of those that don't hold all of Unicode.

    For the larger East Asian charsets Spark's encoder is asked about every
    code point, so the answer is what an export can write.
    """
    name = canonical_charset(charset)
    if name in UNICODE:
        raise ValueError(f"{name} holds every character")
    if name in EAST_ASIAN_CHARSETS and name != "Shift_JIS":
        spark = SparkSession.active()
        codes = spark.range(0x80, 0x110000).where("id not between 55296 and 57343 and id != 65279")  # no surrogates, no mark
        with java_charsets(spark):
            char = F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32BE")
            held = codes.select("id", char.alias("c")).where(~unmappable(F.col("c"), name))
            return "".join(r.c for r in held.orderBy("id").collect())
    codes = [bytes([b]) for b in range(0x80, 0x100)]
    if name == "Shift_JIS":
        codes += [bytes([a, b]) for a in range(0x81, 0xFD) for b in range(0x40, 0xFD)]
    found = {c for c in (code.decode(name, "ignore") for code in codes) if len(c) == 1 and not c.isascii()}
    if name == "Shift_JIS":
        found = (found | set(SHIFT_JIS_HELD)) - set(SHIFT_JIS_LACKS)
    return "".join(sorted(found))


@contextlib.contextmanager
def java_charsets(spark: SparkSession, replace_errors: bool = True) -> Iterator[None]:
    """Let expressions analysed inside the block use every Java charset.

    With ``replace_errors`` unmappable characters encode as the charset's
    replacement byte (``?``) and malformed bytes decode as U+FFFD instead of
    failing the job.
    """
    wanted = {_LEGACY_FLAGS[0]: "true", _LEGACY_FLAGS[1]: "true" if replace_errors else "false"}
    saved = {k: spark.conf.get(k, None) for k in wanted}
    try:
        for k, v in wanted.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def needs_java_charsets(charset: str) -> bool:
    return canonical_charset(charset) not in _BUILT_IN


def out_of_range_pattern(charset: str) -> str | None:
    """Java regex matching one code point a single-byte charset cannot hold."""
    top = SINGLE_BYTE_MAX.get(canonical_charset(charset))
    if top is None:
        return None
    return "[^\\x{0}-\\x{%X}]" % top


def encode(text: Column, charset: str) -> Column:
    """Encode text; unmappable characters fail the job unless built under
    :func:`java_charsets` (then they become ``?``)."""
    return F.encode(text, canonical_charset(charset))


def replace_unmappable(text: Column, charset: str) -> Column:
    """Replace each code point a single-byte charset lacks by ``?``.

    Works without legacy flags, so Latin-1 and ASCII exports never depend on
    the session's error policy."""
    pattern = out_of_range_pattern(charset)
    if pattern is None:
        return text
    return F.regexp_replace(text, pattern, "?")


def unmappable(text: Column, charset: str) -> Column:
    """True where ``text`` holds a character ``charset`` cannot encode.

    Single-byte charsets are checked by code point range.  For the others
    (such as Shift_JIS) the text is encoded with replacement and decoded
    again: a lossy round trip means a character had no form.  Build the
    expression under :func:`java_charsets`.
    """
    cs = canonical_charset(charset)
    if cs in UNICODE:
        return F.lit(False)
    pattern = out_of_range_pattern(cs)
    if pattern is not None:
        return F.coalesce(text.rlike(pattern), F.lit(False))
    return F.coalesce(F.decode(F.encode(text, cs), cs) != text, F.lit(False))


def decode(raw: Column, charset: str) -> Column:
    """Decode bytes; malformed input becomes U+FFFD (build under
    :func:`java_charsets`)."""
    return F.decode(raw, canonical_charset(charset))


def valid_bytes(raw: Column, charset: str) -> Column:
    """True where ``raw`` is a complete, valid sequence in ``charset``.

    Decoding replaces malformed or unmapped bytes by U+FFFD, so a valid
    sequence is one that decodes and encodes back to the same bytes.  Null
    input counts as valid.  Build under :func:`java_charsets`.
    """
    cs = canonical_charset(charset)
    if cs in ("ISO-8859-1",):
        return F.lit(True)
    return F.coalesce(F.encode(F.decode(raw, cs), cs) == raw, F.lit(True))
