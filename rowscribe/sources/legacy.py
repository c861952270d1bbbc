"""Byte texts from older systems, decoded by the charset each row declares.

Each row names its charset (in any case).  Decoding is a Spark expression
per charset, chosen by a ``CASE`` on the declared name, so the Java charset
is looked up once per task.  A row is valid when its bytes are a complete
sequence in that charset: decoding replaces bad bytes with U+FFFD, and a
valid sequence is one that encodes back to the same bytes.  Rows with an
unknown charset name are invalid, with or without bytes; otherwise null bytes
are valid and decode to null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowscribe.functions import charsets as cs

#: Charsets that rows may declare, unless the caller names others.
DECODABLE = ["Shift_JIS", "ISO-8859-1", "Windows-1252", "UTF-16LE", "UTF-16BE", "UTF-8", "US-ASCII", "UTF-32LE", "UTF-32BE"]


def decode_declared(
    df: DataFrame, raw: str = "raw", charset: str = "charset", text: str = "text", valid: str = "valid", charsets: Sequence[str] = DECODABLE
) -> DataFrame:
    """Add ``text`` (decoded, null when invalid) and ``valid`` columns.

    Rows that declare none of ``charsets`` are invalid.
    """
    spark = df.sparkSession
    name = F.lower(F.col(charset))
    data = F.col(raw)
    with cs.java_charsets(spark, replace_errors=True):
        decoded: Column | None = None
        ok: Column | None = None
        for c in map(cs.canonical_charset, charsets):
            hit = name == c.lower()
            decoded = (F.when(hit, cs.decode(data, c)) if decoded is None else decoded.when(hit, cs.decode(data, c)))
            ok = F.when(hit, cs.valid_bytes(data, c)) if ok is None else ok.when(hit, cs.valid_bytes(data, c))
        ok = ok.otherwise(F.lit(False))
        return df.select("*", F.when(ok, decoded).alias(text), ok.alias(valid))
