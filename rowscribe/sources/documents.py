"""Reading written documents back as tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowscribe.dialect import DEFAULT, Dialect
from rowscribe.errors import DialectError

PLAIN = DEFAULT.with_options(escape=None)


def read_records(spark: SparkSession, path: str, columns: Sequence[str], dialect: Dialect = PLAIN) -> DataFrame:
    """The records of a document folder as text columns; empty cells are null.

    Part files hold whole records, so each is read by a task of its own.  The
    document must double every inner enclosure (``escape=None``), as other
    rules can't be undone, end records with LF, and have no byte-order mark,
    hint or header.  A record with more or fewer cells than ``columns`` fails
    the job.
    """
    d = dialect.validate()
    refused = {"escape": d.quoting and d.escape is not None, "eol": d.eol != "\n", "bom": d.writes_bom, "set_separator": d.hint is not None}
    if any(refused.values()):
        raise DialectError([f"unreadable_{name}" for name, bad in refused.items() if bad])
    reader = spark.read.schema(", ".join(f"`{c}` string" for c in columns)).options(
        sep=d.delimiter, quote=d.enclosure or "\u0000", escape=d.enclosure or "\u0000", encoding=d.charset,
        multiLine=True, mode="FAILFAST", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    return reader.csv(path)
