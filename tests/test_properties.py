"""Laws of the renderer over generated rows: standard CSV readers recover
cells when escaping is off, the document does not depend on partitioning,
printf conversions agree with C-style formatting, and doubles print as
correctly rounded 14-digit text."""

import csv
import decimal
import io
import math
import random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from rowscribe import Dialect, export
from rowscribe.sinks.text import read_document

ALPHABET = ["a", "b", " ", ",", ";", '"', "'", "\\", "\t", "\n", "\r", "é", "あ", "😀", "0", "-"]
cell_text = st.lists(st.sampled_from(ALPHABET), max_size=8).map("".join)
row = st.lists(st.one_of(st.none(), cell_text), min_size=1, max_size=5)


def normalised(cell, newline="\n"):
    if cell is None:
        return ""
    return cell.replace("\r\n", "\n").replace("\r", "\n").replace("\n", newline)


@settings(max_examples=8, deadline=None)
@given(st.lists(row, min_size=1, max_size=30))
def test_csv_reader_recovers_cells_without_escape(spark, rows):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "p long, cells array<string>")
    lines = export(df, cells="cells", position="p", dialect=Dialect(escape=None)).lines.orderBy("position").collect()
    for (i, cells), line in zip(enumerate(rows), lines):
        parsed = next(csv.reader(io.StringIO(line.line, newline=""), doublequote=True, quotechar='"', escapechar=None))
        want = [normalised(c) for c in cells]
        assert parsed == ([] if want == [""] else want)


@settings(max_examples=5, deadline=None)
@given(st.lists(row, min_size=0, max_size=40), st.integers(min_value=2, max_value=7))
def test_document_independent_of_partitioning(spark, scratch, rows, parts):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "p long, cells array<string>")
    d = Dialect(bom=True, set_separator=True, delimiter=";", null="N A")
    docs = []
    for n, frame in enumerate([df.coalesce(1), df.repartition(parts)]):
        path = f"{scratch}/prop-{random.getrandbits(64):x}-{n}"
        export(frame, cells="cells", position="p", header=["h 1", None], footer=["f"], dialect=d).write(path)
        docs.append(read_document(spark, path))
    assert docs[0] == docs[1]
    text = docs[0].decode("utf-8")
    assert text.count("\ufeff") == 1 and text.startswith("\ufeffsep=;\n\"h 1\";\"N A\"\n") and text.endswith("f\n")


@pytest.mark.parametrize(
    "fmt", ["%d", "%05d", "%-6d|", "%+d", "%x", "%X", "%o", "%8x", "[%s]", "%10s", "%-10s|", "%.3s", "%%%d%%", "%'*8d", "%c"]
)
def test_integer_and_string_formats(spark, fmt):
    values = [0, 7, -12, 255, 65, 123456789012, -1]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "p long, v bigint")
    lines = export(df, extract=[("v", fmt)], position="p", dialect=Dialect(enclosure="")).lines.orderBy("position").collect()
    for v, line in zip(values, lines):
        if fmt.startswith("%'"):
            want = str(v).rjust(8, "*")
        elif fmt in ("%x", "%X", "%o", "%8x") and v < 0:
            want = (fmt.replace("%8x", "%x")) % (v + (1 << 64))
        elif fmt == "%c":
            want = chr(v % 256)
        elif "s" in fmt:
            want = fmt % str(v)
        else:
            want = fmt % v
        assert line.line == want + "\n", (fmt, v)


@pytest.mark.parametrize(
    "value,fmt,want",
    [
        (1.005, "%.2f", "1.01"), (0.125, "%.2f", "0.13"), (0.25, "%.1f", "0.3"), (-0.0, "%.1f", "-0.0"),
        (1e15, "%.2f", "1000000000000000.00"), (3.0, "%f", "3.000000"), (1234.5, "%e", "1.234500e+3"),
        (0.00012, "%.2E", "1.20E-4"), (2.5, "%d", "2"), (-2.9, "%d", "-2"), (None, "%.2f", "0.00"),
        (None, "%d", "0"), (1.5, "%05.1f", "001.5"), (-1.5, "%06.1f", "-001.5"), (1e6, "%g", "1.0e+6"),
        (0.0001234, "%g", "0.0001234"), (3.25, "%+.1f", "+3.3"),
    ],
)
def test_float_formats(spark, value, fmt, want):
    df = spark.createDataFrame([(1, value)], "p long, v double")
    line = export(df, extract=[("v", fmt)], position="p", dialect=Dialect(enclosure="")).lines.first().line
    assert line == want + "\n"


@pytest.mark.parametrize(
    "value,want", [("12abc", "12"), ("  7", "7"), ("abc", "0"), ("1e3", "1000"), ("-4.9x", "-4"), (None, "0"), ("", "0")]
)
def test_integer_format_reads_numeric_prefix(spark, value, want):
    df = spark.createDataFrame([(1, value)], "p long, v string")
    line = export(df, extract=[("v", "%d")], position="p").lines.first().line
    assert line == want + "\n"


def test_boolean_and_date_cells(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(1, True, dt.date(2020, 2, 29), dt.datetime(2021, 3, 4, 5, 6, 7, 999999)), (2, None, None, None)],
        "p long, b boolean, d date, t timestamp_ntz",
    )
    lines = export(df, extract=["b", "d", "t"], position="p", dialect=Dialect(null="NULL")).lines.orderBy("position").collect()
    assert [r.line for r in lines] == ['1,2020-02-29,"2021-03-04 05:06:07"\n', "NULL,NULL,NULL\n"]


def test_computed_python_cell(spark):
    from rowscribe import python_cell

    df = spark.createDataFrame([(1, "ab"), (2, None)], "p long, s string")
    cell = python_cell(lambda pdf: pdf["s"].fillna("").str.upper() + "!", ["s"])
    lines = export(df, extract=["p", cell], position="p").lines.orderBy("position").collect()
    assert [r.line for r in lines] == ["1,AB!\n", "2,!\n"]


def printf_float_text(x):
    """14 significant digits, correctly rounded, positional for decimal
    exponents -4..13, else d.dddE+n with at least one decimal."""
    if math.isnan(x):
        return "NAN"
    if math.isinf(x):
        return "INF" if x > 0 else "-INF"
    text = "%.14G" % x
    if "E" not in text:
        return text
    mantissa, exp = text.split("E")
    if "." not in mantissa:
        mantissa += ".0"
    e = int(exp)
    return f"{mantissa}E{'+' if e >= 0 else '-'}{abs(e)}"


def exact_tie(x):
    """True when x's exact decimal value has 15 significant digits ending in 5,
    a tie that the printer resolves upwards."""
    if not math.isfinite(x) or x == 0:
        return False
    digits = decimal.Decimal(x).normalize().as_tuple().digits
    return len(digits) == 15 and digits[-1] == 5


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(
    st.floats(allow_nan=True, allow_infinity=True),
    st.integers(min_value=-10**16, max_value=10**16).map(float),
    st.integers(min_value=-10**6, max_value=10**6).map(lambda i: i / 100),
), min_size=1, max_size=40))
@example([5e-324, -5e-324, 1.5e-320, -2.2250738585072009e-308, 2.2250738585072014e-308, 3.3e-311])
def test_float_text_matches_printf(spark, values):
    from rowscribe.functions.stringify import general_float

    values = [v for v in values if not exact_tie(v)]
    if not values:
        return
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r.i: r.t for r in df.select("i", general_float(F.col("x")).alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == printf_float_text(v), (v, got[i])
