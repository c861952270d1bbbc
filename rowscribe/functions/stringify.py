"""Typed values to text, the way the exported documents print them.

Every cell becomes text by its Spark type:

* strings unchanged, never trimmed;
* integers in decimal;
* booleans as ``1`` for true and an empty string for false (null stays null,
  so a null token can still mark it);
* timestamps as ``yyyy-MM-dd HH:mm:ss`` of their wall-clock value, any
  fraction of a second dropped; dates as ``yyyy-MM-dd``;
* floating point numbers with 14 significant digits, trailing zeros and
  point trimmed, in exponent form (``1.0E+15``, ``1.0E-5``) when the decimal
  exponent is below -4 or at least 14; ``NAN``, ``INF`` and ``-INF``;
* decimals with their scale; binary decoded from the source charset.

Structs, maps and arrays are not cells: they must be reached by a path.
All of it is built-in Column expressions, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowscribe.errors import NestedCellError

TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
DATE_PATTERN = "yyyy-MM-dd"
FLOAT_PRECISION = 14

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)
NESTED = (T.StructType, T.MapType, T.ArrayType)


def is_nested(dtype: T.DataType) -> bool:
    return isinstance(dtype, NESTED)


# Doubles below this have fewer digits of their own than are printed.
SMALLEST_NORMAL = 2.0**-1022
# The smallest double, times 10**324.
SMALLEST = "4.940656458412465441766"


def _exponent_form(sci: Column, exp_char: str) -> Column:
    """``1.50000E7`` as ``1.5E+7``."""
    mantissa = F.regexp_replace(sci, r"^(-?[0-9])\.?([0-9]*?)0*E", "$1.$2E")
    mantissa = F.regexp_replace(mantissa, r"\.E", ".0E")
    text = F.regexp_replace(mantissa, r"E([0-9])", "E+$1")
    return text if exp_char == "E" else F.translate(text, "E", exp_char)


def _tiny_float(x: Column, pattern: Column) -> Column:
    """A subnormal double in ``pattern``: how many times the smallest one it is, as a decimal."""
    times = (x * 2.0**537 * 2.0**537).cast("decimal(16,0)")
    sci = F.call_function("format_number", times * F.lit(SMALLEST).cast("decimal(22,21)"), pattern)
    exponent = F.substring_index(sci, "E", -1).cast("int") - 324
    return F.concat(F.substring_index(sci, "E", 1), F.lit("E"), exponent.cast("string"))


def general_float(x: Column, precision: int = FLOAT_PRECISION, exp_char: str = "E") -> Column:
    """Print a double with ``precision`` significant digits, zeros trimmed.

    Fast path: when Java's shortest representation is positional and has at
    most ``precision`` significant digits, the correctly rounded form equals
    it, so only a trailing ``.0`` is removed.  Otherwise ``format_number``
    (Java's DecimalFormat, which rounds the exact binary value, ties to
    even) gives the rounded digits and the decimal exponent; the number is
    then laid out positionally (exponent from -4 to ``precision`` - 1) or in
    exponent form with at least one digit after the point and a signed,
    unpadded exponent.
    """
    x = x.cast("double")
    scientific = F.lit("0." + "0" * (precision - 1) + "E0")
    sci = F.call_function("format_number", x, scientific)
    exponent = F.substring_index(sci, "E", -1).cast("int")
    decimals = F.greatest(F.lit(0), F.lit(precision - 1) - exponent)
    pattern = F.when(decimals == 0, F.lit("0")).otherwise(F.concat(F.lit("0."), F.repeat(F.lit("#"), decimals)))
    positional = F.call_function("format_number", x, pattern)
    rounded = F.when((exponent < -4) | (exponent >= precision), _exponent_form(sci, exp_char)).otherwise(positional)
    shortest = x.cast("string")
    # Positional and at most `precision` + 1 characters: at most `precision`
    # digits, because the text always holds a point (NaN and Infinity hold
    # none).  Tested first, so the cast is shared by every branch.
    plain = shortest.contains(".") & ~shortest.contains("E") & (F.length(shortest) <= precision + 1)
    short_text = F.when(shortest.endswith(".0"), F.left(shortest, F.length(shortest) - 2)).otherwise(shortest)
    return (
        F.when(plain, short_text)
        .when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NAN"))
        .when(x == float("inf"), F.lit("INF"))
        .when(x == float("-inf"), F.lit("-INF"))
        .when(F.abs(x) < SMALLEST_NORMAL, _exponent_form(_tiny_float(x, scientific), exp_char))
        .otherwise(rounded)
    )


def boolean_text(x: Column) -> Column:
    return F.when(x, F.lit("1")).when(~x, F.lit(""))


def cell_text(col: Column, dtype: T.DataType, name: str = "cell", data_encoding: str = "UTF-8") -> Column:
    """Text of one typed cell; null stays null."""
    if isinstance(dtype, (T.StringType, T.CharType, T.VarcharType)):
        return col
    if isinstance(dtype, T.NullType):
        return F.lit(None).cast("string")
    if isinstance(dtype, T.BooleanType):
        return boolean_text(col)
    if isinstance(dtype, _INTEGRAL) or isinstance(dtype, T.DecimalType):
        return col.cast("string")
    if isinstance(dtype, _FRACTIONAL):
        return general_float(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, TIMESTAMP_PATTERN)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, DATE_PATTERN)
    if isinstance(dtype, T.BinaryType):
        from rowscribe.functions.charsets import canonical_charset

        return F.decode(col, canonical_charset(data_encoding))
    if is_nested(dtype):
        raise NestedCellError([name])
    return col.cast("string")


def charset_of_text(dtype: T.DataType) -> str | None:
    """The characters a typed cell's text can hold, when that set is small.

    Used to leave out quoting tests that can never fire (an integer never
    holds a space).  ``None`` means any character.
    """
    if isinstance(dtype, _INTEGRAL):
        return "-0123456789"
    if isinstance(dtype, T.DecimalType):
        return "-.0123456789"
    if isinstance(dtype, T.BooleanType):
        return "1"
    if isinstance(dtype, _FRACTIONAL):
        return "-+.0123456789EINAF"
    if isinstance(dtype, T.DateType):
        return "-0123456789"
    return None


def leading_number(text: Column) -> Column:
    """The numeric prefix of a string, as a string ('' when there is none).

    Mirrors how printf-style formatting reads a string argument: leading
    white space, a sign, digits, an optional fraction and exponent.
    """
    return F.regexp_extract(
        text, r"^[ \t\n\r\x0B\f]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)", 1
    )


def as_long(col: Column, dtype: T.DataType, name: str = "cell") -> Column:
    """Integer argument of an integer conversion; null reads as 0."""
    if isinstance(dtype, _INTEGRAL):
        v = col.cast("long")
    elif isinstance(dtype, T.BooleanType):
        v = F.when(col, F.lit(1)).otherwise(F.lit(0)).cast("long")
    elif isinstance(dtype, (_FRACTIONAL, T.DecimalType)):
        v = F.when(F.isnan(col.cast("double")), F.lit(0)).otherwise(col.cast("double").try_cast("long"))
    elif isinstance(dtype, (T.StringType, T.CharType, T.VarcharType, T.NullType)):
        s = leading_number(col.cast("string"))
        v = F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("long")).otherwise(
            s.try_cast("double").try_cast("long")
        )
    else:
        from rowscribe.errors import FormatError

        raise FormatError(f"{name}: a {dtype.simpleString()} value cannot be printed as an integer")
    return F.coalesce(v, F.lit(0).cast("long"))


def as_double(col: Column, dtype: T.DataType, name: str = "cell") -> Column:
    """Floating argument of a float conversion; null reads as 0."""
    if isinstance(dtype, (_INTEGRAL, _FRACTIONAL, T.DecimalType)):
        v = col.cast("double")
    elif isinstance(dtype, T.BooleanType):
        v = F.when(col, F.lit(1.0)).otherwise(F.lit(0.0))
    elif isinstance(dtype, (T.StringType, T.CharType, T.VarcharType, T.NullType)):
        v = leading_number(col.cast("string")).try_cast("double")
    else:
        from rowscribe.errors import FormatError

        raise FormatError(f"{name}: a {dtype.simpleString()} value cannot be printed as a number")
    return F.coalesce(v, F.lit(0.0))
