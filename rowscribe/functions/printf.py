"""printf-style cell templates (``%08d``, ``%.2f``, ``[%s]``) as Column expressions.

A template is split once on the driver into literal text and conversions;
each conversion becomes a typed expression, so nothing is interpreted per
row.  The one argument is the extracted value, which every conversion reads
(``%1$s`` names it explicitly).  The argument is read the way the template
asks: ``%d`` takes the integer part of numbers and the numeric prefix of
strings, ``%f`` any number, and a null argument reads as 0 (or as an empty
string for ``%s``).  So a formatted cell is never null.

Supported: ``% b c d e E f F g G o s u x X`` with flags ``-`` (left-justify),
``+`` (always sign), ``0`` or space (pad character), ``'c`` (custom pad
character), a width and a precision.  Floats round half-up from the
shortest decimal form of the double (``%.2f`` of 1.005 is ``1.01``).
Widths count characters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowscribe.errors import FormatError
from rowscribe.functions.stringify import as_double, as_long, cell_text, general_float

_SPEC = re.compile(r"%(?:(\d+)\$)?((?:[-+ 0]|'.)*)(\d+)?(?:\.(\d+))?([bcdeEfFgGhHosuxX%])", re.S)


@dataclass(frozen=True)
class Conversion:
    kind: str
    left: bool = False
    plus: bool = False
    pad: str = " "
    width: int | None = None
    precision: int | None = None


def parse_template(template: str) -> list[str | Conversion]:
    """Split a template into literal strings and conversions."""
    pieces: list[str | Conversion] = []
    pos = 0
    literal = []
    while pos < len(template):
        ch = template[pos]
        if ch != "%":
            literal.append(ch)
            pos += 1
            continue
        m = _SPEC.match(template, pos)
        if not m:
            raise FormatError(f"bad conversion at offset {pos} in template {template!r}")
        argnum, flags, width, precision, kind = m.groups()
        if kind == "%":
            literal.append("%")
            pos = m.end()
            continue
        if argnum is not None and int(argnum) != 1:
            raise FormatError(f"template {template!r} refers to argument {argnum}; a cell has one")
        left = plus = False
        pad = " "
        i = 0
        while i < len(flags):
            f = flags[i]
            if f == "-":
                left = True
            elif f == "+":
                plus = True
            elif f == "0":
                pad = "0"
            elif f == " ":
                pad = " "
            elif f == "'":
                pad = flags[i + 1]
                i += 1
            i += 1
        if literal:
            pieces.append("".join(literal))
            literal = []
        pieces.append(
            Conversion(
                kind=kind,
                left=left,
                plus=plus,
                pad=pad,
                width=int(width) if width else None,
                precision=int(precision) if precision is not None else None,
            )
        )
        pos = m.end()
    if literal:
        pieces.append("".join(literal))
    return pieces


def _pad(core: Column, conv: Conversion, signed: bool) -> Column:
    if not conv.width:
        return core
    w = conv.width
    short = F.length(core) < w
    if conv.left:
        return F.when(short, F.rpad(core, w, conv.pad)).otherwise(core)
    if signed and conv.pad == "0":
        sign = F.substring(core, 1, 1)
        has_sign = sign.isin("-", "+")
        body = F.when(has_sign, core.substr(F.lit(2), F.length(core))).otherwise(core)
        zero_padded = F.when(has_sign, F.concat(sign, F.lpad(body, w - 1, "0"))).otherwise(
            F.lpad(core, w, "0")
        )
        return F.when(short, zero_padded).otherwise(core)
    return F.when(short, F.lpad(core, w, conv.pad)).otherwise(core)


def _with_plus(core: Column, conv: Conversion) -> Column:
    if not conv.plus:
        return core
    return F.when(core.startswith("-"), core).otherwise(F.concat(F.lit("+"), core))


def _fix_exponent(text: Column) -> Column:
    # Java pads the exponent to two digits; printf here prints it unpadded.
    return F.regexp_replace(text, "([eE][+-])0*([0-9])", "$1$2")


def conversion_expr(value: Column, dtype: T.DataType, conv: Conversion, name: str) -> Column:
    k = conv.kind
    if k in "du":
        n = as_long(value, dtype, name)
        if k == "d":
            core = _with_plus(n.cast("string"), conv)
        else:
            core = F.conv(n.cast("string"), 10, 10)
        return _pad(core, conv, signed=True)
    if k in "xXob":
        n = as_long(value, dtype, name)
        if k == "x":
            core = F.lower(F.hex(n))
        elif k == "X":
            core = F.hex(n)
        elif k == "o":
            core = F.conv(n.cast("string"), 10, 8)
        else:
            core = F.bin(n)
        return _pad(core, conv, signed=False)
    if k == "c":
        return F.chr(F.pmod(as_long(value, dtype, name), F.lit(256)))
    if k in "fF":
        p = 6 if conv.precision is None else conv.precision
        core = _with_plus(F.format_string(f"%.{p}f", as_double(value, dtype, name)), conv)
        return _pad(core, conv, signed=True)
    if k in "eE":
        p = 6 if conv.precision is None else conv.precision
        core = _fix_exponent(F.format_string(f"%.{p}{k}", as_double(value, dtype, name)))
        return _pad(_with_plus(core, conv), conv, signed=True)
    if k in "gGhH":
        p = 6 if conv.precision is None else max(conv.precision, 1)
        exp_char = "E" if k in "GH" else "e"
        core = general_float(as_double(value, dtype, name), precision=p, exp_char=exp_char)
        return _pad(_with_plus(core, conv), conv, signed=True)
    if k == "s":
        text = F.coalesce(cell_text(value, dtype, name), F.lit(""))
        if conv.precision is not None:
            text = F.substring(text, 1, conv.precision)
        return _pad(text, conv, signed=False)
    raise FormatError(f"unsupported conversion %{k}")


def format_cell(value: Column, dtype: T.DataType, template: str, name: str = "cell") -> Column:
    """Apply a printf template to one value; the result is never null."""
    parts = []
    for piece in parse_template(template):
        if isinstance(piece, str):
            parts.append(F.lit(piece))
        else:
            parts.append(conversion_expr(value, dtype, piece, name))
    if not parts:
        return F.lit("")
    return parts[0] if len(parts) == 1 else F.concat(*parts)
