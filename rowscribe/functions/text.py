"""Cell text to delimited record text: null token, line breaks, quoting,
joining and record terminator, in that order.

* The null token replaces null cells only, and is then data like any cell.
* Every CRLF, lone CR and lone LF inside a cell becomes the ``newline``
  string, each break once.
* With a non-empty enclosure a cell is enclosed when it holds the
  delimiter, the enclosure, a space, a tab, LF, CR or (with the default
  backslash escape) a backslash.  Inside, every enclosure character is
  doubled except one directly after the escape character.  With
  ``escape=None`` every inner enclosure is doubled and a backslash is an
  ordinary character.  Other characters (non-ASCII letters, apostrophes,
  empty strings) never cause quoting.
* An empty enclosure turns quoting off entirely.
* Cells are joined by the delimiter; then every LF in the record, also
  inside quoted cells, becomes ``eol``, which also ends the record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

LF = "\n"
CR = "\r"


def normalise_newlines(c: Column, newline: str = LF) -> Column:
    """Replace each CRLF, lone CR and lone LF by ``newline`` (each break once)."""
    plain = F.replace(F.replace(c, F.lit(CR + LF), F.lit(LF)), F.lit(CR), F.lit(LF))
    unified = F.when(c.contains(CR), plain).otherwise(c)
    if newline == LF:
        return unified
    return F.replace(unified, F.lit(LF), F.lit(newline))


def special_characters(delimiter: str, enclosure: str, escape: str | None) -> list[str]:
    """Characters that force a cell into quotes, most frequent first."""
    out: list[str] = []
    for s in [" ", delimiter, LF, enclosure, "\t", CR] + ([escape] if escape else []):
        if s and s not in out:
            out.append(s)
    return out


def needs_quotes(c: Column, specials: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [c.contains(s) for s in specials])


def double_enclosures(c: Column, enclosure: str, escape: str | None) -> Column:
    """Double every enclosure character, except one directly after ``escape``."""
    if escape is None:
        doubled = F.replace(c, F.lit(enclosure), F.lit(enclosure * 2))
    elif escape == enclosure:
        return c
    else:
        every = F.replace(c, F.lit(enclosure), F.lit(enclosure * 2))
        doubled = F.replace(every, F.lit(escape + enclosure * 2), F.lit(escape + enclosure))
    return F.when(c.contains(enclosure), doubled).otherwise(c)


def quote(c: Column, delimiter: str, enclosure: str, escape: str | None, specials: list[str] | None = None) -> Column:
    if enclosure == "":
        return c
    if specials is None:
        specials = special_characters(delimiter, enclosure, escape)
    if not specials:
        return c
    enclosed = F.concat(F.lit(enclosure), double_enclosures(c, enclosure, escape), F.lit(enclosure))
    return F.when(needs_quotes(c, specials), enclosed).otherwise(c)


def join_cells(cells: list[Column], delimiter: str) -> Column:
    if len(cells) == 1:
        return cells[0]
    return F.concat_ws(delimiter, *cells)


def apply_eol(joined: Column, eol: str) -> Column:
    """Record body after line-ending replacement (terminator not yet added)."""
    if eol == LF:
        return joined
    return F.replace(joined, F.lit(LF), F.lit(eol))
