"""Export options: the dialect of the delimited text and its charsets."""

from __future__ import annotations

from dataclasses import dataclass, replace

from rowscribe.errors import CharsetError, DialectError
from rowscribe.functions.charsets import canonical_charset, has_bom, is_known_charset

POLICIES = ("error", "replace", "drop")


@dataclass(frozen=True)
class Dialect:
    """How records are written.

    delimiter     string between cells (one character while quoting is on)
    enclosure     quote character; ``""`` turns quoting off
    newline       replaces each line break inside a cell
    eol           ends every record and replaces each LF inside records
    null          token written for null cells (``"0"`` is honoured)
    bom           prefix the document once with the charset's byte-order mark
    set_separator ``True`` writes ``sep=<delimiter>`` as the first line; a
                  string writes ``sep=<string>``; ``False`` writes nothing
    csv_encoding  charset of the written document
    data_encoding charset of binary source cells
    escape        character that stops the next enclosure from being doubled;
                  ``None`` doubles every inner enclosure
    on_unmappable what to do with a record the target charset cannot hold:
                  ``error`` fails the export, ``replace`` writes ``?`` for each
                  such character, ``drop`` leaves the record out
    """

    delimiter: str = ","
    enclosure: str = '"'
    newline: str = "\n"
    eol: str = "\n"
    null: str = ""
    bom: bool = False
    set_separator: bool | str = False
    csv_encoding: str = "UTF-8"
    data_encoding: str = "UTF-8"
    escape: str | None = "\\"
    on_unmappable: str = "error"

    def with_options(self, **changes) -> "Dialect":
        return replace(self, **changes)

    @property
    def quoting(self) -> bool:
        return self.enclosure != ""

    @property
    def charset(self) -> str:
        return canonical_charset(self.csv_encoding)

    @property
    def hint(self) -> str | None:
        """Text of the ``sep=`` line, without its terminator, or None."""
        s = self.set_separator
        if s is None or s is False or s == "":
            return None
        if s is True:
            return "sep=" + self.delimiter
        return "sep=" + str(s)

    @property
    def writes_bom(self) -> bool:
        return bool(self.bom) and has_bom(self.csv_encoding)

    def quoting_problems(self) -> list[str]:
        problems = []
        if self.delimiter == "" or (self.quoting and len(self.delimiter) > 1):
            problems.append("bad_delimiter")
        if len(self.enclosure) > 1:
            problems.append("bad_enclosure")
        return problems

    def charset_problems(self) -> list[str]:
        if is_known_charset(self.csv_encoding) and is_known_charset(self.data_encoding):
            return []
        return ["unknown_charset"]

    def problems(self) -> list[str]:
        out = self.quoting_problems() + self.charset_problems()
        if self.on_unmappable not in POLICIES:
            out.append("bad_policy")
        if self.escape is not None and len(self.escape) != 1:
            out.append("bad_escape")
        return out

    def validate(self) -> "Dialect":
        unknown = [n for n in (self.csv_encoding, self.data_encoding) if not is_known_charset(n)]
        if unknown:
            raise CharsetError(unknown)
        problems = [p for p in self.problems() if p != "unknown_charset"]
        if problems:
            raise DialectError(problems)
        return self


DEFAULT = Dialect()
