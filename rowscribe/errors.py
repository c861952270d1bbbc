"""Errors raised while planning or running an export.

Every check that can be made from options and schemas alone runs on the
driver before any Spark job starts, so a bad export fails without writing.
"""

from __future__ import annotations


class ExportError(ValueError):
    """Base class of all export errors."""


class UnknownDatasetError(ExportError):
    """A selected dataset name is not in the catalog."""

    def __init__(self, names: list[str]):
        self.names = list(names)
        super().__init__(f"unknown dataset(s): {', '.join(self.names)}")


class NotTabularError(ExportError):
    """A selected dataset is a scalar rather than a table."""

    def __init__(self, name: str):
        self.name = name
        super().__init__(f"'{name}' is not a table or iterable of rows")


class PathError(ExportError):
    """Strict mode: paths that name no column or struct field."""

    def __init__(self, paths: list[str]):
        self.paths = list(paths)
        super().__init__(f"unknown path(s): {', '.join(self.paths)}")


class NestedCellError(ExportError):
    """Paths that would print a whole struct, map or list as one cell."""

    def __init__(self, paths: list[str]):
        self.paths = list(paths)
        super().__init__(
            "nested value cannot be one cell; extract its fields instead: "
            + ", ".join(self.paths)
        )


class DialectError(ExportError):
    """Options that cannot produce a readable document."""

    def __init__(self, problems: list[str]):
        self.problems = list(problems)
        super().__init__("invalid dialect: " + "; ".join(self.problems))


class CharsetError(ExportError):
    """A charset name that is not supported."""

    def __init__(self, names: list[str]):
        self.names = list(names)
        super().__init__(f"unsupported charset(s): {', '.join(self.names)}")


class FormatError(ExportError):
    """A printf template that cannot be applied to its column."""


class UnmappableError(ExportError):
    """Some records hold characters the target charset cannot encode.

    ``rows`` is a DataFrame of the offending records' keys, so the report
    stays distributed however many records fail.
    """

    def __init__(self, charset: str, rows=None):
        self.charset = charset
        self.rows = rows
        super().__init__(f"records hold characters that {charset} cannot encode")
