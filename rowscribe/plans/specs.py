"""Export option sets stored as a table: validation and execution.

Each row of an option-set table describes one export: the dataset to
export, the dialect, charsets, header, footer and column spec.  Validation
is a Spark job over that table that lists every problem of every row;
execution plans one document per valid row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowscribe.dialect import Dialect
from rowscribe.operators.paths import valid_path_regex
from rowscribe.plans.document import Document, export

PROBLEM_CODES = ["unknown_dataset", "bad_delimiter", "bad_enclosure", "unknown_charset", "unknown_path"]
#: Charsets that option sets may name, in any case.
OPTION_CHARSETS = (
    "utf-8", "utf-16le", "utf-16be", "utf-32le", "utf-32be", "iso-8859-1", "windows-1252", "shift_jis", "us-ascii",
)


def _charset_known(c: Column) -> Column:
    return F.lower(c).isin(list(OPTION_CHARSETS))


def bad_delimiter(delimiter: Column, enclosure: Column) -> Column:
    return (F.length(delimiter) == 0) | ((F.length(enclosure) > 0) & (F.length(delimiter) > 1))


def bad_enclosure(enclosure: Column) -> Column:
    return F.length(enclosure) > 1


def unknown_path(dataset: Column, paths: Column, schemas: Mapping[str, T.StructType]) -> Column:
    """True when some path names no column, or no field of a struct, of the
    dataset's schema (map keys and list indexes never fail)."""
    check = None
    for name, schema in schemas.items():
        pattern = valid_path_regex(schema)
        bad = F.exists(paths, lambda p: F.coalesce(~p.rlike(pattern), F.lit(False)))
        check = F.when(dataset == name, bad) if check is None else check.when(dataset == name, bad)
    return F.coalesce(check.otherwise(F.lit(False)), F.lit(False)) if check is not None else F.lit(False)


def validate_specs(specs: DataFrame, schemas: Mapping[str, T.StructType]) -> DataFrame:
    """(spec_id, valid, problems): each spec's problems in a fixed order.

    ``schemas`` maps the exportable dataset names to their schemas; paths
    are checked against them (first segment a column, later segments
    existing struct fields; map keys and list indexes never fail).
    """
    names = list(schemas)
    paths = F.transform(F.coalesce(F.col("extract"), F.array().cast("array<struct<path:string,format:string>>")), lambda e: e["path"])
    known_dataset = F.col("dataset").isin(names)
    checks = [
        ~known_dataset,
        bad_delimiter(F.col("delimiter"), F.col("enclosure")),
        bad_enclosure(F.col("enclosure")),
        ~(_charset_known(F.col("csv_encoding")) & _charset_known(F.col("data_encoding"))),
        known_dataset & unknown_path(F.col("dataset"), paths, schemas),
    ]
    problems = F.filter(
        F.array(*[F.when(c, F.lit(code)) for c, code in zip(checks, PROBLEM_CODES)]), lambda x: x.isNotNull()
    )
    return specs.select("spec_id", (F.size(problems) == 0).alias("valid"), problems.alias("problems"))


def dialect_of(spec: Mapping) -> Dialect:
    """The dialect an option-set row describes; ``set_separator`` 'true'
    means a hint naming the delimiter."""
    hint = spec.get("set_separator")
    if hint is None or hint == "":
        set_separator: bool | str = False
    elif str(hint).lower() == "true":
        set_separator = True
    else:
        set_separator = str(hint)
    return Dialect(
        delimiter=spec["delimiter"],
        enclosure=spec["enclosure"],
        newline=spec["newline"],
        eol=spec["eol"],
        null=spec["null_token"],
        bom=bool(spec["bom"]),
        set_separator=set_separator,
        csv_encoding=spec["csv_encoding"],
        data_encoding=spec["data_encoding"],
        on_unmappable="replace",
    )


def plan_spec(
    spec: Mapping,
    datasets: Mapping[str, DataFrame],
    positions: Mapping[str, object],
    cells: Mapping[str, str] | None = None,
) -> Document:
    """Plan the document one option-set row describes.

    ``positions`` gives each dataset's key column, or a list of columns to
    rank by; ``cells`` names the positional-cell column of datasets whose
    rows are ordered cells rather than named fields."""
    name = spec["dataset"]
    extract = spec.get("extract")
    extract = None if extract is None else [(e["path"], e["format"]) for e in extract]
    df = datasets[name]
    position = positions.get(name)
    kwargs = {}
    if isinstance(position, (list, tuple)):
        kwargs["order_by"] = list(position)
    else:
        kwargs["position"] = position
    return export(
        {name: df},
        select=name,
        extract=extract,
        header=list(spec["header"]) if spec.get("header") is not None else None,
        footer=list(spec["footer"]) if spec.get("footer") is not None else None,
        dialect=dialect_of(spec),
        cells=(cells or {}).get(name) if extract is None else None,
        **kwargs,
    )
