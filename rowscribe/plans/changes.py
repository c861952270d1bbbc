"""What changed in a table since it was exported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowscribe.dialect import Dialect
from rowscribe.functions.stringify import cell_text
from rowscribe.plans.document import export
from rowscribe.plans.ordering import cut_lineage
from rowscribe.sources.documents import PLAIN

ADDED, CHANGED, DELETED = "A", "C", "D"


def record_changes(previous: DataFrame, current: DataFrame, key: str, dialect: Dialect = PLAIN) -> DataFrame:
    """(change, cells...) for every record that one table has and the other has not.

    Both tables have the same columns in the same order, and ``key`` is
    unique in each and never null.  Records are compared as they are printed,
    so a null equals an empty text and kinds of line breaks are alike.  A
    record is ``A`` if only ``current`` has its key, ``D`` if only ``previous``
    has, with the previous cells, and else ``C``.

    Only keys and digests of the printed records are joined; whole records
    follow for those that differ.
    """
    current = current.select(*(cell_text(F.col(f"`{f.name}`"), f.dataType, f.name, dialect.data_encoding).alias(f.name) for f in current.schema))
    previous = previous.toDF(*current.columns)

    def digests(df: DataFrame, name: str) -> DataFrame:
        return export(df, keep=[key], dialect=dialect).lines.select(key, F.md5("line").alias(name))

    both = digests(previous, "before").join(digests(current, "after"), key, "full")
    change = F.when(F.col("before").isNull(), ADDED).when(F.col("after").isNull(), DELETED).when(F.col("before") != F.col("after"), CHANGED)
    found = cut_lineage(both.select(key, change.alias("change")).where("change is not null"))
    cells = ["change", *current.columns]
    kept = current.join(found.where(F.col("change") != DELETED), key).select(*cells)
    return kept.union(previous.join(found.where(F.col("change") == DELETED), key).select(*cells))
