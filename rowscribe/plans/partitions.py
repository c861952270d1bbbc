"""How many tasks an input is rendered in, and what is known about its splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column types a row hash reads.
_HASHABLE = (
    T.StringType, T.BinaryType, T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType,
    T.FloatType, T.DoubleType, T.DecimalType, T.DateType, T.TimestampType, T.TimestampNTZType,
)


def row_hash(df: DataFrame) -> Column:
    """A hash of the row's plain columns (a constant when it has none)."""
    cols = [F.col("`" + f.name.replace("`", "``") + "`") for f in df.schema.fields if isinstance(f.dataType, _HASHABLE)]
    return F.xxhash64(*cols) if cols else F.lit(0).cast("long")

def _has_exchange(plan) -> bool:
    """Whether a physical plan shuffles or broadcasts anywhere below it."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan" or "Exchange" in name:
        return True
    children = plan.children()
    return any(_has_exchange(children.apply(i)) for i in range(children.size()))


def known_partitions(df: DataFrame) -> int | None:
    """How many partitions ``df`` has, when its plan reads them straight from
    its sources (scans, filters, projections).

    Otherwise the answer is None: under adaptive execution a plan with a
    shuffle or broadcast fixes its partitions only by running those stages,
    so asking would run them an extra time, and the rows after a shuffle
    arrive in no fixed order.
    """
    if df.isStreaming:
        return None
    if _has_exchange(df._jdf.queryExecution().executedPlan()):
        return None
    return df.rdd.getNumPartitions()


def in_tasks(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """``df`` dealt to ``tasks`` tasks, or as it is read when that is None.

    Rendering costs more than reading, so dealing out a table of a few large
    row groups can pay; it shuffles the whole table.  The session setting
    ``rowscribe.tasks`` gives the number for exports that name none.
    """
    tasks = tasks or df.sparkSession.conf.get("rowscribe.tasks", None)
    return df.repartition(int(tasks), F.monotonically_increasing_id()) if tasks and not df.isStreaming else df
