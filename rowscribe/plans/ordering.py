"""Positions for ordered exports: the 1-based rank of each row in a sort order.

A global rank must not funnel rows through one task, so it is built from a
range-partitioned sort: each row gets an increasing id whose upper bits
are its partition and lower bits its index inside the partition.  The ids
are made durable by cutting the lineage (a checkpoint in shared storage)
so that counting rows per partition and numbering them read the same
materialised partitions, which also stay in order.  Per-partition counts are one row
per partition, so their running sum and the broadcast that joins it back
are bounded by the partition count, not by the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LOW_BITS = 33
# Part files are numbered with five digits; their names keep document order
# only up to this many.
MAX_ORDERED_PARTITIONS = 100_000


def range_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, refused if part-file names
    could not keep that many in order."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n > MAX_ORDERED_PARTITIONS:
        raise ValueError(f"ordered documents take at most {MAX_ORDERED_PARTITIONS} shuffle partitions, not {n}")
    return n


def shared_scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh folder on shared storage for intermediate tables.

    Uses the cluster's checkpoint folder (``spark.checkpoint.dir``) and
    otherwise the SQL warehouse, never a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/rowscribe-{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` on reliable storage and return a frame reading it.

    Its partitions keep their order.  A session without a checkpoint folder
    gets one, in the folder ``spark.checkpoint.dir`` names or else in the SQL
    warehouse.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or shared_scratch(spark, "checkpoints"))
    return df.checkpoint(eager=True)


def with_rank(df: DataFrame, order: list[Column | str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ``order`` (ascending).

    Rows equal in every ordering column get distinct consecutive ranks in an
    unspecified order; make the order total (add a key) for stable ranks.
    """
    from rowscribe.plans.partitions import known_partitions, row_hash

    spark = df.sparkSession
    n = partitions or range_partitions(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # A last sort column splits rows tied on the order between range
    # partitions, so a value held by a third of the rows is not one task's
    # sort: the row's place in its split when the input is read straight
    # from its source (copies split too), else a hash of the row.
    tie = F.monotonically_increasing_id() if known_partitions(df) is not None else row_hash(df)
    keyed = df.withColumn("_tie", tie)
    sorted_rows = (
        keyed.repartitionByRange(n, *cols, F.col("_tie"))
        .sortWithinPartitions(*cols, F.col("_tie"))
        .drop("_tie")
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    stable = cut_lineage(sorted_rows)
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = stable.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    ranked = stable.join(F.broadcast(offsets), part == offsets["_part"], "inner")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return ranked.withColumn(name, (F.col("_offset") + local + 1).cast("long")).drop("_mid", "_part", "_offset")


def with_total_before(df: DataFrame, order: list[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows that come before in ``order``, 0 for the first.

    The columns of ``order`` must tell all rows apart.  Rows are sorted by
    ranges, each range is summed up by itself, and what the ranges before it
    hold is added: one number for each range.
    """
    ranges = df.repartitionByRange(range_partitions(df.sparkSession), *order)
    stable = cut_lineage(ranges.withColumn("_range", F.spark_partition_id()))
    sums = stable.groupBy("_range").agg(F.sum(amount).alias("_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_before") + F.coalesce(F.sum(amount).over(within), F.lit(0))
    return stable.join(F.broadcast(sums), "_range").withColumn(name, total).drop("_range", "_before")
