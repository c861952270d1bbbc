"""Mixing sources of documents to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowscribe.llm.components import saved

WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | Column) -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """Adds ``target`` to rows of (source, source_size).

    Sources in order of their names, null last, take the weights in turn and
    share ``share`` times the total size.  None gets more than ``limit`` times
    its own size; what that leaves over goes to the others by their weights.
    So each source gets its limit or ``level`` times its weight, and the level
    is found by going through the sources in the order in which they fill up.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    weighed = weighed.withColumn("most", F.col("source_size") * F.lit(float(limit)))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(rest))
    # Too few or too many sources taken as full both give a lower level than the right number.
    shared = F.least(F.col("most"), F.max("level").over(every) * F.col("weight"))
    return levels.select("source", "source_size", shared.alias("target"))


def mix(
    docs: DataFrame,
    size: Column,
    source: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    limit: float = 2,
    seed: int = 1,
) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``copies`` to each document.

    A document of a source is expected ``target / source_size`` times.  These
    numbers are summed up along the source's documents, starting at a random
    offset, and a document is taken once for each whole number that its part
    of the sum crosses.  Documents run from short to long, so those taken
    resemble the source in length.  The same rows give the same copies.

    Columns of ``docs`` with these names are replaced.  An empty table gives an
    empty one; sources without words have target 0.
    """
    added = {"size", "source_size", "target", "copies"}
    kept = [c for c in docs.columns if c.lower() not in added]
    # A source's documents are numbered in bins of like size, each dealt to
    # several tasks, so that no source or size needs one task.
    deal = max(8, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)
    rows = docs.select(*(docs[c] for c in kept), size.alias("size"), docs[source].alias("__source"))
    rows = rows.withColumn("__bin", F.floor(4 * F.log2(F.col("size") + 1)).cast("int"))
    rows = rows.withColumn("__row", F.xxhash64(*(docs[c] for c in kept if not docs.schema[c].dataType.typeName() == "map")))
    rows = rows.withColumn("__deal", F.pmod("__row", F.lit(deal)).cast("int"))
    keys = ["__source", "__bin", "__deal"]
    counts = saved(rows.groupBy(*keys).agg(F.count("*").alias("rows"), F.sum("size").alias("words")))
    sources = counts.groupBy(F.col("__source").alias("source")).agg(F.sum("words").alias("source_size"))
    before = Window.partitionBy("__source").orderBy("__bin", "__deal").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("__start"))
    aims = targets(sources, weights, share, limit)
    starts = starts.join(aims, F.col("__source").eqNullSafe(F.col("source"))).drop("source")
    starts = starts.select(*(F.col(k).alias(f"{k}_of") for k in keys), "__start", "source_size", "target")
    same = [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in keys]
    rows = rows.join(starts, same)
    place = F.col("__start") + F.row_number().over(Window.partitionBy(*keys).orderBy("size", "__row"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("__source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    crossed = F.floor(rate * place + offset) - F.floor(rate * (place - 1) + offset)
    return rows.select(*(F.col(c) for c in kept), "size", "source_size", "target", F.least(crossed, F.ceil(rate)).alias("copies"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it is taken."""
    times = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("__copy")
    return mixed.select("*", times).drop("size", "source_size", "target", "copies", "__copy")
