"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept where every executor can read it.

    Uses the session's checkpoint folder.  Only a session on one machine may go
    without the setting; it gets a temporary folder.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``, whose two columns are linked nodes.

    ``root`` is the smallest node that can be reached.  Works in rounds that
    tie every node's larger neighbours, and then the smaller ones, to its
    smallest; paths shrink by a constant factor, so the number of rounds grows
    with the logarithm of the longest path.
    """
    a, b = links.columns
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    links = saved(links.where(F.col(a) != F.col(b)).select(high, low).distinct())
    before = None
    while before != (now := links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()):
        before = now
        if not now[0]:
            break
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        larger = both.where("other > node").join(least, "node").selectExpr("other high", "root low").distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(least, "high").where("low != root").selectExpr("low high", "root low")
        links = saved(smaller.union(least).distinct())
    roots = links.select("low").distinct().selectExpr("low node", "low root")
    return links.selectExpr("high node", "low root").union(roots)
