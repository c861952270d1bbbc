"""Associations: attach a related record to each row as a nested struct.

An exported entity carries its associations as nested records (an article
and its author), reached by dotted paths such as ``author.name``.  In Spark
that is a left join of the fact table to a dimension unique on its key,
with the dimension's columns packed into one struct column.

Scale notes.  The fact table is read once.  Rows whose key is null can never
match; each gets a join key of its own, so they spread over all tasks
instead of meeting in one.  Spark plans the join: it broadcasts the dimension
only when its size is under the broadcast threshold, and adaptive execution
splits the partitions of skewed keys (one author writing a large share of
the articles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowscribe.plans.partitions import row_hash


def nest_one(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    name: str,
) -> DataFrame:
    """``fact`` with a struct column ``name`` holding the ``dim`` row whose
    ``dim_key`` equals ``fact_key`` (null when there is none).  ``dim`` must
    be unique on ``dim_key``."""
    packed = dim.where(F.col(dim_key).isNotNull()).select(
        F.struct(F.col(dim_key).alias("key"), F.lit(0).cast("long").alias("apart")).alias("__dim_key"),
        F.struct(*[F.col(c) for c in dim.columns]).alias(name),
    )
    key = F.col(fact_key)
    apart = F.when(key.isNull(), row_hash(fact)).otherwise(F.lit(0).cast("long"))
    own = F.struct(key.cast(dim.schema[dim_key].dataType).alias("key"), apart.alias("apart"))
    return fact.join(packed, own == F.col("__dim_key"), "left").drop("__dim_key")
