"""Which charsets can hold the texts of a table, found before it is exported.

Each text is reduced to its different characters beyond ASCII, and equal
reductions are counted together, so the characters of every charset are
compared with a small table instead of all the text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowscribe.functions.charsets import repertoire
from rowscribe.plans.ordering import cut_lineage

KEY = ["dataset", "column_name", "charset"]


def charset_losses(tables: Mapping[str, DataFrame], charsets: Sequence[str]) -> DataFrame:
    """(dataset, column_name, charset, cells, lossy_cells, missing) for every text column and charset.

    ``cells`` counts the cells that aren't null, ``lossy_cells`` those with a
    character that the charset lacks, and ``missing`` lists these characters by
    code point.  Text is taken as it is stored.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = {name: [f.name for f in df.schema if isinstance(f.dataType, T.StringType)] for name, df in tables.items()}
    parts = []
    for name, df in tables.items():
        cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("text")) for c in columns[name]]
        if cells:
            parts.append(df.select(F.lit(name).alias("dataset"), F.inline(F.array(*cells))).where("text is not null"))
    found = F.array_join(F.array_sort(F.array_distinct(F.split(F.regexp_replace("text", r"[\x00-\x7F]+", ""), ""))), "")
    every = spark.createDataFrame([(d, c, s) for d, own in columns.items() for c in own for s in charsets], f"{' string, '.join(KEY)} string")
    if not parts:
        return every  # no text column: no rows
    texts = reduce(DataFrame.unionByName, parts).select("dataset", "column_name", found.alias("found"))
    counted = cut_lineage(texts.groupBy("dataset", "column_name", "found").agg(F.count("*").alias("cells")))

    lost = [F.struct(F.lit(c).alias("charset"), F.translate("found", repertoire(c), "").alias("lost")) for c in charsets]
    judged = counted.select("dataset", "column_name", "cells", F.inline(F.array(*lost)))
    lossy = F.when(F.col("lost") != "", F.col("cells")).otherwise(0)
    totals = judged.groupBy(*KEY).agg(F.sum("cells").alias("cells"), F.sum(lossy).alias("lossy_cells"))
    # at most the characters of Unicode for each column and charset
    missing = judged.where("lost != ''").select(*KEY, F.explode(F.split("lost", "")).alias("c")).distinct()
    missing = missing.groupBy(*KEY).agg(F.array_sort(F.collect_list("c")).alias("missing"))
    whole = every.join(totals, KEY, "left").join(missing, KEY, "left")
    none = F.array().cast("array<string>")
    return whole.select(
        *KEY, F.coalesce("cells", F.lit(0)).alias("cells"), F.coalesce("lossy_cells", F.lit(0)).alias("lossy_cells"),
        F.coalesce("missing", none).alias("missing"),
    )
